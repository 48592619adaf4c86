"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tailrace.sources.filesystem import StorePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> StorePath:
    """Return the shared scratch directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tailrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StorePath(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path under the scratch root.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on process exit.
    """
    root = get_scratch_root(spark)
    scope = _active_scope.get()
    if scope is None:
        return str(root.child_until_exit("tailrace") / label)
    return str(scope.enter_context(root.temporary_child("tailrace")) / label)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a :func:`new_scratch_path` and reading them back."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit."""
    with get_scratch_root(rows.sparkSession).temporary_child(
        "tailrace-step"
    ) as temp_dir:
        yield _materialize_to_parquet(rows, f"{temp_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not leak storage."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
