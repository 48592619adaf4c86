"""Merge-on-read tables stored as Parquet directories.

Plain Parquet has no ``MERGE``, and overwriting a directory that the job also reads destroys it. A
table is therefore a manifest that lists *layers*, which are immutable directories. A replace
commits a single new layer. An upsert appends a layer containing only its own rows, and on read
later layers override earlier ones by key. A daily load, whose corrections span every year of
history, thus writes only that day's rows instead of rewriting the table.

A readings table is bucketed by dam once, on the first upsert into its initial data, and accumulated
layers are compacted into a bucketed layer. A read thus shuffles only the later layers, never the
bulk of the table. Each dam's rows are also co-located, so partial aggregation by dam reduces the
data before a shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.frames import short_splits, union_all
from tailrace.operators.merge import get_latest_by_key, upsert_rows
from tailrace.schemas import OUTPUT_TABLES, TableSpec
from tailrace.series import READING_KEY
from tailrace.sources.filesystem import StorePath
from tailrace.sources.manifests import Manifest, ManifestLog
from tailrace.sources.warehouse import Table, Warehouse

MAX_LAYERS = 8
# A layer is compacted only once the layers after it total this fraction of its size.
_COMPACTION_RATIO = 0.25
_BUCKET_BYTES = 256 * 2**20
# One task sorts a whole bucket, and its memory use scales with row count, not compressed size.
_BUCKET_ROWS = 1_000_000
_MAX_BUCKETS = 100_000
_LAYER_PREFIX = "layer-"
_BUCKET_ID_PATTERN = r"_(\d+)\."


class _Layer(NamedTuple):
    """A layer's subdirectory name or seed location, and its bucket count (0 if unbucketed)."""

    path: str
    buckets: int = 0


_PLAIN = _Layer("plain")


class ParquetTable(Table):
    """A table stored under ``folder``.

    Until its first write it reads from the ``seed`` table or, without a seed, from the plain
    Parquet at ``<folder>.parquet`` if that exists. Those files are neither copied nor modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        seed: ParquetTable | None = None,
    ) -> None:
        super().__init__(spark, spec)
        self._folder = StorePath(spark, folder)
        self._manifests = ManifestLog(self._folder / "manifests")
        self._seed = seed
        self._bucket_by = ["dam_id"] if "dam_id" in spec.keys else list(spec.keys)

    def read(
        self, since: dt.date | None = None, dam_id: str | None = None
    ) -> DataFrame:
        layers = self._current_layers()
        return self._narrow(self._merge(list(map(self._scan, layers))), since, dam_id)

    def replace(self, df: DataFrame) -> None:
        self._manifests.publish(self._manifests.newest(), [self._write(df)])

    def upsert(self, df: DataFrame) -> DataFrame:
        self._require_keys()
        previous = self._manifests.newest()
        # Deduplication by key runs as part of this write and sorts each task's entire input.
        with short_splits(df.sparkSession):
            new_layer = self._write(df)
        layers = [*self._layers(previous), new_layer]
        if len(layers) > 1 and self.spec.keys == READING_KEY and not layers[0].buckets:
            layers = [self._rewrite(layers)]
        elif len(layers) > MAX_LAYERS:
            layers = self._fold_newest(layers)
        self._manifests.publish(previous, layers)
        return self._scan(new_layer)

    def version(self) -> int:
        return self._manifests.newest().number

    def existing(self) -> ParquetTable:
        """Return this table, or raise if it has never been written."""
        if not self._current_layers():
            raise FileNotFoundError(self._locate(_PLAIN))
        return self

    def compact(self) -> None:
        """Compact a keyed table into a single layer. Upserts compact automatically as needed."""
        previous = self._manifests.newest()
        if self.spec.keys and (layers := self._layers(previous)):
            self._manifests.publish(previous, [self._rewrite(layers)])

    def unlisted_folders(self) -> list[str]:
        """Return the paths of layers that are superseded or were never committed.

        They can be deleted when no reader or writer that started earlier is still running, and no
        table that was seeded from this one is still in use.
        """
        active_paths = {layer.path for layer in self._current_layers()}
        names = (
            name
            for name in self._folder.child_names()
            if name.startswith(_LAYER_PREFIX)
        )
        return [f"{self._folder}/{name}" for name in names if name not in active_paths]

    def _read_around(self, dam_ids: DataFrame) -> DataFrame:
        def scan_matching_buckets(layer: _Layer) -> DataFrame:
            if not layer.buckets:
                return self._scan(layer)
            bucket_ids = dam_ids.select(
                F.pmod(F.hash("dam_id"), F.lit(layer.buckets))
            ).distinct()
            bucket_id = F.regexp_extract(
                "_metadata.file_name", _BUCKET_ID_PATTERN, 1
            ).cast("int")
            return self._scan(layer).filter(
                bucket_id.isin([row[0] for row in bucket_ids.collect()])
            )

        return self._merge(list(map(scan_matching_buckets, self._current_layers())))

    def _layers(self, manifest: Manifest) -> list[_Layer]:
        if manifest.number:
            return [_Layer(*entry) for entry in manifest.content]
        if self._seed is not None:
            seed_layers = self._seed.existing()._current_layers()
            return [
                layer._replace(path=self._seed._locate(layer)) for layer in seed_layers
            ]
        return [_PLAIN] if StorePath(self.spark, self._locate(_PLAIN)).exists() else []

    def _current_layers(self) -> list[_Layer]:
        return self._layers(self._manifests.newest())

    def _locate(self, layer: _Layer) -> str:
        if layer == _PLAIN:
            return f"{self._folder}.parquet"
        is_relative = layer.path.startswith(_LAYER_PREFIX)
        return f"{self._folder}/{layer.path}" if is_relative else layer.path

    def _n_bytes(self, layer: _Layer) -> int:
        return StorePath(self.spark, self._locate(layer)).n_bytes()

    def _scan(self, layer: _Layer) -> DataFrame:
        if not layer.buckets:
            return self.spark.read.schema(self.spec.ddl).parquet(self._locate(layer))
        # Without this, a join on dam and day cannot use the bucketing by dam to avoid a shuffle.
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.spec.ddl}) USING parquet"
                f" CLUSTERED BY ({', '.join(self._bucket_by)}) INTO {layer.buckets} BUCKETS"
                " LOCATION {location}",
                location=self._locate(layer),
            )
            return self.spark.table(table_name)

    def _write(self, df: DataFrame) -> _Layer:
        layer = _Layer(_LAYER_PREFIX + uuid.uuid4().hex)
        self.spec.conform(df).write.parquet(self._locate(layer))
        return layer

    def _merge(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        base, *deltas = layer_dfs or [self._no_rows()]
        if not deltas:
            return base
        changes = (
            deltas[0] if len(deltas) == 1 else self._newest_rows(_union_layers(deltas))
        )
        return upsert_rows(base, changes, self.spec.keys)

    def _newest_rows(self, combined_df: DataFrame) -> DataFrame:
        return get_latest_by_key(combined_df, self.spec.keys, ["_layer"]).drop("_layer")

    def _fold_newest(self, layers: list[_Layer]) -> list[_Layer]:
        sizes = list(map(self._n_bytes, layers))
        n_retained = len(layers) - 2
        while (
            n_retained
            and sum(sizes[n_retained:]) >= _COMPACTION_RATIO * sizes[n_retained - 1]
        ):
            n_retained -= 1
        return [*layers[:n_retained], self._rewrite(layers[n_retained:])]

    def _rewrite(self, layers: Sequence[_Layer]) -> _Layer:
        combined_df = _union_layers(list(map(self._scan, layers)))
        buckets_by_rows = math.ceil(combined_df.count() / _BUCKET_ROWS)
        buckets_by_size = sum(map(self._n_bytes, layers)) // _BUCKET_BYTES
        parallelism = self.spark.sparkContext.defaultParallelism
        n_buckets = min(
            max(buckets_by_rows, buckets_by_size, parallelism), _MAX_BUCKETS
        )
        layer = _Layer(_LAYER_PREFIX + uuid.uuid4().hex, n_buckets)
        latest_df = self._newest_rows(
            combined_df.repartition(n_buckets, *self._bucket_by)
        )
        writer = latest_df.write.bucketBy(n_buckets, self._bucket_by).sortBy(
            *self.spec.keys
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(table_name, "parquet", path=self._locate(layer))
        return layer

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark tracks bucketing only in its catalog."""
        table_name = f"tailrace_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ParquetWarehouse(Warehouse):
    """A warehouse with one :class:`ParquetTable` per subdirectory of ``folder``.

    If ``seed_dir`` is given, the four output tables are seeded from it. Reading or upserting a
    table whose seed is missing is an error, so a wrong path is not mistaken for an empty table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, seed_dir: str | None = None
    ) -> None:
        super().__init__(spark)
        self.folder = folder
        self._seeds = None if seed_dir is None else ParquetWarehouse(spark, seed_dir)

    def table(self, spec: TableSpec) -> ParquetTable:
        seed = (
            self._seeds.table(spec) if self._seeds and spec in OUTPUT_TABLES else None
        )
        return ParquetTable(self.spark, spec, f"{self.folder}/{spec.name}", seed)

    def unlisted_folders(self) -> list[str]:
        """Return :meth:`ParquetTable.unlisted_folders` for all tables, including auxiliary ones."""
        root = StorePath(self.spark, self.folder)
        names = (
            name for name in root.child_names() if (root / f"{name}/manifests").exists()
        )
        tables = (self.table(TableSpec(name, columns={})) for name in names)
        return [folder for table in tables for folder in table.unlisted_folders()]


def _union_layers(layer_dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layer_dfs)
    )
