"""Failure recovery tests and fault injection helpers for table writes and Spark tasks."""

import threading

import pytest
from pyspark import TaskContext

from tailrace import schemas
from tailrace.jobs import archive
from tailrace.sources.dataset import read_table
from tailrace.sources.landing import RestoredLandingArea
from tailrace.streaming import readings
from tests.awkward_data import generate_edge_case_tables
from tests.support import TODAY, frame, rows_of, write_dataset


class SimulatedCrash(Exception):
    pass


class JobInputs:
    def __init__(self, spark, folder):
        self.data_dir = write_dataset(
            folder / "data", generate_edge_case_tables(seed=4)
        )
        self.registry, self.replies, self.objects, self.notices, self.staged = (
            read_table(spark, self.data_dir, spec)
            for spec in (
                schemas.REGISTRY,
                schemas.API_REPLIES,
                schemas.LANDING_OBJECTS,
                schemas.FILE_EVENTS,
                schemas.STAGED_READINGS,
            )
        )
        self.landing = RestoredLandingArea(self.objects, str(folder / "landing"))


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    return JobInputs(spark, tmp_path_factory.mktemp("recovery"))


def read_output_tables(warehouse):
    return [rows_of(warehouse.table(spec).read()) for spec in schemas.OUTPUT_TABLES]


class WriteFaultInjector(threading.local):
    """Count writes per thread and raise ``SimulatedCrash`` before write number ``limit``."""

    writes, limit = 0, None

    def guard(self, write_fn):
        def wrapper(*args):
            self.writes += 1
            if self.writes == self.limit:
                raise SimulatedCrash
            write_fn(*args)

        return wrapper


def fail_first_task_attempts(df):
    """Make the first attempt of every task fail after yielding all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(2 * parallelism).mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, given, tmp_path, warehouse):
    landing = RestoredLandingArea(
        fail_first_task_attempts(given.objects), str(tmp_path / "landing")
    )
    assert rows_of(landing.read_pieces()) == rows_of(given.landing.read_pieces())

    duplicates_df = frame(spark, schemas.LATEST, [("d", "Same", TODAY)] * 50)
    warehouse.latest.replace(fail_first_task_attempts(duplicates_df))
    assert warehouse.latest.read().count() == 50
    exported_df = archive.export_documents(
        fail_first_task_attempts(duplicates_df), str(tmp_path / "export")
    )
    assert exported_df.count() == 50
