"""Table storage tests: the contract shared by both backends and backend-specific behaviour."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tailrace.jobs.verify import verify
from tailrace.plans.loading import upsert_history
from tailrace.schemas import (
    DAM_ANALYSIS,
    HISTORY,
    LATEST,
    OVERALL_ANALYSIS,
    STAGED_READINGS,
)
from tailrace.sources.dataset import read_table, stream_table
from tailrace.sources.filesystem import StorePath
from tailrace.sources.manifests import ConcurrentWriteError, ManifestLog
from tailrace.sources.parquet import MAX_LAYERS, ParquetWarehouse
from tailrace.sources.scratch import materialize, materialized, scratch_scope
from tests.support import (
    NOON,
    TODAY,
    append_parquet_file,
    days_ago,
    frame,
    rows_of,
    collect_volumes,
)


def test_large_parquet_table_is_bucketed_once_and_not_rewritten(spark, tmp_path):
    expected = {(str(n), days_ago(n % 500)): n for n in range(30_000)}
    append_parquet_file(
        tmp_path, HISTORY, [(*key, volume) for key, volume in expected.items()]
    )
    table = ParquetWarehouse(
        spark, str(tmp_path / "tables"), seed_dir=str(tmp_path)
    ).history
    files_by_upsert = []
    for i in range(MAX_LAYERS + 3):
        updates = {("0", TODAY): -i, ("new", days_ago(i)): i}
        table.upsert(
            frame(spark, HISTORY, [(*k, v) for k, v in updates.items()]).coalesce(1)
        )
        expected |= updates
        files_by_upsert.append(set(table.read().inputFiles()))

    reopened = ParquetWarehouse(spark, str(tmp_path / "tables")).history
    layers = {Path(file).parent.name for file in reopened.read().inputFiles()}
    assert files_by_upsert[0] < files_by_upsert[-1] and len(layers) <= MAX_LAYERS
    assert collect_volumes(reopened.read()) == sorted(
        (*key, volume) for key, volume in expected.items()
    )


def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tailrace.sources.parquet._BUCKET_ROWS", 100)
    n_dams = 400 * spark.sparkContext.defaultParallelism
    existing_rows = [(str(n), TODAY, 1) for n in range(n_dams)]
    append_parquet_file(tmp_path, HISTORY, existing_rows)
    append_parquet_file(
        tmp_path, STAGED_READINGS, [(1, 1, NOON, "0", "Zero", TODAY.isoformat(), 2)]
    )
    history_df = upsert_history(spark, str(tmp_path))
    assert collect_volumes(history_df) == sorted([("0", TODAY, 2), *existing_rows[1:]])
    (max_file_rows,) = max(
        rows_of(history_df.groupBy(F.input_file_name()).count(), "count")
    )
    assert max_file_rows < 200


@pytest.mark.parametrize(("asked", "short"), [("128m", 2**14), ("16k", 2**25)])
def test_upsert_uses_small_input_splits_and_restores_session_config(
    spark, tmp_path, monkeypatch, asked, short
):
    monkeypatch.setattr("tailrace.frames._SHORT_SPLIT_BYTES", short)
    session = spark.newSession()
    source_path = str(tmp_path / "source")
    session.conf.set("spark.sql.files.maxPartitionBytes", asked)
    source_df = frame(session, HISTORY, [(str(n), TODAY, n) for n in range(20_000)])
    source_df.coalesce(1).write.option("parquet.block.size", 2**12).parquet(source_path)
    scan_df = session.read.parquet(source_path).withColumn(
        "storage_inflow", F.spark_partition_id()
    )
    table = ParquetWarehouse(session, str(tmp_path / "tables")).history
    table.upsert(scan_df)
    assert collect_volumes(table.read()) == collect_volumes(source_df)
    (max_partition_rows,) = max(
        rows_of(table.read().groupBy("storage_inflow").count(), "count")
    )
    assert max_partition_rows < 5_000
    with pytest.raises(Exception, match="lost"):
        table.upsert(scan_df.withColumn("storage_volume", F.raise_error(F.lit("lost"))))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == asked


def test_queries_read_live_warehouse_and_sandbox_runs_do_not_modify_it(spark, tmp_path):
    append_parquet_file(tmp_path, HISTORY, [("a", TODAY, 1), ("b", TODAY, 1)])
    append_parquet_file(
        tmp_path, STAGED_READINGS, [(1, 1, NOON, "c", "C", "2024-11-15", 3)]
    )
    live_warehouse = ParquetWarehouse(spark, str(tmp_path))
    live_warehouse.history.compact()
    live_warehouse.history.upsert(frame(spark, HISTORY, [("b", TODAY, 2)]))
    live_rows = [("a", TODAY, 1), ("b", TODAY, 2)]
    assert collect_volumes(upsert_history(spark, str(tmp_path))) == [
        *live_rows,
        ("c", TODAY, 3),
    ]
    assert collect_volumes(read_table(spark, str(tmp_path), HISTORY)) == live_rows


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dam_resources.parquet"):
        ParquetWarehouse(
            spark, str(tmp_path / "tables"), seed_dir=str(tmp_path)
        ).history.read()
    with pytest.raises(FileNotFoundError, match="dam_resources.parquet"):
        stream_table(spark, str(tmp_path), HISTORY)


def test_compaction_preserves_rows_and_retains_old_files(spark, warehouse):
    table = warehouse.history
    for volume in (1, 2):
        table.upsert(
            frame(spark, HISTORY, [("d", TODAY, volume), (str(volume), TODAY, volume)])
        )
    pre_compaction_df = table.read()
    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    # One folder per upsert, plus the bucketed layer that the second upsert merged them into.
    assert len(table.unlisted_folders()) == 3
    assert warehouse.unlisted_folders() == table.unlisted_folders()
    assert rows_of(table.read()) == rows_of(pre_compaction_df)


def test_publish_from_stale_manifest_raises_concurrent_write_error(spark, tmp_path):
    folder = StorePath(spark, str(tmp_path))
    writer = ManifestLog(folder)
    for version in range(1, 12):
        previous = writer.newest()
        writer.publish(previous, version)
        assert ManifestLog(folder).newest() == (version, version)
    with pytest.raises(ConcurrentWriteError):
        ManifestLog(folder).publish(previous, "too late")
    assert ManifestLog(folder).newest() == (11, 11)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    with materialized(spark.range(3)) as outer_df:
        with scratch_scope():
            inner_file = StorePath(spark, materialize(spark.range(2)).inputFiles()[0])
            assert inner_file.exists()
        assert not inner_file.exists()
        assert outer_df.count() == 3


def test_verify_logs_warnings_and_continues_after_failures(spark, tmp_path, caplog):
    # Deliberately not a Parquet file.
    (tmp_path / "latest_data.parquet").write_text("damaged")
    append_parquet_file(tmp_path, HISTORY, [("d", TODAY)])
    append_parquet_file(tmp_path, DAM_ANALYSIS, [("other", TODAY)])
    append_parquet_file(tmp_path, OVERALL_ANALYSIS, [])
    report_df = verify(
        ParquetWarehouse(spark, str(tmp_path / "tables"), str(tmp_path)), "d"
    )
    assert rows_of(report_df) == [
        ("dam_resources", 1, 1, TODAY, True),
        ("latest_data", None, None, None, False),
        ("overall_dam_analysis", 0, 0, None, False),
        ("specific_dam_analysis", 1, 0, None, False),
    ]
    logged_tables = [
        entry.args[0] for entry in caplog.records if entry.name.startswith("tailrace")
    ]
    assert logged_tables == [
        "latest_data",
        "specific_dam_analysis",
        "overall_dam_analysis",
    ]
