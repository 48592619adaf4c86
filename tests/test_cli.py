"""End-to-end CLI tests, from an empty directory to verified tables."""

import pytest

from tailrace.cli import main
from tailrace.plans import analysis
from tailrace.schemas import FILE_EVENTS, OUTPUT_TABLES, REGISTRY
from tailrace.sources.dataset import read_table
from tailrace.sources.parquet import ParquetWarehouse
from tests.support import (
    NOON,
    TODAY,
    append_parquet_file,
    reading,
    record,
    response,
    rows_of,
    make_snapshot_json,
)


def run(command):
    return main(command.split())


def test_daily_workflow_end_to_end(spark, data_root, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    warehouse_args = f"--warehouse {tmp_path}/tables"
    service_args = (
        f"--registry {data_dir}/dams.parquet --replies {data_dir}/api_replies.parquet"
    )
    service_args += f" --snapshots {tmp_path}/runs"

    assert run(f"verify {warehouse_args} --dam 203042") == 1
    assert run(f"collect {service_args} --runs 701") == 0
    assert (
        run(f"run {service_args} {warehouse_args} --runs 701 702 --as-of 2024-11-02")
        == 0
    )
    assert run(f"verify {warehouse_args} --dam 203042 --rows 3") == 0
    assert "|203042|2024-11-02   |" in capsys.readouterr().out
    assert (
        run(f"merge {warehouse_args} --staged {data_dir}/staged_readings.parquet") == 0
    )

    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/nothing.json").write_text('[{"dams": []}]')
    assert run(f"load {warehouse_args} --landing {tmp_path}/landing") == 0
    assert run(f"verify {warehouse_args} --dam 203042") == 1

    capsys.readouterr()
    assert run(f"compact {tmp_path}/tables") == 0
    # `run`, `merge` and `load` each wrote one layer, and `merge` also bucketed the first two.
    assert capsys.readouterr().out.count("/dam_resources/layer-") == 4


def test_separate_collect_load_and_analyse_match_full_pipeline(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    registry_args = f"--registry {tmp_path}/ids"
    read_table(spark, str(data_dir), REGISTRY)[["dam_id"]].distinct().write.parquet(
        f"{tmp_path}/ids"
    )
    service_args = (
        f"{registry_args} --replies {data_dir}/api_replies.parquet --runs 701 702 703"
    )
    run(
        f"run {service_args} --snapshots {tmp_path}/a --warehouse {tmp_path}/chain --as-of {TODAY}"
    )
    run(f"collect {service_args} --snapshots {tmp_path}/b")
    run(f"load --snapshots {tmp_path}/b --warehouse {tmp_path}/steps")
    run(f"analyse {registry_args} --warehouse {tmp_path}/steps --as-of {TODAY}")
    for spec in OUTPUT_TABLES:
        pipeline_df, steps_df = (
            read_table(spark, f"{tmp_path}/{mode}", spec) for mode in ("chain", "steps")
        )
        assert rows_of(pipeline_df) == rows_of(steps_df) != []


def test_replays_archive_then_follows_file_notifications(spark, data_root, tmp_path):
    warehouse_args = f"--warehouse {tmp_path}/tables"
    archive_args = f"--archive {tmp_path}/archive"
    run(
        f"archive {archive_args} --staged {data_root}/sf0.001/staged_readings.parquet --files 1"
    )
    run(f"replay {archive_args} {warehouse_args}")
    assert run(f"verify {warehouse_args} --dam 203042") == 1

    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/day.json").write_text(
        make_snapshot_json(response("d", reading(str(TODAY))))
    )
    append_parquet_file(tmp_path, FILE_EVENTS, [(1, NOON, [record("day.json")])])
    stream_args = f"--dataset {tmp_path} --checkpoint {tmp_path}/progress"
    run(f"follow {stream_args} {warehouse_args} --landing {tmp_path}/landing")
    assert run(f"verify {warehouse_args} --dam 203042") == 0


def test_seeded_warehouse_matches_catalog_query(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    warehouse_args = f"--warehouse {tmp_path} --seed {data_dir}"
    run(f"analyse {warehouse_args} --registry {data_dir}/dams.parquet --as-of {TODAY}")
    actual = ParquetWarehouse(spark, str(tmp_path)).dam_analysis.read()
    assert rows_of(actual) == rows_of(
        analysis.upsert_dam_analysis(spark, str(data_dir))
    )


def test_query_and_export_create_output_directories(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    run(f"query scan_registry {data_dir} --output {tmp_path}/table")
    run(f"export --registry {tmp_path}/table --output {tmp_path}/json")
    exported = spark.read.json(f"{tmp_path}/json")
    registry = spark.read.parquet(f"{data_dir}/dams.parquet")
    assert rows_of(exported, "dam_id") == rows_of(registry, "dam_id")


def test_live_service_requires_credentials(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.delenv("TAILRACE_API_KEY", raising=False)
    service_args = (
        f"--registry {data_root}/sf0.001/dams.parquet --url https://host.invalid"
    )
    with pytest.raises(SystemExit, match="TAILRACE_API_KEY"):
        run(f"collect {service_args} --snapshots {tmp_path} --runs 1")


@pytest.mark.parametrize("choice", ["--landing a --runs 1", "--snapshots a --new"])
def test_load_rejects_options_incompatible_with_source(spark, tmp_path, choice):
    with pytest.raises(SystemExit, match="goes with"):
        run(f"load --warehouse {tmp_path} {choice}")


def test_streams_process_available_input(spark, data_root, tmp_path):
    stream_args = f"--dataset {data_root}/sf0.001 --checkpoint {tmp_path}/progress"
    run(f"stream load {stream_args}/load --warehouse {tmp_path}/tables")
    assert not ParquetWarehouse(spark, f"{tmp_path}/tables").history.read().isEmpty()
    run(f"route {stream_args}/route --output {tmp_path}/routed")
    targets = sorted(path.name for path in (tmp_path / "routed").glob("target=*"))
    assert targets == ["target=collect", "target=notify"]


def test_inspect_counts_files_by_type(spark, tmp_path, capsys):
    (tmp_path / "_hidden.txt").write_text("[]")
    run(f"inspect {tmp_path}")
    assert "|json|    array|    1|" in capsys.readouterr().out
