"""End-to-end tests for the five-stage pipeline, on a corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tailrace.frames import create_literal_df
from tailrace.sources.scratch import materialize
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import rows_of

FOOTER = "A footer that many pages share"


@pytest.fixture
def dataset(spark, tmp_path):
    def write_dataset(rows):
        docs = documents(spark, rows).selectExpr(
            "*", "CAST(length(text) AS long) AS n_chars"
        )
        add_conflicting_columns(docs, "kept", "n_hit").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = create_literal_df(
            spark, [(1, generate_text(20, seed=99))], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_dataset


def test_each_stage_removes_expected_content(spark, dataset):
    rows = [
        (1, f"{generate_text(60, 1)}\n{FOOTER}"),
        (2, generate_text(60, 1)),
        (3, generate_text(3000, 3)),
    ]
    rows += [
        (4, f"{generate_text(60, 4)} {generate_text(12, 99)}"),
        (5, None),
        (6, "spam " * 99 + f"\n{FOOTER}"),
    ]
    rows += [
        (0, f"{FOOTER}\n{generate_text(60, 0)}"),
        (None, generate_text(60, 7)),
        rows[2],
    ]
    rows += [(2, f"{FOOTER}\n{generate_text(60, 8)}")]
    data_dir = dataset(rows)

    input_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage.append([n for (n,) in rows_of(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 0, 1, 2, 2, 3, 3, 4],
        [None, 0, 1, 2, 2, 3, 3, 4],
        [None, 0, 1, 2, 3, 4],
        [None, 0, 1, 2, 3],
    ]
    for doc_id, text, n_chars, *extra_values in rows_of(docs):
        assert (FOOTER in text, n_chars, extra_values) == (
            doc_id == 2,
            len(text),
            ["mine"] * 3,
        )

    packed_df = corpus_pipeline.pack(spark, docs, data_dir)
    assert [
        n for (n,) in rows_of(packed_df.filter("piece = 0"), "doc_id")
    ] == doc_ids_by_stage[-1]
    assert max(rows_of(packed_df.selectExpr("offset + length"))) == (2048,)


def test_empty_corpus_returns_no_rows(spark, dataset):
    assert (
        rows_of(corpus_pipeline.run(spark, dataset([])), "doc_id", "sequence_id", "ids")
        == []
    )
