"""Tests for the built-in corpus queries on sample data, against SQL or held-out labels."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tailrace.llm import queries, queries_sql
from tests.llm.support import records
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "quality_verdicts", "shared_lines"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    result_df = getattr(queries, name)(spark, str(data_root / "sf0.01"))
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(rows_of(result_df), expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.shared_lines,
    ],
)
def test_empty_tables_return_no_rows(spark, data_root, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert rows_of(query(spark, str(tmp_path))) == []


def test_token_files_contain_all_documents_in_order(spark, data_root, ids_of):
    docs = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    token_ids = [np.array(ids_of(text), "<u4") for text in docs["text"]]
    lengths = list(map(len, token_ids))
    starts = accumulate(lengths[:-1], initial=0)
    expected = zip(
        docs["doc_id"], starts, lengths, map(zlib.crc32, token_ids), strict=True
    )
    assert rows_of(queries.token_file_contents(spark, str(data_root / "sf0.001"))) == [
        *expected
    ]


def test_held_out_language_accuracy(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    predictions = records(
        queries.document_languages(spark, str(data_root / "sf0.01")), "doc_id"
    )
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {n for n, row in predictions.items() if row["held_out"]} == {
        d["doc_id"] for d in held_out
    }
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert len(predictions) == len(docs) and n_correct >= 0.99 * len(held_out)


def test_held_out_toxicity_recall_and_precision(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet")
    is_held_out = pc.equal(pc.bit_wise_and(labels["doc_id"], 3), 0)
    pq.write_table(labels.filter(pc.invert(is_held_out)), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")

    predictions = records(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")
    held_out = labels.filter(is_held_out).to_pylist()
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in held_out if predictions[row["doc_id"]]["toxic"]
    }
    assert len(toxic_ids & flagged_ids) >= 0.85 * len(toxic_ids)
    assert len(toxic_ids & flagged_ids) >= 0.95 * len(flagged_ids)
