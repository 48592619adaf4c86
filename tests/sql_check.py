"""Compare a catalog query's result with its DuckDB reference SQL."""

from importlib import import_module

from tailrace.plans.catalog import QUERIES
from tests.support import assert_same_rows, canonical_json, connect_duckdb, rows_of

JSON_COLUMNS = {"response", "document", "detail"}

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def normalize_rows(rows, columns):
    return [
        [
            canonical_json(v) if name in JSON_COLUMNS else v
            for name, v in zip(columns, row)
        ]
        for row in rows
    ]


def compare(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(STATEMENTS[name])
        assert result.columns == reference.columns
        expected = reference.fetchall()
    assert_same_rows(
        normalize_rows(rows_of(result), result.columns),
        normalize_rows(expected, result.columns),
    )
