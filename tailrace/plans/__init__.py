"""Predefined queries over a dataset directory, each called as ``query(spark, data_dir)``.

A dataset directory contains one ``<table>.parquet`` per table in :mod:`tailrace.schemas`. It is
never modified: jobs that write data run against a scratch warehouse seeded from the dataset. Each
``*_sql`` module defines its companion module's expected results in DuckDB SQL for the tests.
"""
