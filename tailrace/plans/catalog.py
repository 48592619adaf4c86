"""Catalog of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailrace.plans import (
    analysis,
    collection,
    database,
    deliveries,
    events,
    exports,
    history,
    landing,
    loading,
    modelling,
    readback,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    collection,
    landing,
    loading,
    analysis,
    readback,
    history,
    modelling,
    deliveries,
    events,
    exports,
    database,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
