"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowloom.plans import (
    audits,
    columns,
    denormalized,
    identities,
    ingestion,
    joins,
    lookups,
    nested,
    publishing,
    scores,
)
from rowloom.streaming import queries as streams

_MODULES = (
    denormalized,
    ingestion,
    columns,
    lookups,
    joins,
    audits,
    nested,
    publishing,
    scores,
    identities,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
