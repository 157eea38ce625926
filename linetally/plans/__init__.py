"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries read the tables of ``linetally.sources.tables`` from the data directory and never write to
it. A query that needs a store, files or a topic creates its own under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have an adjacent ``*_SQL`` constant with the DuckDB equivalent.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function of these modules is a query.
_QUERY_MODULES = (
    "corpus",
    "stored",
    "topic",
    "top_words",
    "vocabulary",
    "context",
    "models",
    "batch_runs",
    "stream_runs",
    "stream_reports",
    "drills",
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
