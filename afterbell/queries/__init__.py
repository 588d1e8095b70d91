"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that write tables use a temporary warehouse. Where a query can be expressed in plain SQL, the
adjacent `<NAME>_SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "updating",
    "summaries",
    "periods",
    "risk",
    "relations",
    "quality",
    "adjustments",
    "modelling",
    "streams",
    "cleaning_steps",
    "return_steps",
    "storage_steps",
)

type Query = Callable[..., DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__name__}.{topic}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query with its default parameters, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
