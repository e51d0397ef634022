"""Named queries that run jobs and operators against a directory of the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
write its output to a new scratch directory. Where a query can be expressed in plain SQL, the
sibling ``<topic>_sql`` module provides a DuckDB reference implementation as an independent check.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skiprank.queries import (
    catalog,
    clicks,
    expansion,
    files,
    models,
    pairs,
    search,
    sheets,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    expansion,
    catalog,
    files,
    sheets,
    search,
    clicks,
    pairs,
    training,
    models,
    streams,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
