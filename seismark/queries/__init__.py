"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables of :mod:`seismark.sources.inputs`. Queries that write data
use a new warehouse under ``spark.checkpoint.dir`` and return the result read back from it.

Where a result can be expressed in SQL, the ``*_SQL`` constant after the query is a brute-force
reference implementation in DuckDB's dialect. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and function.__annotations__.get("return") == "DataFrame":
                queries[name] = function
    return queries
