"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dwellmark.queries import (
    behaviour,
    categories,
    estimates,
    jobs,
    predictions,
    products,
    quality,
    sessions,
    trends,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    sessions,
    categories,
    trends,
    users,
    behaviour,
    products,
    quality,
    estimates,
    predictions,
    jobs,
)


def all_queries() -> dict[str, Query]:
    """Return every ``(spark, data_dir)`` function defined in the query modules, keyed by name in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
