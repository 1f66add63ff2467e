"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.plans import (
    corpus,
    dumps,
    learning,
    reviews,
    saved_queries,
    search,
    similarity,
    streams,
    weighting,
)

_QUERY_MODULES = (
    corpus,
    weighting,
    search,
    saved_queries,
    similarity,
    dumps,
    reviews,
    streams,
    learning,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
