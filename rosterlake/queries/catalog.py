"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlake.queries import (
    matching,
    models,
    quality,
    raw_zone,
    records,
    refresh,
    reports,
    steps,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    raw_zone,
    refresh,
    warehouse,
    records,
    quality,
    reports,
    streams,
    matching,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
