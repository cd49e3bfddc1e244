"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import (
    competitors,
    customers,
    documents,
    extraction,
    forecasts,
    master_data,
    sales,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    extraction,
    documents,
    master_data,
    warehouse,
    sales,
    customers,
    competitors,
    forecasts,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
