"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendloom.queries import (
    accounting,
    anomalies,
    breakdowns,
    digest,
    estimates,
    models,
    planning,
    publishing,
    quality,
    streams,
    updates,
    views,
    waste,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    views,
    digest,
    publishing,
    quality,
    updates,
    planning,
    accounting,
    breakdowns,
    anomalies,
    waste,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
