"""Registry of predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    dashboard,
    ingestion,
    maintenance,
    model_inputs,
    models,
    quality,
    reports,
    service,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    stages,
    quality,
    reports,
    service,
    dashboard,
    maintenance,
    streams,
    model_inputs,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
