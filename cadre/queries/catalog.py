"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadre.queries import (
    audits,
    dashboards,
    estimates,
    files,
    flows,
    months,
    reports,
    rosters,
    streams,
)

_MODULES = (
    files,
    rosters,
    dashboards,
    reports,
    flows,
    months,
    audits,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
