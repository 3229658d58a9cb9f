"""Helpers for writing column expressions."""

import functools
from collections.abc import Callable
from typing import ParamSpec, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def reusable(build: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Memoize an expression builder. Calls with ``Column`` arguments bypass the cache.

    Each expression node requires several JVM calls. For the roster expressions these take over a
    second in total, which a streaming job would incur on every micro-batch. Expressions are
    immutable and not bound to a DataFrame, so they can be shared across query plans.
    """
    cached_build = functools.lru_cache(maxsize=64)(build)

    @functools.wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
