"""Staging of intermediate results so that they survive executor loss.

All data is stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from cadre.errors import CadreError
from cadre.sources import filesystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A running session cannot change the checkpoint setting, so the fallback is stored under this key.
_LOCAL_FOLDER_KEY = "spark.cadre.localFolder"

_default_folder: ContextVar[str | None] = ContextVar("default_folder", default=None)

_Arguments = ParamSpec("_Arguments")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or spark.conf.get(
        _LOCAL_FOLDER_KEY, None
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise CadreError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="cadre-")
        spark.conf.set(_LOCAL_FOLDER_KEY, folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables and delete it on exit."""
    with filesystem.temporary_folder(spark, shared_folder(spark)) as folder:
        yield folder


@contextmanager
def staging_in(folder: str) -> Iterator[None]:
    """Set the default directory for :func:`stage`, so that operator results share its lifetime."""
    token = _default_folder.set(folder)
    try:
        yield
    finally:
        _default_folder.reset(token)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Stage operator results in a temporary directory that is deleted on exit, even on failure."""
    with work_folder(spark) as work_dir, staging_in(work_dir):
        yield


def leaves_only_result(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to stage its result and clean up its intermediate staged tables.

    One argument must be a SparkSession or a DataFrame. On failure, no staged tables are kept.
    """

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        source = next(
            arg for arg in all_args if isinstance(arg, (SparkSession, DataFrame))
        )
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        with work_folder(spark) as work_dir:
            with staging_in(work_dir):
                result = job(*args, **kwargs)
            return stage(result)

    return wrapper


def stage(rows: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table, by default directly in the shared directory.

    Unlike a checkpoint, the table can be deleted with a work directory, supports column pruning and
    predicate pushdown, and gives the planner its actual size for broadcast join decisions.
    ``options`` are passed to the Parquet writer. Partial output is deleted if the write fails.
    """
    spark = rows.sparkSession
    folder = folder or _default_folder.get() or shared_folder(spark)
    with filesystem.kept_if_complete(spark, folder, "stage") as path:
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
