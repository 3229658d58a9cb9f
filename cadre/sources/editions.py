"""Atomic publishing of multiple tables, such as a dashboard and its label.

An output directory alternates between two editions (blue-green). A job writes to the inactive one,
then adds a numbered file under ``commits`` that points to it. Only a single writer is supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cadre.errors import NoInputError
from cadre.sources import filesystem

_EDITIONS = ("even", "odd")


def get_current_edition_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest committed edition. It is overwritten two runs later.

    Raises:
        NoInputError: No edition has been published.
    """
    commit_id = _get_last_commit_id(spark, output)
    if not commit_id:
        raise NoInputError(f"Nothing has been published in {output}.")
    return f"{output}/{_EDITIONS[commit_id % 2]}"


@contextmanager
def new_edition(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the directory to write all tables to, and commit it only if the block succeeds."""
    commit_id = _get_last_commit_id(spark, output) + 1
    commits_dir = f"{output}/commits"
    edition = _EDITIONS[commit_id % 2]
    yield f"{output}/{edition}"
    temp_path = f"{commits_dir}/{uuid.uuid4().hex}.draft"
    filesystem.create_atomically(
        spark, f"{commits_dir}/{commit_id:012}", temp_path, edition
    )


def _get_last_commit_id(spark: SparkSession, output: str) -> int:
    names = filesystem.list_names(spark, f"{output}/commits")
    return max(map(int, filter(str.isdigit, names)), default=0)
