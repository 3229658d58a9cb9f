"""Versioned Parquet tables with atomic commits for safe read-modify-write updates."""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cadre.sources import filesystem
from cadre.sources.tables import empty_table

_WHOLE_TABLE = "*"


class VersionedTable:
    """A single-writer table with atomic commits.

    Each write creates a new folder under ``data``, then a numbered file under ``commits`` that
    lists the table's active folders. If a job fails before committing, the previous version stays
    current. Folders are never modified or deleted, so concurrent readers are unaffected; those
    not listed in :attr:`folders` can be expired once their readers have finished.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._empty = empty_table(spark, schema)
        self._seen = {"version": 0, "folders": {}, "notes": {}}

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._latest_commit()["version"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata stored with the latest commit, such as the months merged so far."""
        return self._latest_commit()["notes"]

    @property
    def layers(self) -> Counter[str]:
        """The number of data folders per month, for a table partitioned by snapshot."""
        return Counter(map(_parse_part_month, self._latest_commit()["folders"]))

    @property
    def folders(self) -> list[str]:
        """The paths of the data folders in the current version."""
        return [
            f"{self._path}/{folder}"
            for folder in self._latest_commit()["folders"].values()
        ]

    def read(self, snapshots: Collection[str] | None = None) -> DataFrame:
        """Read the current version, or only the given months of a snapshot-partitioned table."""
        paths = [
            f"{self._path}/{folder}"
            for part, folder in self._latest_commit()["folders"].items()
            if snapshots is None or _parse_part_month(part) in snapshots
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def replace(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        commit = self._latest_commit()
        folder = self._new_folder()
        df.select(*self._empty.columns).write.parquet(f"{self._path}/{folder}")
        self._commit(commit["version"] + 1, {_WHOLE_TABLE: folder}, notes or {})

    def replace_snapshots(
        self,
        df: DataFrame,
        snapshots: Collection[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Drop the given snapshot partitions, if any, and append ``df``. No stored rows are read."""
        commit = self._latest_commit()
        folder = self._new_folder()
        (
            df.select(*self._empty.columns, col("snapshot").alias("part"))
            .write.partitionBy("part")
            .parquet(f"{self._path}/{folder}")
        )
        version = commit["version"] + 1
        parts = commit["folders"].items()
        retained_parts = {
            part: path
            for part, path in parts
            if _parse_part_month(part) not in snapshots
        }
        new_parts = {
            f"{name.removeprefix('part=')}+{version}": f"{folder}/{name}"
            for name in filesystem.list_names(self._spark, f"{self._path}/{folder}")
            if name.startswith("part=")
        }
        self._commit(version, retained_parts | new_parts, notes or commit["notes"])

    @staticmethod
    def _new_folder() -> str:
        return f"data/{uuid.uuid4().hex}"

    def _commit_file(self, version: int) -> str:
        return f"{self._path}/commits/{version:012}.json"

    def _latest_commit(self) -> dict[str, Any]:
        """Return the latest commit. Once one is cached, probe for newer ones instead of listing."""
        version = self._seen["version"]
        if not version:
            names = filesystem.list_names(self._spark, f"{self._path}/commits")
            versions = (
                name.removesuffix(".json") for name in names if name.endswith(".json")
            )
            version = max(map(int, versions), default=0)
        while filesystem.exists(self._spark, self._commit_file(version + 1)):
            version += 1
        if version != self._seen["version"]:
            with filesystem.open_lines(
                self._spark, self._commit_file(version)
            ) as lines:
                self._seen = json.loads(next(lines))
        return self._seen

    def _commit(
        self, version: int, folders: Mapping[str, str], notes: Mapping[str, Any]
    ) -> None:
        filesystem.create_atomically(
            self._spark,
            path=self._commit_file(version),
            draft=f"{self._path}/commits/{uuid.uuid4().hex}.draft",
            text=json.dumps({"version": version, "folders": folders, "notes": notes}),
        )


def _parse_part_month(part: str) -> str:
    """Extract the month from a part name of the form ``<month>+<commit version>``."""
    return part.partition("+")[0]
