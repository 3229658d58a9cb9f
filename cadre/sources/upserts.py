"""Monthly snapshot tables with row-level upserts whose cost scales with the size of the change."""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from cadre.sources.versioned import VersionedTable

# A snapshot is compacted into one layer once it has this many, which bounds read amplification.
MAX_LAYERS = 16

_NUM_BUCKETS = 1_024


def hash_bucket(key: str) -> Column:
    """Hash a key column into one of a fixed number of buckets."""
    return pmod(F.hash(key), lit(_NUM_BUCKETS))


class UpsertTable:
    """A versioned merge-on-read table with one row per ``snapshot`` and ``key``.

    Each upsert appends a layer of changed rows to the affected snapshots, and reads keep the latest
    row per key. Files are sorted by :func:`hash_bucket`, so looking up a few keys skips most pages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self._key = key
        storage_schema = f"{schema}, bucket int, layer bigint, gone boolean"
        self._layers = VersionedTable(spark, path, storage_schema)

    @property
    def version(self) -> int:
        """The table version, which increases with every commit."""
        return self._layers.version

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata that the job recorded with the latest commit."""
        return self._layers.notes

    def read(
        self,
        snapshots: Collection[str] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by snapshot and bucket."""
        layer_counts = self._layers.layers
        months = set(layer_counts if snapshots is None else snapshots)
        months_to_merge = {month for month in months if layer_counts[month] > 1}
        in_buckets = lit(True) if buckets is None else col("bucket").isin(list(buckets))
        single_layer_df = self._layers.read(months - months_to_merge).filter(in_buckets)
        latest_df = (
            self._layers.read(months_to_merge)
            .filter(in_buckets)
            .groupBy(self._key, "snapshot")
            .agg(max_by(struct("*"), "layer").alias("row"))
        )
        return (
            single_layer_df.union(latest_df.select("row.*"))
            .filter("not gone")
            .drop("bucket", "layer", "gone")
        )

    def upsert(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Insert or update rows by key. Rows marked ``gone`` are tombstones that delete the key."""
        self._layers.replace_snapshots(self._as_layer(rows), (), notes)
        to_compact = [
            month for month, count in self._layers.layers.items() if count >= MAX_LAYERS
        ]
        if to_compact:
            self._layers.replace_snapshots(
                self._as_layer(self.read(to_compact)), to_compact
            )

    def _as_layer(self, rows: DataFrame) -> DataFrame:
        is_deleted = col("gone") if "gone" in rows.columns else lit(False)
        metadata = {
            "bucket": hash_bucket(self._key),
            "layer": lit(self.version).cast("bigint"),
        }
        return rows.withColumns({**metadata, "gone": is_deleted}).sortWithinPartitions(
            "snapshot", "bucket"
        )
