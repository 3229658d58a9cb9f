"""Incremental loads of the current roster and roster history tables.

Both jobs store a digest of every merged month with each table version. A rerun processes only new
or changed months, ordered by their earliest load time. A month that is no longer in the registry,
or no longer has cohort rows, is left unchanged.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.numbers import content_digest
from cadre.operators import merges
from cadre.operators.links import is_base_row
from cadre.operators.roster import build_roster
from cadre.operators.timeline import Timeline
from cadre.schemas import DUMP_FIELDS
from cadre.sources.versioned import VersionedTable

# Every merge rewrites the table, so a backlog is processed in batches of up to a year.
MONTHS_PER_MERGE = 12

# (existing rows, existing timeline, incoming roster, incoming timeline) -> merged rows.
_MergeFn = Callable[[DataFrame, Timeline, DataFrame, Timeline], DataFrame]


def upsert_current_roster(
    registry: DataFrame,
    path: str,
    career: Career = IT_ANALYSTS,
    months_per_merge: int = MONTHS_PER_MERGE,
) -> DataFrame:
    """Upsert each person's latest roster row and return the updated table."""

    def merge(
        current: DataFrame, existing: Timeline, roster: DataFrame, incoming: Timeline
    ) -> DataFrame:
        # A correction may remove a person's first or last month, so reprocess their other months.
        corrected = [
            month for month in incoming.snapshots if month in existing.snapshots
        ]
        unchanged = [month for month in existing.snapshots if month not in corrected]
        is_affected = col("first_snapshot").isin(corrected) | col("last_snapshot").isin(
            corrected
        )
        affected_ids = current.filter(is_affected).selectExpr("person_key as person_id")
        unchanged_rows = registry.filter(
            col("snapshot").isin(unchanged if corrected else [])
        )
        links = unchanged_rows.join(affected_ids, "person_id", "left_semi")
        updates = roster.unionByName(build_roster(links, career))
        return merges.merge_current_roster(current, existing, updates, incoming)

    table = VersionedTable(registry.sparkSession, path, merges.CURRENT_ROSTER_SCHEMA)
    return _merge_pending_months(table, merge, registry, career, months_per_merge)


def update_roster_history(
    registry: DataFrame,
    path: str,
    career: Career = IT_ANALYSTS,
    months_per_merge: int = MONTHS_PER_MERGE,
) -> DataFrame:
    """Update and return the versioned history of agency, grade and role."""
    table = VersionedTable(registry.sparkSession, path, merges.HISTORY_SCHEMA)
    return _merge_pending_months(
        table, merges.extend_history, registry, career, months_per_merge
    )


def _merge_pending_months(
    table: VersionedTable,
    merge_fn: _MergeFn,
    registry: DataFrame,
    career: Career,
    months_per_merge: int,
) -> DataFrame:
    # Legacy tables stored row counts, which never match a digest, so their months are reprocessed.
    merged_digests = table.notes.get("digests") or table.notes.get("rows_per_month", {})
    pending = _find_pending_months(registry, career, merged_digests)
    for start in range(0, len(pending), months_per_merge):
        batch = dict(pending[start : start + months_per_merge])
        roster = build_roster(
            registry.filter(col("snapshot").isin(list(batch))), career
        )
        merged_rows = merge_fn(
            table.read(), Timeline(merged_digests), roster, Timeline(batch)
        )
        merged_digests = {**merged_digests, **batch}
        table.replace(merged_rows, notes={"digests": merged_digests})
    return table.read()


def _find_pending_months(
    registry: DataFrame, career: Career, merged_digests: Mapping[str, str]
) -> list[tuple[str, str]]:
    """Return ``(snapshot, digest)`` for new or changed months with a roster, in arrival order."""
    months = (
        registry.groupBy("snapshot")
        .agg(
            content_digest("row_ord", *DUMP_FIELDS).alias("digest"),
            F.min(unix_micros("loaded_at")).alias("arrival"),
            F.max(col("person_id").isNotNull() & is_base_row(career)).alias(
                "has_roster"
            ),
        )
        .filter("has_roster")
        .collect()
    )
    sorted_months = sorted(months, key=lambda month: (month.arrival, month.snapshot))
    return [
        (month.snapshot, month.digest)
        for month in sorted_months
        if merged_digests.get(month.snapshot) != month.digest
    ]
