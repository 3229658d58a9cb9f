"""Incrementally merge new snapshots and late-arriving rows into stored rosters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cadre.operators.links import PERSON_MONTH_KEYS
from cadre.operators.timeline import Timeline
from cadre.schemas import ROSTER_SCHEMA, ROSTER_FIELDS

CURRENT_ROSTER_SCHEMA = f"person_key string, {ROSTER_SCHEMA}, first_snapshot string, last_snapshot string, active boolean"
HISTORY_SCHEMA = (
    "person_key string, valid_from string, valid_to string, agency string, grade string, "
    "role_label string, snapshots bigint, is_current boolean"
)

_VERSIONED_FIELDS = ("agency", "grade", "role_label")


def merge_current_roster(
    current: DataFrame, known: Timeline, roster: DataFrame, added: Timeline
) -> DataFrame:
    """Merge the ``added`` months' rosters into the latest row per person from the ``known`` months.

    An older month never overwrites a newer one, so months may arrive out of order. People missing
    from the latest month are kept as inactive. Reprocessing a month replaces its earlier values;
    for people first or last seen in it, ``roster`` must then include their other months as well.
    """
    timeline = known | added
    incoming = roster.selectExpr(
        "*", "snapshot as first_snapshot", "snapshot as last_snapshot", "true as new"
    )
    retained_bounds = {
        name: when(~col(name).isin(added.snapshots), col(name))
        for name in ("first_snapshot", "last_snapshot")
    }
    return (
        current.withColumns({**retained_bounds, "new": lit(False)})
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("person_key")
        .agg(
            F.max(struct("last_snapshot", "new", *ROSTER_FIELDS)).alias("latest"),
            F.min(least("first_snapshot", "last_snapshot")).alias("first_snapshot"),
        )
        .filter("latest.last_snapshot is not null")
        .select("person_key", "first_snapshot", "latest.*")
        .select(
            "person_key",
            *ROSTER_FIELDS,
            "first_snapshot",
            "last_snapshot",
            timeline.is_last("last_snapshot").alias("active"),
        )
    )


def extend_history(
    history: DataFrame, known: Timeline, roster: DataFrame, added: Timeline
) -> DataFrame:
    """Merge the ``added`` months' rosters into the SCD Type 2 history of the ``known`` months.

    A version is a run of consecutive months with the same agency, grade and role. An added month
    may be the latest, backfill a gap or replace a known month. Versions that ended earlier than the
    month before the first added one cannot change, and pass through without a shuffle.
    """
    timeline = known | added
    added_positions = [
        timeline.snapshots.index(snapshot) + 1 for snapshot in added.snapshots
    ]
    cutoff = min(added_positions, default=len(timeline) + 1) - 1
    start, end = col("start"), col("end")

    def to_intervals(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.select(
            "person_key",
            *_VERSIONED_FIELDS,
            timeline.position(start_col).alias("start"),
            timeline.position(end_col).alias("end"),
        )

    versions = to_intervals(history, "valid_from", "valid_to")
    unchanged = versions.filter(end < cutoff)
    truncated = versions.filter((start <= cutoff) & (end >= cutoff)).withColumn(
        "end", lit(cutoff)
    )
    later_months = (
        versions.filter(end > cutoff)
        .withColumn("start", explode(sequence(greatest(start, lit(cutoff + 1)), end)))
        .filter(~start.isin(added_positions))
        .withColumn("end", start)
    )
    intervals = truncated.unionByName(later_months).unionByName(
        to_intervals(roster, "snapshot", "snapshot")
    )
    return unchanged.unionByName(_merge_adjacent_intervals(intervals)).select(
        "person_key",
        timeline.at(start).alias("valid_from"),
        timeline.at(end).alias("valid_to"),
        *_VERSIONED_FIELDS,
        (end - start + 1).cast("bigint").alias("snapshots"),
        (end == len(timeline)).alias("is_current"),
    )


def find_roster_upserts(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return rebuilt rows that are new ("insert") or changed ("update") versus ``published``."""
    before = published.select(
        *PERSON_MONTH_KEYS, struct(*ROSTER_FIELDS).alias("before")
    )
    change_type = when(col("before").isNull(), "insert").otherwise("update")
    return (
        rebuilt.join(before, list(PERSON_MONTH_KEYS), "left")
        .filter(~struct(*ROSTER_FIELDS).eqNullSafe(col("before")))
        .select(*PERSON_MONTH_KEYS, change_type.alias("change_type"), *ROSTER_FIELDS)
    )


def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, keyed by person and snapshot."""
    unchanged = existing.join(updates, list(PERSON_MONTH_KEYS), "left_anti")
    return unchanged.unionByName(updates.select(*existing.columns))


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each person's adjacent intervals that have identical versioned fields."""
    window = Window.partitionBy("person_key").orderBy("start")
    values = struct(*_VERSIONED_FIELDS)
    is_adjacent = lag("end").over(window).eqNullSafe(col("start") - 1)
    return (
        intervals.withColumn(
            "opens", ~(is_adjacent & lag(values).over(window).eqNullSafe(values))
        )
        .withColumn("version", count_if("opens").over(window))
        .groupBy("person_key", "version", *_VERSIONED_FIELDS)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("version")
    )
