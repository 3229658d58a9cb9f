"""Change detection for re-uploaded months, whose new roster replaces the published one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, struct, when

from cadre.operators.inbox import STATUS_OK
from cadre.schemas import ROSTER_FIELDS

ADDED, REMOVED, CHANGED = CHANGES = ("added", "removed", "changed")


def find_corrections(verdicts: DataFrame) -> DataFrame:
    """Find valid uploads that replace an earlier one (``replaced_id``) of the same inbox and month.

    Uploads are ordered by arrival time, then ``file_id``; invalid ones are skipped. ``rekeyed``
    means that only one of the two dumps has IDs, so people cannot be matched between them.
    """
    arrival_window = Window.partitionBy("inbox_id", "snapshot").orderBy(
        "arrived_at", "file_id"
    )

    def get_previous(name: str) -> Column:
        return lag(name).over(arrival_window)

    return (
        verdicts.filter(col("status") == STATUS_OK)
        .select(
            "file_id",
            "inbox_id",
            "snapshot",
            get_previous("file_id").alias("replaced_id"),
            (get_previous("has_id") != col("has_id")).alias("rekeyed"),
            get_previous("cohort_people").alias("people_before"),
            col("cohort_people").alias("people_after"),
        )
        .filter("replaced_id is not null")
    )


def diff_corrected_rosters(rosters: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the roster rows that each correction alters, keyed by ``file_id`` and ``person_key``.

    ``change`` is "added", "removed" or "changed". ``before`` and ``after`` hold the roster columns,
    or null where the person is absent. The comparison is null-safe.
    """
    roster_rows = rosters.select(
        "file_id", "person_key", struct(*ROSTER_FIELDS).alias("row")
    )
    file_pairs = corrections.select("file_id", "replaced_id")
    join_keys = ["file_id", "person_key"]
    old_rows = roster_rows.toDF("replaced_id", "person_key", "before").join(
        file_pairs, "replaced_id"
    )
    new_rows = roster_rows.toDF(*join_keys, "after").join(
        file_pairs, "file_id", "left_semi"
    )
    before, after = col("before"), col("after")
    change = (
        when(before.isNull(), ADDED).when(after.isNull(), REMOVED).otherwise(CHANGED)
    )
    return (
        old_rows.join(new_rows, join_keys, "full")
        .filter(~before.eqNullSafe(after))
        .select(*join_keys, change.alias("change"), before, after)
    )


def summarize_corrections(corrections: DataFrame, roster_diff: DataFrame) -> DataFrame:
    """Add each correction's row counts by change type, from :func:`diff_corrected_rosters`."""
    counts = (count_if(col("change") == kind).alias(kind) for kind in CHANGES)
    totals = roster_diff.groupBy("file_id").agg(*counts)
    return corrections.join(totals, "file_id", "left").fillna(0, list(CHANGES))
