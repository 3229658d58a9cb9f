"""Detect staff changes between monthly roster snapshots.

A roster has at most one row per person and month, so a window partitioned by person is never larger
than the timeline. All comparisons use such windows, which need one shuffle and no self-join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    months_between,
    row_number,
    sequence,
    struct,
    substring_index,
    try_element_at,
    when,
)

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import snapshot_end
from cadre.functions.numbers import percent, sum_where
from cadre.functions.roles import level_order
from cadre.functions.text import position_in
from cadre.operators.links import PERSON_MONTH_KEYS
from cadre.operators.timeline import Timeline
from cadre.schemas import ROSTER_FIELDS


def with_adjacent_months(
    roster: DataFrame, timeline: Timeline, fields: Sequence[str] = ()
) -> DataFrame:
    """Add lag and lead columns that relate each roster row to its adjacent months.

    Adds the month's ``position`` in the timeline, whether the person ``was_present`` in the month
    before and ``stays`` for the month after, and ``old_<field>`` from their preceding row.
    """
    position = col("position")
    window = _person_window()
    return roster.withColumn("position", timeline.position()).withColumns(
        {
            "was_present": lag(position).over(window).eqNullSafe(position - 1),
            "stays": lead(position).over(window).eqNullSafe(position + 1),
            **{f"old_{name}": lag(name).over(window) for name in fields},
        }
    )


def roster_changes(roster: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per person, month and roster column that changed since the previous month."""
    field_comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(f"old_{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in ROSTER_FIELDS
    ]
    return (
        with_adjacent_months(roster, timeline, ROSTER_FIELDS)
        .filter("was_present")
        .select(*PERSON_MONTH_KEYS, inline(array(*field_comparisons)))
        .filter("old_value is distinct from new_value")
    )


def joiners_and_leavers(roster: DataFrame, timeline: Timeline) -> DataFrame:
    """Break down each agency's monthly headcount change into joiners, leavers and transfers.

    A person returning after an absence is a joiner. People without an agency count under "NAN".
    """
    people = with_adjacent_months(
        roster.fillna(labels.AGENCY_NOT_GIVEN, "agency"), timeline, ["agency"]
    )
    counts = people.groupBy(
        "position", "agency", "old_agency", "was_present", "stays"
    ).count()
    position = col("position")
    agency = col("agency")
    old_agency = col("old_agency")
    is_transfer = col("was_present") & (old_agency != agency)
    # Metric name -> (month position, agency, condition) under which a group is counted.
    metric_specs = {
        "opening": (position + 1, agency, lit(True)),
        "joiners": (position, agency, ~col("was_present")),
        "leavers": (position + 1, agency, ~col("stays")),
        "moved_in": (position, agency, is_transfer),
        "moved_out": (position, old_agency, is_transfer),
        "closing": (position, agency, lit(True)),
    }
    metric_structs = [
        struct(
            lit(metric).alias("figure"),
            position_col.alias("position"),
            agency_col.alias("agency"),
            condition.alias("applies"),
        )
        for metric, (position_col, agency_col, condition) in metric_specs.items()
    ]
    sums = [
        sum_where(col("figure") == metric, "count").alias(metric)
        for metric in metric_specs
    ]
    return (
        counts.select("count", inline(array(*metric_structs)))
        .filter(col("applies") & position.between(2, len(timeline)))
        .groupBy(timeline.at(position).alias("snapshot"), agency)
        .agg(*sums)
    )


def count_agency_transfers(roster: DataFrame, timeline: Timeline) -> DataFrame:
    """Count transfers per source and destination agency, ignoring changes across an absence."""
    is_newly_appointed = (col("old_has_role") == labels.NO) & (
        col("has_role") == labels.YES
    )
    return (
        with_adjacent_months(roster, timeline, ["agency", "has_role"])
        .filter("was_present and old_agency != agency")
        .groupBy(
            col("old_agency").alias("from_agency"), col("agency").alias("to_agency")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("person_key").alias("people"),
            count_if(is_newly_appointed).alias("with_new_role"),
        )
    )


def classify_grade_changes(
    roster: DataFrame, timeline: Timeline, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Classify changes between grades on the career ladder in consecutive months.

    One grade up is a progression within a class, or a promotion into the next class. Several grades
    up is a jump and any move down is a regression; both usually indicate a registry error.
    """
    old = col("old_grade")
    new = col("grade")
    grade_delta = col("rungs")
    change_type = (
        when(grade_delta < 0, "regression")
        .when(grade_delta > 1, "jump")
        .when(
            substring_index(old, "-", 1) == substring_index(new, "-", 1), "progression"
        )
        .otherwise("promotion")
    )
    return (
        with_adjacent_months(roster, timeline, ["grade", "has_role"])
        .filter(col("was_present") & (old != new))
        .filter(old.isin(career.ladder) & new.isin(career.ladder))
        .withColumn(
            "rungs", position_in(career.ladder, new) - position_in(career.ladder, old)
        )
        .select(
            *PERSON_MONTH_KEYS,
            old.alias("from_grade"),
            new.alias("to_grade"),
            grade_delta,
            change_type.alias("kind"),
            (col("old_has_role") == labels.YES).alias("had_role"),
        )
    )


def compute_time_in_grade(
    roster: DataFrame,
    timeline: Timeline,
    career: Career = IT_ANALYSTS,
    months_with_role: int = 12,
    months_without_role: int = 18,
) -> DataFrame:
    """Compute the observed time in grade for each current member below the top grade.

    Time is measured in calendar months from ``since``, the first snapshot of their current period
    at that grade. Absences and grades outside the career ladder do not reset it. ``is_lower_bound``
    is true for people never observed at another grade. ``is_due`` indicates whether the progression
    interval, which is shorter for role holders, has elapsed; it is null if that is unknown.
    """
    window = _person_window()
    entered_grade = ~lag("grade").over(window).eqNullSafe(col("grade"))
    months_in_grade = months_between(
        snapshot_end("snapshot"), snapshot_end("since")
    ).cast("int")
    has_role = col("has_role") == labels.YES
    is_due = months_in_grade >= when(has_role, months_with_role).otherwise(
        months_without_role
    )
    return (
        roster.filter(col("grade").isin(career.ladder))
        .withColumn("since", when(entered_grade, col("snapshot")))
        .withColumns(
            {"since": F.max("since").over(window), "stays": count("since").over(window)}
        )
        .filter(timeline.is_last() & (col("grade") != career.ladder[-1]))
        .select(
            "person_key",
            "grade",
            "has_role",
            "since",
            months_in_grade.alias("months_waited"),
            (col("stays") == 1).alias("is_lower_bound"),
            when(is_due | (col("stays") > 1), is_due).alias("is_due"),
        )
    )


def role_spells(
    roster: DataFrame, timeline: Timeline, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Return each person's spells (continuous periods of holding a role) and their outcomes.

    A spell is "ongoing" in the latest month, "ended" if the person stayed on without a role, and
    "left" if they left the roster. Changing role or agency does not end it.
    """
    outcome = (
        when(timeline.is_last("last_snapshot"), "ongoing")
        .when(col("stays"), "ended")
        .otherwise("left")
    )
    return (
        with_adjacent_months(roster, timeline)
        .filter(col("has_role") == labels.YES)
        .withColumn("spell", col("position") - row_number().over(_person_window()))
        .groupBy("person_key", "spell")
        .agg(
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
            count("*").alias("snapshots"),
            count_distinct("role_label").alias("roles"),
            F.max(level_order("role_label", career)).alias("top_level"),
            every("stays").alias("stays"),
        )
        .withColumn("outcome", outcome)
        .drop("spell", "stays")
    )


def detect_role_events(roster: DataFrame) -> DataFrame:
    """Detect each person's appointments, dismissals and role changes, even across an absence."""
    old = col("old_role")
    new = col("new_role")
    window = _person_window()
    event_type = (
        when(old == labels.NO_ROLE, "appointed")
        .when(new == labels.NO_ROLE, "dismissed")
        .otherwise("changed")
    )
    return (
        roster.select(
            *PERSON_MONTH_KEYS,
            lag("snapshot").over(window).alias("previous_snapshot"),
            lag("role_label").over(window).alias("old_role"),
            col("role_label").alias("new_role"),
        )
        .filter(old != new)
        .select(
            *PERSON_MONTH_KEYS,
            event_type.alias("event_type"),
            "previous_snapshot",
            old,
            new,
        )
    )


def retention_by_intake(roster: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute retention for each monthly intake cohort, in its first and every later month."""
    start, age = col("start"), col("age")
    counts = (
        roster.withColumn("position", timeline.position())
        .withColumn("start", F.min("position").over(Window.partitionBy("person_key")))
        .groupBy(start, (col("position") - start).alias("age"))
        .count()
    )
    # The map has at most one entry per month; missing ages are filled in from the timeline.
    present_by_age = map_from_entries(collect_list(struct(age, "count")))
    return (
        counts.groupBy(start)
        .agg(present_by_age.alias("by_age"))
        .withColumn("age", explode(sequence(lit(0), len(timeline) - start)))
        .select(
            timeline.at(start).alias("intake"),
            timeline.at(start + age).alias("snapshot"),
            age,
            try_element_at("by_age", lit(0)).alias("intake_size"),
            coalesce(try_element_at("by_age", age), lit(0)).alias("present"),
        )
        .withColumn("pct", percent("present", "intake_size"))
    )


def _person_window() -> WindowSpec:
    return Window.partitionBy("person_key").orderBy("snapshot")
