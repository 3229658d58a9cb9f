"""Attrition analysis: roster exits, departure notices and a survival table.

An *exit* is an ID that is on one roster but not the next. Its kind is the first that applies:

- ``reissued``: the same person is on the next roster under another ID;
- ``returned``: they reappear, under any ID, within a window of calendar months after that roster;
- ``pending``: the window extends past the latest roster, so the outcome is not yet known;
- ``departed``: all other exits.

People are matched across IDs by :func:`~cadre.operators.identity.resolve_person_identities`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lead,
    lit,
    max_by,
    product,
    when,
)

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import month_index, parse_date, snapshot_end
from cadre.functions.text import strip
from cadre.operators.links import filter_base_rows
from cadre.operators.movement import with_adjacent_months
from cadre.operators.ranking import report_window
from cadre.operators.timeline import Timeline
from cadre.sources.scratch import stage

WINDOW_MONTHS = 12
EXIT_KINDS = ("reissued", "returned", "pending", "departed")


def with_exits(
    roster: DataFrame,
    timeline: Timeline,
    identities: DataFrame,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Add ``exit``, the kind of exit that follows each roster row, or null if there is none.

    Also adds the month's ``position``, and ``is_settled``: whether there is a next roster whose
    return window has closed, so that all departures after this month are known.
    """
    position = col("position")
    next_seen_position = col("seen_again")
    identity_lookup = identities.selectExpr("person_id as person_key", "identity_id")
    person_months = stage(
        with_adjacent_months(
            roster.select("snapshot", "person_key", "service_entry"), timeline
        ).join(identity_lookup, "person_key")
    )
    identity_months = stage(
        person_months.select("identity_id", position)
        .distinct()
        .withColumn(
            "seen_again",
            lead(position).over(Window.partitionBy("identity_id").orderBy(position)),
        )
    )
    window_end = _month_at(timeline, position + 1) + window_months
    is_settled = coalesce(
        window_end <= _month_at(timeline, lit(len(timeline))), lit(False)
    )
    kind = (
        when(col("stays") | timeline.is_last(), None)
        .when(next_seen_position == position + 1, "reissued")
        .when(_month_at(timeline, next_seen_position) <= window_end, "returned")
        .when(~is_settled, "pending")
        .otherwise("departed")
    )
    joined = person_months.join(identity_months, ["identity_id", "position"])
    return joined.withColumns({"exit": kind, "is_settled": is_settled})


def count_exits_by_kind(person_months: DataFrame, timeline: Timeline) -> DataFrame:
    """Count each month's exits by kind, to separate real attrition from registry noise.

    Here and below, ``person_months`` is the output of :func:`with_exits`.
    """
    counts = (count_if(col("exit") == kind).alias(kind) for kind in EXIT_KINDS)
    return (
        person_months.filter(~timeline.is_last())
        .groupBy(timeline.at(col("position") + 1).alias("snapshot"))
        .agg(count("exit").alias("exits"), *counts)
    )


def filter_valid_notices(notices: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return ``person_key`` and ``left_on`` for notices with an ID, career title and valid date."""
    left_on = parse_date(strip("left_on")).alias("left_on")
    return (
        filter_base_rows(notices, career)
        .select(col("person_id").alias("person_key"), left_on)
        .dropna()
    )


def reconcile_departures(
    person_months: DataFrame, timeline: Timeline, notices: DataFrame
) -> DataFrame:
    """Reconcile valid notices with the rosters, for each ID with a notice or a final departure.

    ``status`` is the first that applies: "unreported" if there is no notice; "unknown_person" if
    the ID is on no roster; "listed_after" if it is listed more than a month after the latest
    notice's month; "dropped_early" if it was permanently removed before that month; otherwise
    "consistent".
    """
    reported = notices.groupBy("person_key").agg(
        count("*").alias("notices"), F.max("left_on").alias("left_on")
    )
    observed = person_months.groupBy("person_key").agg(
        F.max("position").alias("last"),
        max_by(col("exit") == "departed", "position").alias("departed"),
    )
    last_position = col("last")
    departure_month = month_index("left_on")
    status = (
        when(col("notices") == 0, "unreported")
        .when(last_position.isNull(), "unknown_person")
        .when(_month_at(timeline, last_position) > departure_month + 1, "listed_after")
        .when(_month_at(timeline, last_position + 1) < departure_month, "dropped_early")
        .otherwise("consistent")
    )
    return (
        observed.join(reported, "person_key", "full")
        .fillna(0, "notices")
        .filter("notices > 0 or departed")
        .withColumns({"status": status, "last_seen": timeline.at(last_position)})
        .select("person_key", "status", "notices", "left_on", "last_seen")
    )


def build_survival_table(person_months: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the departure rate and cumulative survival per completed year of service.

    Exposure covers only observed service: the months from each settled roster to the next, for
    people whose entry date is known and not in the future. People who joined long before the first
    roster therefore do not contribute to the early years, which avoids survivorship bias.
    """
    position = col("position")
    monthly_survival = 1 - col("departures") / col("person_months")
    tenure_months = _month_at(timeline, position) - month_index(
        parse_date("service_entry")
    )
    exposure_months = _month_at(timeline, position + 1) - _month_at(timeline, position)
    return (
        person_months.filter(col("is_settled") & (tenure_months >= 0))
        .groupBy(floor(tenure_months / 12).cast("int").alias("service_year"))
        .agg(
            F.sum(exposure_months).alias("person_months"),
            count_if(col("exit") == "departed").alias("departures"),
        )
        .withColumn("yearly_rate", 1 - monthly_survival**12)
        .withColumn(
            "survival",
            product(monthly_survival**12).over(report_window().orderBy("service_year")),
        )
    )


def _month_at(timeline: Timeline, position: Column) -> Column:
    """Look up the calendar month at a position, in an array that the optimizer constant-folds."""
    months = [
        month_index(snapshot_end(lit(snapshot))) for snapshot in timeline.snapshots
    ]
    return get(array(*months).cast("array<int>"), position - 1)
