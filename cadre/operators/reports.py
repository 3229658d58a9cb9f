"""The tables behind the dashboard's figures and charts.

Each takes an enriched roster, or its cells, and optionally ``by``: the columns for which to
compute one table each, such as the month or the saved selection. Values compare exactly and sort
by code point. Everything is counted before it is shuffled, so a dominant agency costs no more
than a small one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    min_by,
    percentile,
    struct,
    try_divide,
    unix_date,
    when,
)

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import DAYS_PER_YEAR, parse_date
from cadre.functions.grades import career_order
from cadre.functions.numbers import one_decimal, percent, sum_where
from cadre.functions.roles import has_level
from cadre.operators.cells import count_by, count_role_holders, total
from cadre.operators.ranking import filter_top_k, with_dense_rank, with_share

KPI_FIELDS = ("total", "with_role", "pct", "agencies", "modal_year")


def compute_kpis(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headcount, role holders and their share, distinct agencies and the commonest entry year.

    The unknown year competes too, and the smallest text wins a tie; ``modal_year_n`` is the
    winner's count. One pass counts people per agency and per year, and the figures follow from
    those counts.
    """
    counts = roster.groupingSets(
        [[*by, "agency"], [*by, "entry_year"]], *by, "agency", "entry_year"
    ).agg(total(roster).alias("n"), count_role_holders(roster).alias("holders"))
    is_year = col("entry_year").isNotNull()
    n = col("n")
    commonest = min_by("entry_year", when(is_year, struct(-n, "entry_year")))
    return (
        counts.groupBy(*by)
        .agg(
            sum_where(is_year, n).alias("total"),
            sum_where(is_year, "holders").alias("with_role"),
            count("agency").alias("agencies"),
            coalesce(commonest, lit(labels.NO_VALUE)).alias("modal_year"),
            coalesce(F.max(when(is_year, n)), lit(0)).alias("modal_year_n"),
        )
        .withColumn("pct", percent("with_role", "total"))
        .select(*by, *KPI_FIELDS, "modal_year_n")
    )


def mean_tenure(roster: DataFrame, as_of: date, by: Sequence[str] = ()) -> DataFrame:
    """Mean years in public service on the day ``as_of``, among people with a valid entry date."""
    n = col("n")
    days_served = n * unix_date(lit(as_of)) - col("entry_days")
    return (
        roster.groupBy(*by)
        .agg(
            total(roster, "dated_people").alias("n"),
            total(roster, "entry_days").alias("entry_days"),
        )
        .select(
            *by, n, (try_divide(days_served, n) / DAYS_PER_YEAR).alias("mean_years")
        )
        .withColumn("shown_years", one_decimal(col("mean_years")))
    )


def top_agencies(roster: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` agencies with the most people; ties go by name."""
    return filter_top_k(count_by(roster, ["agency"], by), k, [desc("n"), "agency"], by)


def restrict_to_top_agencies(roster: DataFrame, k: int = 10) -> DataFrame:
    """The people who work in the ``k`` largest agencies. Only ``k`` names are broadcast."""
    largest = broadcast(top_agencies(roster, k).select("agency"))
    return roster.join(largest, "agency", "left_semi").select(*roster.columns)


def top_agencies_by_role(
    roster: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` largest agencies split by role flag.

    People without a flag count towards an agency's size but get no row.
    """
    counts = (
        roster.dropna(subset="agency")
        .groupBy(*by, "agency", "has_role")
        .agg(total(roster).alias("n"))
        .withColumn("agency_total", F.sum("n").over(Window.partitionBy(*by, "agency")))
    )
    return filter_top_k(counts, k, [desc("agency_total"), "agency"], by).dropna(
        subset="has_role"
    )


def compute_agency_role_rate(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every agency's headcount, role holders and their percentage to one decimal."""
    return (
        roster.dropna(subset="agency")
        .groupBy(*by, "agency")
        .agg(
            total(roster).alias("total"), count_role_holders(roster).alias("with_role")
        )
        .withColumn("pct", one_decimal(percent("with_role", "total")))
    )


def top_agencies_by_rate(
    roster: DataFrame, k: int = 15, min_size: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` agencies of at least ``min_size`` people with the highest role rate as shown."""
    eligible = compute_agency_role_rate(roster, by).filter(col("total") >= min_size)
    return filter_top_k(eligible, k, [desc("pct"), "agency"], by)


def count_by_grade_and_role(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """People per grade and role flag, with each flag's share of its grade."""
    counts = count_by(roster, ["grade", "has_role"], by)
    return with_dense_rank(with_share(counts, [*by, "grade"]), ["grade"], by)


def count_entries_by_year(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """People per known year of entry into public service. Years without entries get no row."""
    counts = count_by(
        roster, ["entry_year"], by, col("entry_year") != labels.UNKNOWN_YEAR
    )
    return with_dense_rank(counts, ["entry_year"], by)


def class_by_role(
    roster: DataFrame, career: Career = IT_ANALYSTS, by: Sequence[str] = ()
) -> DataFrame:
    """People per known class and role flag, in career order."""
    counts = count_by(roster, ["grade_class", "has_role"], by, _has_class())
    return _rank_in_career_order(counts, career, by)


def class_distribution(
    roster: DataFrame, career: Career = IT_ANALYSTS, by: Sequence[str] = ()
) -> DataFrame:
    """Each known class's headcount and share, in career order."""
    counts = count_by(roster, ["grade_class"], by, _has_class())
    return _rank_in_career_order(with_share(counts, by), career, by)


def build_class_role_matrix(
    roster: DataFrame, career: Career = IT_ANALYSTS, by: Sequence[str] = ()
) -> DataFrame:
    """Known classes against the two role flags, in career order. Other flags count in neither."""
    flags = {labels.YES: "with_role", labels.NO: "without_role"}
    matrix = (
        count_by(roster, ["grade_class", "has_role"], by, _has_class())
        .groupBy(*by, "grade_class")
        .pivot("has_role", list(flags))
        .sum("n")
        .withColumnsRenamed(flags)
        .fillna(0, list(flags.values()))
    )
    return _rank_in_career_order(matrix, career, by)


def compute_role_type_distribution(
    roster: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """People with a role label per type of role, largest first. The role flag plays no part."""
    counts = count_by(roster, ["role_type"], by, col("role_type") != labels.NO_ROLE)
    return with_dense_rank(with_share(counts, by), [desc("n"), "role_type"], by)


def compute_level_histogram(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Holders per level of the career's role family, lowest level first."""
    counts = count_by(
        roster, ["level_order", "level_label"], by, has_level("level_order")
    )
    return with_dense_rank(counts, ["level_order"], by)


def mean_level_by_class(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean role level per known class to one decimal, highest first."""
    counted = _has_class() & has_level("level_order")
    counts = count_by(roster, ["grade_class", "level_order"], by, counted)
    mean = F.sum(col("level_order") * col("n")) / F.sum("n")
    means = counts.groupBy(*by, "grade_class").agg(
        one_decimal(mean).alias("mean_level"), F.sum("n").alias("n")
    )
    return with_dense_rank(means, [desc("mean_level"), "grade_class"], by)


def compute_years_to_role(roster: DataFrame) -> DataFrame:
    """Per role level, the mean and exact median years of service at the time of appointment.

    Takes roster rows, not cells. The median works from a count per number of days, so its state
    is bounded by the calendar and not by the number of people.
    """
    days, people = col("days"), col("n")
    appointed = roster.withColumn(
        "days", datediff(parse_date("role_entry"), "entry_date")
    )
    counted = has_level("level_order") & (days >= 0)
    waits = count_by(appointed, ["level_order", "days"], where=counted)
    return waits.groupBy("level_order").agg(
        F.sum(people).alias("n"),
        (F.sum(days * people) / F.sum(people) / DAYS_PER_YEAR).alias("mean_years"),
        (percentile(days, 0.5, people) / DAYS_PER_YEAR).alias("median_years"),
    )


def _has_class() -> Column:
    return col("grade_class") != labels.UNKNOWN


def _rank_in_career_order(
    counts: DataFrame, career: Career, by: Sequence[str]
) -> DataFrame:
    return with_dense_rank(counts, career_order("grade_class", career), by)
