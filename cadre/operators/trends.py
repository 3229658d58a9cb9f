"""Monthly trends in report metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, try_divide, when

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.numbers import percent
from cadre.functions.roles import has_level, level_order
from cadre.operators.ranking import with_distributed_rank, report_window
from cadre.operators.reports import KPI_FIELDS, compute_agency_role_rate, compute_kpis
from cadre.operators.timeline import Timeline

# Staff may be seconded to another agency only for a role of at least this level.
MIN_SECONDMENT_LEVEL = 13


def monthly_kpi_trend(enriched: DataFrame) -> DataFrame:
    """Compute monthly KPIs, with headcount and role holder changes since the previous snapshot."""
    month_window = report_window().orderBy("snapshot")
    changes = [
        (col(name) - lag(name).over(month_window)).alias(f"{name}_change")
        for name in ("total", "with_role")
    ]
    return compute_kpis(enriched, ["snapshot"]).select(
        "snapshot", *KPI_FIELDS, *changes
    )


def compute_agency_headcounts(roster: DataFrame) -> DataFrame:
    """Count people and role holders per month and agency."""
    return compute_agency_role_rate(roster, by=["snapshot"]).drop("pct")


def get_top_agencies_by_month(
    roster: DataFrame, timeline: Timeline, k: int = 10
) -> DataFrame:
    """Return each month's ``k`` largest agencies and their overall rank in the prior snapshot."""
    agency_window = Window.partitionBy("agency").orderBy("snapshot")
    position = timeline.position()
    is_consecutive = lag(position).over(agency_window) == position - 1
    return (
        with_distributed_rank(
            compute_agency_headcounts(roster), [desc("total"), "agency"], ["snapshot"]
        )
        .withColumn(
            "previous_place", when(is_consecutive, lag("place").over(agency_window))
        )
        .filter(col("place") <= k)
        .select("snapshot", "agency", "place", "total", "with_role", "previous_place")
    )


def compare_careers(
    careers_roster: DataFrame, rules: Career = IT_ANALYSTS
) -> DataFrame:
    """Compute headcount, agency count, role rate and mean role level per month and career."""
    level = when(has_level("level_order"), col("level_order"))
    per_agency = (
        careers_roster.withColumn("level_order", level_order("role_label", rules))
        .groupBy("snapshot", "career", "agency")
        .agg(
            count("*").alias("total"),
            count_if(col("has_role") == labels.YES).alias("with_role"),
            F.sum(level).alias("level_sum"),
            count(level).alias("with_level"),
        )
    )
    metrics = per_agency.groupBy("snapshot", "career").agg(
        F.sum("total").alias("total"),
        F.sum("with_role").alias("with_role"),
        percent(F.sum("with_role"), F.sum("total")).alias("pct"),
        count("agency").alias("agencies"),
        try_divide(F.sum("level_sum"), F.sum("with_level")).alias("mean_level"),
    )
    return with_distributed_rank(metrics, [desc("total"), "career"], ["snapshot"])


def compute_secondment_flows(
    links: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Count members with a role outside their home agency, by month, home and host agency.

    ``fce_below_13`` counts those seconded at a level below ``MIN_SECONDMENT_LEVEL``.
    """
    home = col("home_agency")
    host = col("role_agency")
    level = col("level_order")
    is_seconded = (home != "") & (host != "") & (home != host)
    return (
        links.filter(col("base_row_ord").isNotNull() & is_seconded)
        .withColumn("level_order", level_order("role_label", career))
        .groupBy("snapshot", home, host.alias("host_agency"))
        .agg(
            count("*").alias("people"),
            count_if(has_level(level)).alias("fce_holders"),
            count_if(has_level(level) & (level < MIN_SECONDMENT_LEVEL)).alias(
                "fce_below_13"
            ),
        )
    )
