"""Bulk-load the data folders of multiple dashboard sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.roles import has_level
from cadre.operators.enrich import enrich_roster, with_unknown_role_class
from cadre.operators.flows import filter_valid_departure_lines, sum_departures_by_year
from cadre.plans.departures import validate_departures
from cadre.sources.scratch import leaves_only_result, stage
from cadre.sources.sites import (
    read_site_departure_reports,
    read_site_labels,
    read_site_rosters,
)


def load_site_rosters(files: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Load and enrich each site's roster. Roles are marked unknown if a file has no role column."""
    enriched = enrich_roster(read_site_rosters(files), career)
    return with_unknown_role_class(enriched, ~col("has_role_column")).drop(
        "has_role_column"
    )


@leaves_only_result
def load_site_departures(files: DataFrame, output: str) -> DataFrame:
    """Sum departures by site and year, writing lines with invalid counts to ``output/quarantine``."""
    valid_lines = validate_departures(stage(read_site_departure_reports(files)), output)
    return sum_departures_by_year(valid_lines, ["site_id"])


def check_site_readiness(files: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return each site's month label, roster and departure counts, and report readiness.

    ``status`` is "no_data" without roster rows, "no_balance" without departures, otherwise "ready".
    """
    roster_stats = (
        load_site_rosters(files, career)
        .groupBy("site_id")
        .agg(
            count("*").alias("roster_rows"),
            count_if(has_level("level_order")).alias("fce_holders"),
        )
    )
    departure_stats = (
        sum_departures_by_year(
            filter_valid_departure_lines(read_site_departure_reports(files)),
            ["site_id"],
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("departure_years"), F.sum("departures").alias("departures")
        )
    )
    status = (
        when(col("roster_rows") == 0, "no_data")
        .when(col("departure_years") == 0, "no_balance")
        .otherwise("ready")
    )
    return (
        read_site_labels(files)
        .join(roster_stats, "site_id", "left")
        .join(departure_stats, "site_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )
