"""Month-over-month career queries, computed directly from the registry."""

from pyspark.sql import DataFrame, SparkSession

from cadre.operators import exits, mobility, movement, trends
from cadre.operators.enrich import enrich_roster
from cadre.operators.identity import resolve_person_identities
from cadre.operators.links import get_first_links
from cadre.operators.roster import (
    build_all_careers_roster,
    build_roster,
    build_roster_with_timeline,
)
from cadre.operators.timeline import Timeline
from cadre.sources.scratch import leaves_only_result
from cadre.sources.tables import load


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs and their month-over-month change."""
    return trends.monthly_kpi_trend(
        enrich_roster(build_roster(load(spark, data_dir, "registry")))
    )


def top_agencies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten largest agencies with their rank in the previous month."""
    return trends.get_top_agencies_by_month(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def career_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all careers by month."""
    return trends.compare_careers(
        build_all_careers_roster(load(spark, data_dir, "registry"))
    )


def secondment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute staff secondment flows between agencies."""
    return trends.compute_secondment_flows(
        get_first_links(load(spark, data_dir, "registry"))
    )


def joiners_and_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each agency's monthly headcount change by movement type."""
    return movement.joiners_and_leavers(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect field-level changes for each person between consecutive months."""
    return movement.roster_changes(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def agency_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between each pair of agencies."""
    return movement.count_agency_transfers(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def agency_mobility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agencies by PageRank over the staff transfer graph."""
    return mobility.compute_agency_pagerank(agency_transfers(spark, data_dir))


def role_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous periods in a role."""
    return movement.role_spells(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def grade_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify grade changes as progressions, promotions or anomalies."""
    return movement.classify_grade_changes(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def progression_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in grade for current members and identify who is due for progression."""
    archive = load(spark, data_dir, "registry_archive")
    return movement.compute_time_in_grade(*build_roster_with_timeline(archive))


@leaves_only_result
def explain_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly exits by kind: reissued IDs, absences, unresolved cases and actual departures."""
    return exits.count_exits_by_kind(*_load_archive_with_exits(spark, data_dir))


@leaves_only_result
def reconcile_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile departure notices against the registry archive for each person."""
    notices = exits.filter_valid_notices(load(spark, data_dir, "departure_notices"))
    return exits.reconcile_departures(
        *_load_archive_with_exits(spark, data_dir), notices
    )


@leaves_only_result
def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit rate and survival probability for each year of service."""
    return exits.build_survival_table(*_load_archive_with_exits(spark, data_dir))


def retention_by_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of each monthly intake cohort in subsequent months."""
    return movement.retention_by_intake(
        *build_roster_with_timeline(load(spark, data_dir, "registry"))
    )


def _load_archive_with_exits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Timeline]:
    archive = load(spark, data_dir, "registry_archive")
    roster, timeline = build_roster_with_timeline(archive)
    return (
        exits.with_exits(roster, timeline, resolve_person_identities(archive)),
        timeline,
    )
