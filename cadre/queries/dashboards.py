"""Queries for full dashboards, their filters and their exports."""

from pyspark.sql import DataFrame, SparkSession

from cadre import labels
from cadre.operators import facets
from cadre.plans import dashboards
from cadre.queries import reports, rosters
from cadre.sources.scratch import leaves_only_result, new_scratch_path
from cadre.sources.tables import load


@leaves_only_result
def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the four filters, in display order."""
    return facets.get_facet_values(reports.enrich_roster(spark, data_dir))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every saved filter selection."""
    selections = load(spark, data_dir, "selections")
    return facets.selection_kpis(reports.enrich_roster(spark, data_dir), selections)


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of KPIs for every filter combination."""
    roster = load(spark, data_dir, "published_roster")
    return dashboards.publish_facet_cube(roster, new_scratch_path(spark, "cube"))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard for every saved filter selection."""
    return dashboards.publish_dashboard(
        load(spark, data_dir, "published_roster"),
        load(spark, data_dir, "departures"),
        load(spark, data_dir, "selections"),
        new_scratch_path(spark, "dashboard"),
    )


def publish_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all monthly rosters and publish the latest month's dashboard under its month label."""
    return dashboards.publish_current_month(
        rosters.build_roster(spark, data_dir),
        load(spark, data_dir, "departures"),
        load(spark, data_dir, "selections"),
        new_scratch_path(spark, "current-month"),
    )


def legacy_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panels specific to the legacy dashboard for every saved filter selection."""
    return dashboards.publish_legacy_dashboard(
        load(spark, data_dir, "published_roster"),
        load(spark, data_dir, "selections"),
        new_scratch_path(spark, "legacy-dashboard"),
        reports.AS_OF,
    )


def registry_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's roster and its unfiltered dashboard from the raw registry."""
    registry = load(spark, data_dir, "registry")
    return dashboards.publish_monthly_dashboards(
        registry, new_scratch_path(spark, "monthly-dashboards")
    )


def export_filtered_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the role holders of class B as CSV, and read the export back."""
    return dashboards.export_roster(
        load(spark, data_dir, "published_roster"),
        new_scratch_path(spark, "export"),
        label="Dezembro de 2024",
        selection=facets.Selection(has_role=labels.YES, grade_class="B"),
    )
