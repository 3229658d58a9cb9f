"""Queries based on probabilistic sketches and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from cadre.models import outlook, peers, staff
from cadre.operators import sketches
from cadre.operators.flows import filter_valid_departure_lines
from cadre.operators.roster import build_roster_with_timeline
from cadre.queries import reports
from cadre.sources.scratch import new_scratch_path
from cadre.sources.tables import load, write_snapshots


def approx_distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per month and agency, and use the sketches to estimate distinct staff counts."""
    staff_sketches = sketches.build_staff_sketches(load(spark, data_dir, "registry"))
    return sketches.estimate_distinct_staff(
        write_snapshots(staff_sketches, new_scratch_path(spark, "staff-sketches"))
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's quartiles and 90th percentile of tenure in years."""
    return sketches.estimate_tenure_quantiles(
        reports.enrich_roster(spark, data_dir), reports.AS_OF
    )


def approx_frequent_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that appear in at least 0.5% of all appointments."""
    return sketches.find_frequent_activities(load(spark, data_dir, "registry"))


def role_holder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current member's probability of holding a role."""
    registry = load(spark, data_dir, "registry")
    return staff.train_role_holder_model(
        registry, new_scratch_path(spark, "role-model")
    )


def leaver_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member's attrition risk for the last four months."""
    roster, timeline = build_roster_with_timeline(load(spark, data_dir, "registry"))
    return staff.train_leaver_risk_model(
        roster, timeline, new_scratch_path(spark, "leaver-model")
    )


def agency_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agencies into five peer groups by class distribution and share of role holders."""
    return peers.cluster_agencies(
        peers.build_agency_profiles(reports.enrich_roster(spark, data_dir))
    )


def departures_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each unit's departure trend and forecast the next year."""
    return outlook.forecast_departures(
        filter_valid_departure_lines(load(spark, data_dir, "departures"))
    )


def class_headcount_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the headcount per class over the next 24 months."""
    roster, timeline = build_roster_with_timeline(load(spark, data_dir, "registry"))
    return outlook.project_class_headcounts(roster, timeline)
