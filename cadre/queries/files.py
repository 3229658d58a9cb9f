"""Queries over uploaded dumps and dashboard data folders."""

from pyspark.sql import DataFrame, SparkSession

from cadre.plans import intake, sites
from cadre.plans.landing import LandingRun
from cadre.sources import uploads
from cadre.sources.scratch import new_scratch_path
from cadre.sources.sites import read_site_labels
from cadre.sources.tables import load


def monthly_roster_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a roster file and a month label for every inbox's monthly upload."""
    return intake.run_monthly_etl(
        load(spark, data_dir, "inbox_files"), new_scratch_path(spark, "etl")
    )


def discover_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump selected for each inbox and month."""
    return uploads.discover_inputs(load(spark, data_dir, "inbox_files"))


def read_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all usable dumps into one staging table, numbered in file order."""
    files = load(spark, data_dir, "inbox_files")
    return intake.stage_dump_records(files, new_scratch_path(spark, "records"))


def validate_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload is a valid replacement for a roster."""
    files = load(spark, data_dir, "inbox_files")
    return intake.validate_uploads(files, new_scratch_path(spark, "validation")).select(
        "file_id",
        "inbox_id",
        "status",
        "records",
        "cohort_people",
        "has_id",
        "has_link_type",
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the headers of uploaded dumps."""
    files = load(spark, data_dir, "inbox_files")
    return intake.report_header_drift(files, new_scratch_path(spark, "headers"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people added, removed or changed in a month's roster by each re-upload."""
    files = load(spark, data_dir, "inbox_files")
    return intake.audit_corrections(files, new_scratch_path(spark, "corrections"))


def free_processed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land uploads as files, publish the archives, delete processed copies and report outcomes."""
    run = LandingRun(spark, new_scratch_path(spark, "landing"))
    return run.process(load(spark, data_dir, "inbox_files")).drop(
        "file_name", "reason", "path"
    )


def read_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sites' roster files into one enriched table."""
    return sites.load_site_rosters(load(spark, data_dir, "dashboard_files"))


def read_departure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each site's departures per year."""
    files = load(spark, data_dir, "dashboard_files")
    return sites.load_site_departures(files, new_scratch_path(spark, "departures"))


def read_snapshot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each site's month label from its metadata file, falling back to the default."""
    return read_site_labels(load(spark, data_dir, "dashboard_files"))


def load_dashboard_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's folder contents and report readiness."""
    return sites.check_site_readiness(load(spark, data_dir, "dashboard_files"))
