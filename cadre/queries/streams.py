"""Streaming queries that process all available input and return the final stored result."""

from pyspark.sql import DataFrame, SparkSession

from cadre.queries import reports
from cadre.sources.scratch import new_scratch_path
from cadre.sources.tables import stream_input, table_path
from cadre.streaming.counters import LiveFlowBalance, LoadMonitor
from cadre.streaming.refresh import RosterRefresh
from cadre.streaming.rosters import LiveHeadcounts, LiveRoleFeed, LiveRoster


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each inbox's monthly rosters from the latest valid archive by arrival time."""
    job = RosterRefresh(spark, new_scratch_path(spark, "refresh"))
    return job.catch_up(_read_stream(spark, data_dir, "inbox_files"))


def stream_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming registry rows into the monthly rosters."""
    job = LiveRoster(spark, new_scratch_path(spark, "live-roster"))
    return job.catch_up(_read_stream(spark, data_dir, "registry"))


def stream_agency_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update headcounts per month and agency."""
    job = LiveHeadcounts(spark, new_scratch_path(spark, "live-headcounts"))
    return job.catch_up(_read_stream(spark, data_dir, "registry"))


def stream_role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of appointments, role changes and dismissals."""
    job = LiveRoleFeed(spark, new_scratch_path(spark, "role-feed"))
    return job.catch_up(_read_stream(spark, data_dir, "registry"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registry loads by day."""
    job = LoadMonitor(spark, new_scratch_path(spark, "load-monitor"))
    return job.catch_up(_read_stream(spark, data_dir, "registry"))


def stream_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the yearly balance and its running total as departures are reported."""
    job = LiveFlowBalance(
        reports.enrich_roster(spark, data_dir), new_scratch_path(spark, "live-balance")
    )
    return job.catch_up(_read_stream(spark, data_dir, "departures"))


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_input(spark, table_path(data_dir, table), table)
