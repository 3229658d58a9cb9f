"""Queries on entries and reported departures."""

from pyspark.sql import DataFrame, SparkSession

from cadre.operators import flows
from cadre.plans.departures import compile_departure_reports, validate_departures
from cadre.queries import reports
from cadre.sources.scratch import new_scratch_path
from cadre.sources.tables import load


def compile_departures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every career's yearly report from individual notices, counting each leaver once."""
    notices = load(spark, data_dir, "departure_notices")
    return compile_departure_reports(
        notices, new_scratch_path(spark, "departure-reports")
    )


def clean_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum departures per year across all exports, quarantining invalid lines."""
    return flows.sum_departures_across_exports(
        _load_valid_departure_lines(spark, data_dir)
    )


def flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entries and departures per year since 2010, quarantining invalid lines."""
    entries = reports.entries_by_year(spark, data_dir)
    return flows.flow_balance(entries, _load_valid_departure_lines(spark, data_dir))


def attrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total entries, total departures and the attrition rate since 2010."""
    return flows.attrition_summary(_balance(spark, data_dir))


def unpivot_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the yearly balance to one row per year and movement type."""
    return flows.unpivot_flows(_balance(spark, data_dir))


def _load_valid_departure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_departures(
        load(spark, data_dir, "departures"), new_scratch_path(spark, "departures")
    )


def _balance(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_lines = flows.filter_valid_departure_lines(
        load(spark, data_dir, "departures")
    )
    return flows.flow_balance(reports.entries_by_year(spark, data_dir), valid_lines)
