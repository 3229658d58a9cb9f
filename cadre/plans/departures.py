"""Compile and validate departure reports, quarantining invalid records."""

from pyspark.sql import DataFrame

from cadre.operators import flows
from cadre.operators.notices import find_rejected_notices, count_departures_by_year
from cadre.sources.published import write_departure_reports
from cadre.sources.tables import write_table


def validate_departures(report: DataFrame, output: str) -> DataFrame:
    """Return a report's valid lines; write those with an invalid count to ``output/quarantine``."""
    write_table(flows.filter_invalid_departure_lines(report), output, "quarantine")
    return flows.filter_valid_departure_lines(report)


def compile_departure_reports(notices: DataFrame, output: str) -> DataFrame:
    """Aggregate notices into a yearly report per career and return ``output/departures``.

    That table holds the lines for all careers, and ``output/reports`` holds them as the CSV files
    read by dashboards. Rejected notices are written to ``output/quarantine`` with the reason.
    A rerun overwrites all three, removing the report of any career that no longer has notices.
    """
    write_table(find_rejected_notices(notices), output, "quarantine")
    yearly_counts = write_table(count_departures_by_year(notices), output, "departures")
    write_departure_reports(yearly_counts, f"{output.rstrip('/')}/reports")
    return yearly_counts
