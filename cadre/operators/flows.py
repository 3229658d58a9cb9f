"""Yearly entries, departures and net headcount change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cadre import labels
from cadre.functions.numbers import percent
from cadre.functions.text import matches_whole
from cadre.operators.ranking import with_dense_rank, report_window

FIRST_YEAR = 2010


def filter_valid_departure_lines(report: DataFrame) -> DataFrame:
    """Return report lines with a valid year and count, adding ``flow_year`` and ``departures``.

    This excludes footers, empty lines and annotated years such as "2015*".
    """
    return report.filter(_has_year() & _has_count()).withColumns(
        {
            "flow_year": col("year_text"),
            "departures": col("quantity_text").try_cast("bigint"),
        }
    )


def filter_invalid_departure_lines(report: DataFrame) -> DataFrame:
    """Return the lines that have a year but no valid count, for manual review."""
    return report.filter(_has_year() & ~coalesce(_has_count(), lit(False)))


def sum_departures_by_year(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum yearly ``departures`` from :func:`filter_valid_departure_lines`, including duplicates."""
    return lines.groupBy(*by, "flow_year").agg(F.sum("departures").alias("departures"))


def sum_departures_across_exports(lines: DataFrame) -> DataFrame:
    """Sum yearly departures across all units' exports, and count the exports covering each year."""
    return (
        sum_departures_by_year(lines, ["export_id"])
        .groupBy("flow_year")
        .agg(F.sum("departures").alias("departures"), count("*").alias("exports"))
    )


def flow_balance(
    entries: DataFrame, departures: DataFrame, since: int = FIRST_YEAR
) -> DataFrame:
    """Compute yearly entries, departures and net change, starting from the year ``since``.

    A year missing from one input is filled with 0. If there is no departure data at all, even
    before ``since``, there is nothing to compare against and the result is empty.

    Args:
        entries: ``entry_year`` and ``n``, as returned by
            :func:`~cadre.operators.reports.count_entries_by_year`.
        departures: ``flow_year`` and ``departures``; a year may appear more than once.
    """
    combined = entries.selectExpr(
        "entry_year as flow_year", "n as entries"
    ).unionByName(
        departures.select("flow_year", "departures"), allowMissingColumns=True
    )
    yearly_totals = (
        combined.groupBy("flow_year")
        .agg(F.sum("entries").alias("entries"), F.sum("departures").alias("departures"))
        .withColumn("reported_years", count("departures").over(report_window()))
        .filter(
            (col("reported_years") > 0) & (col("flow_year").try_cast("double") >= since)
        )
        .drop("reported_years")
        .fillna(0)
    )
    net = col("entries") - col("departures")
    return with_dense_rank(
        yearly_totals.withColumns({"net": net, "is_gain": net >= 0}), ["flow_year"]
    )


def with_running_net(balance: DataFrame) -> DataFrame:
    """Add ``running_net``, the cumulative net change through each year."""
    return balance.withColumn(
        "running_net", F.sum("net").over(report_window().orderBy("flow_year"))
    )


def attrition_summary(balance: DataFrame) -> DataFrame:
    """Return the balance totals, with departures as a percentage of entries.

    Entries count only people who are still on the roster, so the rate can exceed 100.
    """
    totals = balance.agg(
        *(F.sum(name).alias(name) for name in ("entries", "departures", "net"))
    )
    return totals.fillna(0).withColumn(
        "attrition_pct", percent("departures", "entries")
    )


def unpivot_flows(balance: DataFrame) -> DataFrame:
    """Unpivot the balance to one row per year and movement type, including zeros."""
    movement_labels = {"entries": labels.ENTRIES, "departures": labels.DEPARTURES}
    return balance.withColumnsRenamed(movement_labels).unpivot(
        "flow_year", list(movement_labels.values()), "movement", "n"
    )


def _has_year() -> Column:
    return matches_whole("year_text", "[0-9]+")


def _has_count() -> Column:
    return matches_whole("quantity_text", "[0-9]{1,9}")
