"""Forecast next year's departures and project a career's monthly headcount."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    regr_slope,
    when,
)

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.grades import grade_class
from cadre.functions.text import position_in
from cadre.operators.flows import FIRST_YEAR, sum_departures_by_year
from cadre.operators.movement import with_adjacent_months
from cadre.operators.timeline import Timeline
from cadre.sources.tables import empty_table

OTHER_CLASS = "OUTRA"

_PROJECTION_SCHEMA = "months_ahead int, grade_class string, headcount double"
_EPSILON = 1e-9


def forecast_departures(
    flow_records: DataFrame, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Fit a least-squares trend to each unit's yearly departures and forecast the next year.

    Years with no records are treated as missing rather than 0, a single year gives a zero slope,
    and forecasts are clipped at 0. The forecast year follows the latest year reported by any unit.
    """
    year = col("year")
    history = (
        sum_departures_by_year(
            flow_records.filter(length("flow_year") == 4), ["export_id"]
        )
        .withColumn("year", col("flow_year").try_cast("int"))
        .filter(year >= start_year)
    )
    trends = history.groupBy("export_id").agg(
        F.count("*").alias("year_count"),
        coalesce(regr_slope("departures", year), lit(0.0)).alias("slope"),
        avg(year).alias("mean_year"),
        avg("departures").alias("mean_departures"),
    )
    trend_value = expr("mean_departures + slope * (forecast_year - mean_year)")
    return trends.withColumn(
        "forecast_year", history.agg(F.max(year) + 1).scalar()
    ).select(
        "export_id",
        "year_count",
        _zero_if_negligible(col("slope")).alias("slope"),
        "forecast_year",
        _zero_if_negligible(greatest(trend_value, lit(0.0))).alias("forecast"),
    )


def project_class_headcounts(
    roster: DataFrame,
    timeline: Timeline,
    months: int = 24,
    career: Career = IT_ANALYSTS,
) -> DataFrame:
    """Project the expected monthly headcount per class using a Markov chain.

    Transition and attrition rates are estimated from consecutive rosters, and arrivals use the
    historical monthly mean. Classes outside the career are grouped together. Transitions are
    aggregated in Spark, so only a few rows per pair of classes are collected to the driver.
    """
    if len(timeline) < 2:
        return empty_table(roster.sparkSession, _PROJECTION_SCHEMA)
    states = [*career.classes, OTHER_CLASS]
    state_index = (
        coalesce(position_in(career.classes, grade_class("grade")), lit(len(states)))
        - 1
    )
    counts = (
        with_adjacent_months(
            roster.withColumn("state", state_index), timeline, ["state"]
        )
        .groupBy(
            "state",
            when(col("was_present"), col("old_state")).alias("origin"),
            (col("position") == 1).alias("in_first_month"),
            timeline.is_last().alias("in_last_month"),
        )
        .agg(F.count("*").alias("people"))
    )

    headcount, exposure, arrivals = np.zeros((3, len(states)))
    transition_counts = np.zeros((len(states), len(states)))
    for row in counts.collect():
        (headcount if row.in_last_month else exposure)[row.state] += row.people
        if row.origin is not None:
            transition_counts[row.origin, row.state] += row.people
        elif not row.in_first_month:
            arrivals[row.state] += row.people
    # Classes with no observations default to 100% retention.
    transition_matrix = np.divide(
        transition_counts,
        exposure[:, None],
        out=np.eye(len(states)),
        where=exposure[:, None] > 0,
    )
    mean_arrivals = arrivals / (len(timeline) - 1)

    projection = []
    for months_ahead in range(months + 1):
        projection += [
            {"months_ahead": months_ahead, "grade_class": name, "headcount": count}
            for name, count in zip(states, headcount)
        ]
        headcount = mean_arrivals + headcount @ transition_matrix
    return roster.sparkSession.createDataFrame(
        pa.Table.from_pylist(projection), _PROJECTION_SCHEMA
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
