"""Approximate aggregations using fixed-size sketches, for metrics too costly to compute exactly."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import tenure_years
from cadre.functions.roles import is_role_text
from cadre.functions.text import PLACEHOLDERS, normalize
from cadre.operators.links import is_base_row, is_role_link
from cadre.operators.ranking import report_window

# 2**13 registers give a standard error of about 1.2% with at most 8 kB per sketch.
_HLL_PRECISION = 13
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def build_staff_sketches(
    registry: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of person ids per month and agency."""
    agency = col("agency")
    # Hash the id first, because the sketch ignores empty strings.
    person_hash = xxhash64("person_id")
    member_hash = when(is_base_row(career), person_hash)
    return (
        registry.withColumn("agency", normalize(agency))
        .filter(col("person_id").isNotNull() & ~agency.isin("", *PLACEHOLDERS))
        .groupBy("snapshot", agency)
        .agg(
            count("*").alias("links"),
            hll_sketch_agg(person_hash, _HLL_PRECISION).alias("people"),
            hll_sketch_agg(member_hash, _HLL_PRECISION).alias("cohort_people"),
        )
    )


def estimate_distinct_staff(
    sketches: DataFrame, snapshots: Collection[str] | None = None
) -> DataFrame:
    """Estimate the distinct people per agency across the given snapshots (all by default)."""
    if snapshots is not None:
        sketches = sketches.filter(col("snapshot").isin(list(snapshots)))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("people", "cohort_people")
    )
    return sketches.groupBy("agency").agg(F.sum("links").alias("links"), *estimates)


def estimate_tenure_quantiles(enriched: DataFrame, as_of: date) -> DataFrame:
    """Estimate each agency's quartiles and 90th percentile of years in service at ``as_of``."""
    quantiles = percentile_approx(
        tenure_years("entry_date", as_of), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        enriched.dropna(subset="agency")
        .groupBy("agency")
        .agg(count("entry_date").alias("n"), quantiles.alias("quantiles"))
        .filter("n > 0")
        .select("agency", "n", *estimates)
    )


def find_frequent_activities(
    registry: DataFrame, min_share: float = 0.005, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Find activities that make up at least ``min_share`` of the appointments with an activity.

    The first pass finds candidates using a fixed number of counters, with no false negatives
    (Misra and Gries, 1982). The second counts only those candidates and the ``total``, so the long
    tail of free text is never shuffled and the reported counts are exact.
    """
    activity = col("activity_text")
    activities = (
        registry.filter(is_role_link())
        .select(normalize("activity").alias("activity_text"))
        .filter(is_role_text(activity, career))
    )
    candidates = activities.freqItems(["activity_text"], support=min_share).scalar()
    candidate = when(array_contains(col("candidates"), activity), activity)
    return (
        activities.withColumn("candidates", candidates)
        .groupBy(candidate.alias("activity_text"))
        .agg(count("*").alias("estimate"))
        .withColumn("total", F.sum("estimate").over(report_window()))
        .filter(activity.isNotNull() & (col("estimate") / col("total") >= min_share))
    )
