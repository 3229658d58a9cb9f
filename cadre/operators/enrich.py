"""Derived columns that reports group and filter by."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, count, explode, lit, when

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions import dates, grades, roles
from cadre.functions.numbers import sum_where

ROLE_CLASS_FIELDS = ("role_summary", "role_type", "level_label", "level_order")


def with_role_class(df: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Add the four columns that classify ``role_label``."""
    return (
        df.withColumn("level_order", roles.level_order("role_label", career))
        .withColumns(roles.role_classes("level_order", career))
        .select(*df.columns, *ROLE_CLASS_FIELDS)
    )


def with_unknown_role_class(enriched: DataFrame, is_unknown: Column) -> DataFrame:
    """Label the role as unknown, rather than absent, where ``is_unknown`` is true."""
    return enriched.withColumns(
        {
            name: when(is_unknown, labels.UNKNOWN).otherwise(col(name))
            for name in ("role_summary", "role_type", "level_label")
        }
    )


def enrich_roster(roster: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Add grade class, entry date, entry year and role classification without a shuffle.

    ``has_role`` is never updated to match the classification. If the roster has no
    ``role_label`` column, every role is labeled unknown.
    """
    if "role_label" not in roster.columns:
        with_null_label = roster.withColumn("role_label", lit(None).cast("string"))
        return with_unknown_role_class(
            enrich_roster(with_null_label, career), lit(True)
        )
    derived = (
        roster.withColumn("grade_class", grades.grade_class("grade"))
        .withColumn("entry_date", dates.parse_date("service_entry"))
        .withColumn("entry_year", dates.year_label("entry_date"))
    )
    return with_role_class(derived, career)


def with_legacy_entry_year(enriched: DataFrame) -> DataFrame:
    """Recompute ``entry_year`` with the legacy dashboard's rule, which accepts invalid dates."""
    return enriched.withColumn("entry_year", dates.legacy_year_label("service_entry"))


def classify_roles(roster: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return each distinct role label with its classification and holder count."""
    counts = (
        roster.dropna(subset="role_label")
        .groupBy("role_label")
        .agg(count("*").alias("n"))
    )
    return with_role_class(counts, career).select("role_label", *ROLE_CLASS_FIELDS, "n")


def compare_entry_year_rules(roster: DataFrame) -> DataFrame:
    """Count the people assigned to each year by the legacy rule, the current rule and both."""
    legacy_year = col("earlier")
    current_year = col("current")
    pair_counts = roster.groupBy(
        dates.legacy_year_label("service_entry").alias("earlier"),
        dates.year_label(dates.parse_date("service_entry")).alias("current"),
    ).agg(count("*").alias("n"))
    year = col("entry_year")
    conditions = {
        "earlier_n": legacy_year == year,
        "current_n": current_year == year,
        "both_n": legacy_year == current_year,
    }
    return (
        pair_counts.withColumn(
            "entry_year", explode(array_distinct(array(legacy_year, current_year)))
        )
        .groupBy(year)
        .agg(
            *(
                sum_where(condition, "n").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
