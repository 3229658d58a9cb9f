"""Data quality checks to run on the raw registry before relying on its roster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.numbers import sum_where
from cadre.functions.text import PLACEHOLDERS, strip
from cadre.operators.links import (
    get_first_base_rows,
    is_base_row,
    is_role_link,
    is_role_row,
)
from cadre.operators.timeline import Timeline
from cadre.schemas import DUMP_FIELDS


def registry_reconciliation(
    registry: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Count each month's registry rows by outcome: used in the roster, or the exclusion reason.

    ``repeats`` counts exact duplicates of an earlier row. Per-person counts are sufficient,
    because exactly one base row and one role row are used and neither is a duplicate. This avoids
    ranking and joins, so a skewed ID needs no special handling.
    """
    usable_kinds = ("base", "role")
    unusable_kinds = ("role_rejected", "other_link")
    kind = (
        when(is_base_row(career), "base")
        .when(is_role_row(career), "role")
        .when(is_role_link(), "role_rejected")
        .otherwise("other_link")
    )
    row_counts = (
        registry.groupBy("snapshot", *DUMP_FIELDS).count().withColumn("kind", kind)
    )
    measures = {"n": col("count"), "repeats": col("count") - 1}
    person_counts = row_counts.groupBy("snapshot", "person_id").agg(
        *(
            sum_where(col("kind") == name, value).alias(f"{name}_{measure}")
            for name in usable_kinds + unusable_kinds
            for measure, value in measures.items()
        )
    )

    def build_outcome(outcome: str, n: Column, duplicates: Column) -> Column:
        return struct(
            lit(outcome).alias("outcome"), n.alias("n"), duplicates.alias("repeats")
        )

    outcomes = [
        build_outcome(name, col(f"{name}_n"), col(f"{name}_repeats"))
        for name in unusable_kinds
    ]
    for name in usable_kinds:
        used = least(col(f"{name}_n"), lit(1))
        outcomes.append(build_outcome(f"{name}_used", used, lit(0)))
        outcomes.append(
            build_outcome(
                f"{name}_extra", col(f"{name}_n") - used, col(f"{name}_repeats")
            )
        )
    outcome = (
        when(col("person_id").isNull(), "no_key")
        .when(col("base_n") == 0, "outside_cohort")
        .otherwise(col("outcome"))
    )
    return (
        person_counts.select(
            "snapshot", "person_id", "base_n", inline(array(*outcomes))
        )
        .filter("n > 0")
        .groupBy("snapshot", outcome.alias("outcome"))
        .agg(F.sum("n").alias("n"), F.sum("repeats").alias("repeats"))
    )


def registry_field_profile(registry: DataFrame) -> DataFrame:
    """Profile nulls, blanks, padding, placeholders, cardinality and length per month and field.

    Values are pre-aggregated, so each distinct one is checked once and the distinct count is exact.
    """
    value = col("value")
    stripped = col("stripped")
    row_count = col("count")
    checks = {
        "null_n": value.isNull(),
        "blank_n": stripped == "",
        "padded_n": (stripped != "") & (stripped != value),
        "placeholder_n": upper(stripped).isin(*PLACEHOLDERS),
    }
    return (
        registry.unpivot("snapshot", list(DUMP_FIELDS), "field_name", "value")
        .groupBy("snapshot", "field_name", value)
        .count()
        .withColumn("stripped", strip(value))
        .groupBy("snapshot", "field_name")
        .agg(
            F.sum(row_count).alias("n"),
            *(
                sum_where(condition, row_count).alias(name)
                for name, condition in checks.items()
            ),
            count(value).alias("distinct_n"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_name_collisions(
    registry: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Find names that would merge several people into one roster row in a dump without IDs."""
    return (
        registry.dropna(subset=["person_name", "person_id"])
        .groupBy("snapshot", "person_name", "person_id")
        .agg(F.max(is_base_row(career)).alias("in_cohort"))
        .groupBy("snapshot", "person_name")
        .agg(count("*").alias("people"), count_if("in_cohort").alias("cohort_people"))
        .filter("people > 1 and cohort_people > 0")
    )


def audit_suspect_grades(
    registry: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Report people whose step is out of range for their grade class, and for how long."""
    return (
        get_first_base_rows(registry, career)
        .filter("suspect")
        .groupBy("person_id", "grade")
        .agg(
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
            count("*").alias("snapshots"),
            max_by("base_row_ord", "snapshot").alias("last_row_ord"),
        )
        .withColumn(
            "still_open", Timeline.of_cohort(registry, career).is_last("last_snapshot")
        )
    )
