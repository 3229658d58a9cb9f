"""Build rosters: one row per person, combining their permanent post and appointed role."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.expressions import reusable
from cadre.functions.text import PLACEHOLDERS, normalize
from cadre.operators.links import (
    PERSON_MONTH_KEYS,
    get_earliest_posts,
    get_first_links,
    get_first_role_rows,
    is_role_link,
)
from cadre.operators.timeline import Timeline


def build_roster_from_links(
    links: DataFrame, key_cols: Sequence[str] = PERSON_MONTH_KEYS
) -> DataFrame:
    """Select ``key_cols`` and the seven roster columns for each person with a base row.

    The role's agency takes precedence over the home agency, unless it is unknown.
    """
    return links.filter("base_row_ord is not null").select(
        *key_cols, *_roster_columns()
    )


def build_roster(
    registry: DataFrame,
    career: Career = IT_ANALYSTS,
    key: str = "person_id",
    within: Sequence[str] = ("snapshot",),
) -> DataFrame:
    """Build the career's roster for every dump in the registry, in one scan and one shuffle.

    Args:
        registry: The twelve dump fields, the ``within`` columns and a sortable ``row_ord`` that
            is unique within a dump.
        career: The career to build the roster for.
        key: The column that identifies a person, compared exactly. Rows with a null key are
            dropped. With ``"person_name"`` (for dumps without ids), people who share a name
            are merged.
        within: The columns that identify a dump.
    """
    return build_roster_from_links(
        get_first_links(registry, career, key, within), [*within, "person_key"]
    )


def build_roster_with_timeline(
    registry: DataFrame, career: Career = IT_ANALYSTS
) -> tuple[DataFrame, Timeline]:
    """Return the monthly rosters and their timeline, the inputs to month-over-month operators."""
    return build_roster(registry, career), Timeline.of_cohort(registry, career)


def build_all_careers_roster(
    registry: DataFrame, rules: Career = IT_ANALYSTS, month_first: bool = False
) -> DataFrame:
    """Build monthly rosters for all careers, where a career is a normalised job title.

    A person with posts in two careers gets a row in each, with the same role. ``rules`` defines
    how grades are validated and which rows count as roles. With ``month_first`` the join sorts
    each partition by month, so a write partitioned by month needs no additional sort.
    """
    posts = registry.withColumn("career", normalize("title")).filter(
        col("person_id").isNotNull()
        & ~is_role_link()
        & ~col("career").isin("", *PLACEHOLDERS)
    )
    join_keys = ["snapshot", "person_id"] if month_first else ["person_id", "snapshot"]
    links = get_earliest_posts(posts, rules, within=["snapshot", "career"]).join(
        get_first_role_rows(registry, rules, join_keys), join_keys, "left"
    )
    return build_roster_from_links(
        links.withColumnRenamed("person_id", "person_key"),
        ["snapshot", "career", "person_key"],
    )


@reusable
def _roster_columns() -> tuple[Column, ...]:
    has_role = col("role_row_ord").isNotNull()
    return (
        col("person_name"),
        nullif(coalesce("role_agency", "home_agency"), lit("")).alias("agency"),
        col("grade"),
        coalesce("role_label", lit(labels.NO_ROLE)).alias("role_label"),
        when(has_role, labels.YES).otherwise(labels.NO).alias("has_role"),
        col("service_entry"),
        when(has_role, col("role_entry"))
        .otherwise(labels.NO_VALUE)
        .alias("role_entry"),
    )
