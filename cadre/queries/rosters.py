"""Queries that build rosters from the registry and expose the intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from cadre.operators import links, roster
from cadre.plans import cumulative, rosters
from cadre.sources.scratch import new_scratch_path
from cadre.sources.tables import load


def cohort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of people who hold the career's title in each month."""
    return links.get_cohort_keys(load(spark, data_dir, "registry"))


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employment links for each month's cohort members."""
    return links.cohort_rows(load(spark, data_dir, "registry"))


def grade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's grade label and a flag for out-of-range steps."""
    return links.with_grade(load(spark, data_dir, "registry")).select(
        "row_ord", "grade", "suspect"
    )


def role_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's role label and its components."""
    labelled = links.with_role_label(load(spark, data_dir, "registry"))
    return labelled.select(
        "row_ord", "code_text", "level_text", "activity_text", "role_label"
    )


def first_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and clean the first permanent-post row per cohort member and month."""
    base_rows = links.get_first_base_rows(load(spark, data_dir, "registry")).drop(
        "suspect"
    )
    return base_rows.withColumnsRenamed(
        {"base_row_ord": "row_ord", "home_agency": "agency"}
    )


def first_role_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and clean the first usable appointed-role row per person and month."""
    role_rows = links.get_first_role_rows(load(spark, data_dir, "registry"))
    return role_rows.withColumnRenamed("role_row_ord", "row_ord")


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the career's monthly rosters as a table."""
    return rosters.publish_roster(
        load(spark, data_dir, "registry"), new_scratch_path(spark, "roster")
    )


def roster_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly rosters keyed by person name, as if the dumps had no IDs."""
    return roster.build_roster(load(spark, data_dir, "registry"), key="person_name")


def all_careers_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly rosters of all careers as one table."""
    registry = load(spark, data_dir, "registry")
    return rosters.publish_all_careers(registry, new_scratch_path(spark, "careers"))


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rosters from on-time rows, then upsert late-arriving rows and return the changes."""
    registry = load(spark, data_dir, "registry")
    output = new_scratch_path(spark, "corrected")
    rosters.publish_early_roster(registry, output)
    return rosters.merge_late_rows(registry, output)


def upsert_current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each person's latest roster row and flag whether they are still on the roster."""
    registry = load(spark, data_dir, "registry")
    return cumulative.upsert_current_roster(
        registry, new_scratch_path(spark, "current")
    )


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each person's agency, grade and role."""
    registry = load(spark, data_dir, "registry")
    return cumulative.update_roster_history(
        registry, new_scratch_path(spark, "history")
    )
