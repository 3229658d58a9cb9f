"""Validation results, rosters and header statistics for inspected uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    posexplode,
    transform,
    when,
)

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import snapshot_label
from cadre.functions.text import normalize
from cadre.operators.links import filter_base_rows
from cadre.operators.roster import build_roster
from cadre.schemas import OPTIONAL_DUMP_HEADERS, REQUIRED_DUMP_HEADERS, ROSTER_FIELDS

STATUS_OK = "ok"
INBOX_ROSTER_FIELDS = (
    "inbox_id",
    "snapshot",
    "person_key",
    "file_id",
    "snapshot_label",
    *ROSTER_FIELDS,
)


def get_cohort_members(records: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return the distinct people in each dump who hold the career's title."""
    return (
        filter_base_rows(records, career, "person_key")
        .select("file_id", "person_key")
        .distinct()
    )


def upload_verdicts(inspected: DataFrame, members: DataFrame) -> DataFrame:
    """Return each upload's ``status`` ("ok" if it may replace a roster) and any rejection reason.

    ``members`` has one row per ``file_id`` and cohort member. The counts and header flags are
    null for an upload whose records could not be used.
    """
    cohort_sizes = members.groupBy("file_id").agg(count("*").alias("cohort_people"))
    is_usable = col("defect").isNull()
    is_cohort_empty = col("cohort_people") == 0
    measures = ("records", "cohort_people", "has_id", "has_link_type")
    return (
        inspected.join(cohort_sizes, "file_id", "left")
        .fillna(0, "cohort_people")
        .select(
            "file_id",
            "inbox_id",
            "snapshot",
            "file_name",
            "arrived_at",
            coalesce(
                "defect", when(is_cohort_empty, "empty_cohort").otherwise(STATUS_OK)
            ).alias("status"),
            coalesce(
                "reason", when(is_cohort_empty, "nobody holds the career's title")
            ).alias("reason"),
            *(when(is_usable, col(name)).alias(name) for name in measures),
        )
    )


def filter_rejected_uploads(verdicts: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with the rejection reason."""
    return verdicts.filter(col("status") != STATUS_OK).select(
        "file_id", "inbox_id", "snapshot", "file_name", "arrived_at", "status", "reason"
    )


def build_dump_rosters(records: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Build one roster per dump from records with ``file_id``, ``inbox_id`` and ``snapshot``."""
    registry = records.withColumnRenamed("record_no", "row_ord")
    return (
        build_roster(
            registry, career, "person_key", within=["file_id", "inbox_id", "snapshot"]
        )
        .withColumn("snapshot_label", snapshot_label("snapshot"))
        .select(*INBOX_ROSTER_FIELDS)
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Count the dumps with and without each header, and its distinct spellings and positions."""
    dumps = headers.withColumn("header", transform("written_header", normalize))
    header = col("name")
    fields = dumps.select(
        "header", "written_header", posexplode("header").alias("position", "name")
    ).select(
        header,
        "position",
        get("written_header", "position").alias("spelling"),
        (array_position("header", header) == col("position") + 1).alias(
            "first_in_dump"
        ),
    )
    kind = (
        when(header.isin(*OPTIONAL_DUMP_HEADERS), "optional")
        .when(header.isin(*REQUIRED_DUMP_HEADERS), "required")
        .otherwise("extra")
    )
    return (
        fields.groupBy(header)
        .agg(
            count_if("first_in_dump").alias("dumps_with"),
            count_distinct("spelling").alias("spellings"),
            count_distinct("position").alias("positions"),
        )
        .select(
            header.alias("header"),
            kind.alias("kind"),
            "dumps_with",
            (dumps.agg(count("*")).scalar() - col("dumps_with")).alias("dumps_without"),
            "spellings",
            "positions",
        )
    )
