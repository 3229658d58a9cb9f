"""Readers for each dashboard site's data files, stored in the ``dashboard_files`` table.

A site has up to three files. A missing or malformed file yields no rows, raises no error, and
never affects another site.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    try_validate_utf8,
    when,
)

from cadre import labels
from cadre.schemas import DEPARTURE_HEADERS, METADATA_KEY, ROSTER_HEADERS
from cadre.sources.payloads import csv_rows
from cadre.sources.records import Dialect

ROSTER_FILE = "roster.csv"
DEPARTURES_FILE = "departures.csv"
METADATA_FILE = "metadata.json"

_SITE_DIALECT = Dialect(encoding="utf-8-sig", delimiter=",")


def read_site_rosters(files: DataFrame) -> DataFrame:
    """Read the records of all roster files, keyed by ``site_id`` and ``record_no``.

    ``has_role_column`` distinguishes a missing role label column from one with empty values.
    """
    records = _read_records(files, ROSTER_FILE, ROSTER_HEADERS, optional=["role_label"])
    return records.withColumnRenamed("has_role_label", "has_role_column")


def read_site_departure_reports(files: DataFrame) -> DataFrame:
    """Read all departure report rows, including footers. Skip reports missing either header."""
    records = _read_records(
        files, DEPARTURES_FILE, DEPARTURE_HEADERS, optional=list(DEPARTURE_HEADERS)
    )
    valid_records = records.filter("has_year_text and has_quantity_text")
    return valid_records.select("site_id", "record_no", *DEPARTURE_HEADERS)


def read_site_labels(files: DataFrame) -> DataFrame:
    """Return each site's ``snapshot_label``, or ``UPDATE_PENDING`` if it has no metadata file."""
    metadata = with_metadata_label(files.filter(col("file_name") == METADATA_FILE))
    sites = files.select("site_id").distinct()
    site_labels = sites.join(
        metadata.select("site_id", "snapshot_label"), "site_id", "left"
    )
    return site_labels.fillna(labels.UPDATE_PENDING)


def with_metadata_label(files: DataFrame) -> DataFrame:
    """Add the ``snapshot_label`` parsed from each payload.

    The label is ``UNKNOWN`` unless the payload is a single JSON object that holds it as a string.
    """
    # from_json would stop after the first value. Appending a sentinel forces it to parse the whole
    # file. The sentinel is the file's own digest, which the file cannot contain. The variant type
    # prevents numbers and objects from being coerced to strings.
    content = try_validate_utf8(col("payload").cast("string"))
    digest = sha2("payload", 256)
    text = concat(
        lit("["), content, format_string(f',{{"{METADATA_KEY}":"%s"}}]', digest)
    )
    parsed = from_json(
        text, f"array<struct<{METADATA_KEY}: variant>>", {"allowSingleQuotes": "false"}
    )
    value, sentinel = (get("objects", index)[METADATA_KEY] for index in (0, 1))
    is_valid = (sentinel.try_cast("string") == digest) & (
        schema_of_variant(value) == "STRING"
    )
    label = when(is_valid, value.cast("string")).otherwise(labels.UNKNOWN)
    return (
        files.withColumn("objects", parsed)
        .withColumn("snapshot_label", label)
        .drop("objects")
    )


def _read_records(
    files: DataFrame,
    file_name: str,
    headers: Mapping[str, str],
    optional: Sequence[str],
) -> DataFrame:
    """Parse the CSV files named ``file_name``, skipping malformed ones.

    The files are uncompressed, so their records use no more memory than their payloads.
    """
    matched = files.filter(col("file_name") == file_name).selectExpr(
        "*", "null::int as member"
    )
    rows = csv_rows(
        matched, headers, _SITE_DIALECT, ["site_id"], optional, withhold_flawed=True
    )
    return rows.filter("record_no is not null").drop("outline")
