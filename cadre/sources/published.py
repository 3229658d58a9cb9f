"""Read and write the rosters, exports, reports and metadata exchanged with users and dashboards.

Readers accept a file or a directory of part files, and return an empty table or a default label if
it is missing. Tables of any size are written as directories of part files, each with its own header.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_csv,
    to_json,
)

from cadre import labels, schemas
from cadre.functions.dates import snapshot_label
from cadre.functions.expressions import ColumnOrName
from cadre.functions.text import null_if_in
from cadre.sources import filesystem
from cadre.sources.named_files import write_named_files
from cadre.sources.sites import METADATA_FILE, ROSTER_FILE, with_metadata_label
from cadre.sources.tables import empty_table, snapshot_overwrite_writer

# Escape quotes by doubling them and preserve surrounding whitespace. Setting lineSep explicitly
# stops the reader from normalizing carriage returns inside values.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_roster_csv(roster_df: DataFrame, path: str) -> None:
    """Overwrite the roster's monthly partitions as UTF-8 CSV with the seven Portuguese headers."""
    output_df = _rename_to_headers(roster_df, schemas.ROSTER_HEADERS, "snapshot")
    snapshot_overwrite_writer(output_df).options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster by header name. ``role_label`` is omitted if the file does not have it."""
    return _read_by_header(
        spark, path, schemas.ROSTER_HEADERS, droppable=["role_label"]
    )


def write_metadata(roster_df: DataFrame, path: str) -> None:
    """Overwrite the label of each month in the roster, as a JSON object with unescaped accents."""
    months_df = roster_df.select("snapshot").distinct()
    metadata_df = months_df.withColumn(schemas.METADATA_KEY, snapshot_label("snapshot"))
    snapshot_overwrite_writer(metadata_df).json(path)


def write_label(spark: SparkSession, label: str, output_dir: str) -> None:
    """Overwrite ``output_dir/metadata`` with the label of the month the directory's tables cover."""
    label_df = spark.range(0, 1, numPartitions=1).select(
        lit(label).alias(schemas.METADATA_KEY)
    )
    label_df.write.mode("overwrite").json(f"{output_dir.rstrip('/')}/metadata")


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata file's ``snapshot_label`` into a single-row DataFrame."""
    if not filesystem.exists(spark, path):
        return spark.range(1).select(lit(labels.UPDATE_PENDING).alias("snapshot_label"))
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnRenamed("content", "payload")
    )
    label = coalesce(F.max("snapshot_label"), lit(labels.UNKNOWN))
    return with_metadata_label(files_df).agg(label.alias("snapshot_label"))


def write_site_folders(rosters_df: DataFrame, sites_df: DataFrame, root: str) -> None:
    """Overwrite the roster file, then the metadata file, in each site's directory.

    ``sites_df`` has one row per ``folder`` with its ``snapshot_label``. ``rosters_df`` has the
    roster rows for those folders, which are written in ``person_key`` order. Metadata is written
    last so a failed run never leaves an old roster with a new label.
    """
    header = lit(",".join(schemas.ROSTER_HEADERS.values()))
    record = to_csv(struct(*schemas.ROSTER_FIELDS), _LOSSLESS_CSV_OPTIONS)
    metadata = to_json(struct(col("snapshot_label").alias(schemas.METADATA_KEY)))
    sections = [
        (sites_df, ROSTER_FILE, header),
        (rosters_df, ROSTER_FILE, record),
        (sites_df, METADATA_FILE, metadata),
    ]
    section_dfs = (
        df.withColumns(
            {"section": lit(index), "file_name": lit(file_name), "line": line}
        )
        for index, (df, file_name, line) in enumerate(sections)
    )
    lines_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    write_named_files(lines_df, root, order=["section", "person_key"])


def write_export(enriched_df: DataFrame, output_dir: str, label: str) -> str:
    """Export all fourteen columns to a path suffixed with the label, and return that path."""
    if "/" in label:
        raise ValueError(
            f"A label becomes part of a file name and cannot contain '/': {label!r}"
        )
    path = f"{output_dir.rstrip('/')}/roster_{label.replace(' ', '_')}"
    output_df = _rename_to_headers(enriched_df, schemas.ENRICHED_HEADERS)
    output_df.write.mode("overwrite").options(**_LOSSLESS_CSV_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export. Empty fields become null and all other values are unchanged."""
    reader = spark.read.schema(schemas.ENRICHED_ROSTER_SCHEMA).options(
        **_LOSSLESS_CSV_OPTIONS
    )
    return reader.csv(path, multiLine=True)


def read_departures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a departures report's ``year_text`` and ``quantity_text``, including the footer."""
    return _read_by_header(spark, path, schemas.DEPARTURE_HEADERS)


def write_departure_reports(yearly_df: DataFrame, path: str) -> None:
    """Overwrite all reports, writing one file per career under ``path/report=<report_name>``.

    Each report has one row per year, sorted by year, in the format :func:`read_departures_csv` reads.
    """
    headers = {
        "flow_year": schemas.DEPARTURE_HEADERS["year_text"],
        "career": schemas.DEPARTURE_TITLE_HEADER,
        "departures": schemas.DEPARTURE_HEADERS["quantity_text"],
    }
    sorted_df = (
        yearly_df.withColumn("report", report_name("career"))
        .repartition("report")
        .sortWithinPartitions("report", col("flow_year").cast("int"))
    )
    writer = (
        _rename_to_headers(sorted_df, headers, "report")
        .write.partitionBy("report")
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", **_LOSSLESS_CSV_OPTIONS).csv(path)


def report_name(career: ColumnOrName) -> Column:
    """Slugify a title into a short ASCII directory name, with a hash suffix to avoid collisions."""
    slug = substring(regexp_replace(lower(career), "[^a-z0-9]+", "-"), 1, 64)
    return concat_ws("-", slug, substring(sha2(career, 256), 1, 16))


def read_pay_rates_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the pay table from a TSV file with a header row and code, amount and units columns."""
    return spark.read.csv(
        path, schemas.TABLE_SCHEMAS["pay_rates"], sep="\t", header=True, escape='"'
    )


def _rename_to_headers(
    df: DataFrame, headers: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    return df.select(*passthrough_columns, *headers).withColumnsRenamed(dict(headers))


def _read_by_header(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    droppable: Sequence[str] = (),
) -> DataFrame:
    if not filesystem.exists(spark, path):
        return empty_table(spark, schemas.build_string_schema(headers))
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    columns = {
        name: (
            col(f"`{header}`") if header in raw_df.columns else lit(None).cast("string")
        )
        for name, header in headers.items()
        if header in raw_df.columns or name not in droppable
    }
    return raw_df.select(
        *(
            null_if_in(column, schemas.MISSING_MARKERS).alias(name)
            for name, column in columns.items()
        )
    )
