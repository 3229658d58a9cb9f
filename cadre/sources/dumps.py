"""The layout of registry dumps, and a folder of loose ones as a registry."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from cadre.errors import MalformedFileError, MissingColumnsError, NoInputError
from cadre.functions.dates import SNAPSHOT_PATTERN, UNDATED
from cadre.functions.text import WHITE_SPACE, null_if_in
from cadre.schemas import (
    DUMP_HEADERS,
    DUMP_SUFFIX,
    MISSING_MARKERS,
    REQUIRED_DUMP_HEADERS,
)
from cadre.sources import filesystem
from cadre.sources.records import Dialect, MalformedCsvError, read_header
from cadre.sources.splits import CsvFile, read_csv_splits, read_split_record_counts

DUMP_DIALECT = Dialect(encoding="ISO-8859-1", delimiter=";", loose_headers=True)

_PERMANENT_POST = "2"


def with_person_key(df: DataFrame, has_id: Column, has_link_type: Column) -> DataFrame:
    """Add ``person_key`` and apply fallbacks for the two optional dump columns.

    Without an ID column, the raw name is the key. Without a link type column, every row defaults to
    a permanent post, so nobody has a role. If the ID column exists, no row falls back to the name.
    """
    return df.withColumns(
        {
            "person_key": when(has_id, col("person_id")).otherwise(col("person_name")),
            "link_type": when(has_link_type, col("link_type")).otherwise(
                _PERMANENT_POST
            ),
        }
    )


def normalize_headers(
    raw_header: Sequence[str], source: str = "The table"
) -> tuple[str, ...]:
    """Strip, uppercase and validate a dump's headers.

    Raises:
        MissingColumnsError: One of the ten required headers is missing.
    """
    header = tuple(name.strip(WHITE_SPACE).upper() for name in raw_header)
    missing = [name for name in REQUIRED_DUMP_HEADERS if name not in header]
    if missing:
        raise MissingColumnsError(f"{source} lacks {', '.join(missing)}.")
    return header


def conform_registry(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a raw dump table to the ``keep`` columns, twelve dump fields and ``person_key``.

    Other columns are dropped, duplicate headers resolve to the first occurrence, and missing-value
    markers become null.
    """
    header = normalize_headers(df.columns)
    names = _positional_column_names(df.columns)

    def resolve_column(header_name: str) -> Column:
        if header_name not in header:
            return lit(None).cast("string")
        return null_if_in(names[header.index(header_name)], MISSING_MARKERS)

    records_df = df.toDF(*names).select(
        *(col(names[df.columns.index(name)]).alias(name) for name in keep),
        *(
            resolve_column(header_name).alias(name)
            for name, header_name in DUMP_HEADERS.items()
        ),
    )
    return with_person_key(
        records_df,
        has_id=lit(DUMP_HEADERS["person_id"] in header),
        has_link_type=lit(DUMP_HEADERS["link_type"] in header),
    )


def find_dumps(spark: SparkSession, input_dir: str) -> dict[str, CsvFile]:
    """Find the most recently modified dump for each month in a directory and read its header.

    Raises:
        NoInputError: The directory contains no dumps.
        MalformedFileError: A dump has no header.
        MissingColumnsError: A dump lacks one of the ten required headers.
    """
    files = sorted(filesystem.list_files(spark, input_dir, DUMP_SUFFIX))
    if not files:
        raise NoInputError(f"No file named *{DUMP_SUFFIX} in {input_dir}.")
    latest_by_month = {_parse_snapshot(file.path): file for file in files}
    return {
        month: CsvFile(file.path, file.size, _read_header(spark, file.path))
        for month, file in sorted(latest_by_month.items())
    }


def read_dumps(
    spark: SparkSession,
    dumps: Mapping[str, CsvFile],
    staging_dir: str,
    predicate: Column | None = None,
) -> DataFrame:
    """Read monthly dumps into one registry, with ``person_key`` and ``row_ord`` (record number).

    Each file's columns are resolved from its own header. Files are read in parallel, even with
    multiline quoted fields. Records are staged in ``staging_dir``; an optional ``predicate`` on the
    dump fields filters them before they are written there.

    Raises:
        MalformedFileError: A dump has an unclosed quote or a record longer than its header.
    """

    def lookup_by_file(values: list) -> Column:
        return get(lit(values), "file")

    def has_field(field: str) -> Column:
        return lookup_by_file(
            [DUMP_HEADERS[field] in dump.header for dump in dumps.values()]
        )

    records_df = read_csv_splits(
        spark, list(dumps.values()), DUMP_HEADERS, DUMP_DIALECT, staging_dir, predicate
    )
    return with_person_key(
        records_df, has_field("person_id"), has_field("link_type")
    ).select(
        lookup_by_file(list(dumps)).alias("snapshot"),
        col("record_no").alias("row_ord"),
        "person_key",
        *DUMP_HEADERS,
    )


def read_record_counts(
    spark: SparkSession, dumps: Mapping[str, CsvFile], staging_dir: str
) -> DataFrame:
    """Return ``records`` per ``snapshot`` from the counts that :func:`read_dumps` staged."""
    snapshot = get(lit(list(dumps)), "file").alias("snapshot")
    count_without_header = F.sum("records") - 1
    return (
        read_split_record_counts(spark, staging_dir)
        .groupBy(snapshot)
        .agg(count_without_header.alias("records"))
    )


def _parse_snapshot(path: str) -> str:
    match = re.search(SNAPSHOT_PATTERN, path.rpartition("/")[2])
    return match[0] if match else UNDATED


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    try:
        with filesystem.open_lines(spark, path, DUMP_DIALECT.encoding) as lines:
            raw_header = read_header((f"{line}\n" for line in lines), DUMP_DIALECT)
    except MalformedCsvError as exc:
        raise MalformedFileError(f"{path}: {exc}.") from None
    return normalize_headers(raw_header, path)


def _positional_column_names(columns: Sequence[str]) -> list[str]:
    """Generate positional aliases, since source names may repeat or contain special characters."""
    return [f"field_{position}" for position in range(len(columns))]
