"""Discovery and parsing of the registry dumps that administrations upload to their inboxes.

A dump is a file named ``*_Cadastro.csv``, or the first matching member of a ``*.zip`` file. Each
file is validated independently, and an invalid file never fails a job.

An upload is read from its ``path`` if that column exists, and otherwise from its ``payload``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from cadre.functions.dates import snapshot_label, snapshot_of
from cadre.functions.text import text_array
from cadre.operators import skew
from cadre.schemas import DUMP_HEADERS, DUMP_SUFFIX, REQUIRED_DUMP_HEADERS
from cadre.session import get_shuffle_partitions
from cadre.sources.dumps import DUMP_DIALECT, with_person_key
from cadre.sources.payloads import list_archive_members, read_csv_header, csv_rows
from cadre.sources.scratch import stage

INBOX_MONTH_KEYS = ("inbox_id", "snapshot")

_LOCATION_COLUMNS = ("member", "dump_name", "snapshot", "broken")


@dataclass(frozen=True)
class UnpackResult:
    """Validation results and parsed records from one pass over the uploads, excluding payloads.

    Attributes:
        inspected: One row per upload. ``defect`` is null if the dump is valid, and otherwise
            ``not_registry``, ``unreadable`` or ``missing_columns``, with a ``reason``.
        parsed: The retained records, keyed by ``file_id`` and ``record_no``, with their inbox,
            month and ``person_key``. Includes records from dumps that failed validation.
    """

    inspected: DataFrame
    parsed: DataFrame

    def without_defects(self, rows: DataFrame) -> DataFrame:
        """Filter out rows whose ``file_id`` belongs to an upload that failed validation."""
        return rows.join(
            self.inspected.filter("defect is not null"), "file_id", "left_anti"
        )


def is_archive() -> Column:
    """Return whether an upload's file name has the ``.zip`` extension."""
    return col("file_name").endswith(".zip")


def path_or_payload_column(uploads: DataFrame) -> Column:
    """Return the column that tasks read uploads from: ``path`` if present, else ``payload``."""
    return col("path" if "path" in uploads.columns else "payload")


def locate_dumps(uploads: DataFrame) -> DataFrame:
    """Add the location of each upload's dump, based only on file and archive member names.

    ``dump_name`` is null for an upload without a dump, ``member`` is the dump's index in an
    archive, and ``broken`` flags an archive whose member list cannot be read. ``snapshot`` comes
    from the dump's own name, never the archive's.
    """
    members = col("members")
    file_name = col("file_name")
    is_dump = transform(members, lambda name: name.endswith(DUMP_SUFFIX))
    is_standalone_dump = file_name.endswith(DUMP_SUFFIX)
    dump_path = when(is_standalone_dump, file_name).otherwise(get(members, "member"))
    return (
        uploads.withColumn(
            "members",
            list_archive_members(when(is_archive(), path_or_payload_column(uploads))),
        )
        .withColumn(
            "member", nullif(array_position(is_dump, True), lit(0)).cast("int") - 1
        )
        .withColumn("dump_name", substring_index(dump_path, "/", -1))
        .withColumn("snapshot", snapshot_of("dump_name"))
        .withColumn("broken", is_archive() & members.isNull())
        .drop("members")
    )


def discover_inputs(uploads: DataFrame) -> DataFrame:
    """Select one dump per inbox and month, preferring archives and then the latest upload."""
    return (
        locate_dumps(uploads)
        .filter("dump_name is not null")
        .groupBy(*INBOX_MONTH_KEYS)
        .agg(_preferred_upload_agg("dump_name"), F.count("*").alias("candidates"))
        .select(
            *INBOX_MONTH_KEYS,
            snapshot_label("snapshot").alias("snapshot_label"),
            "chosen.file_id",
            when(col("chosen.zipped"), "zip").otherwise("csv").alias("kind"),
            "chosen.dump_name",
            "candidates",
        )
    )


def select_preferred_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``file_id`` and location of each preferred dump and each ``broken`` archive.

    Uses the same preference order as :func:`discover_inputs`. Only file names and archive
    directories are read; nothing is decompressed.
    """
    return (
        locate_dumps(uploads)
        .filter("dump_name is not null or broken")
        .groupBy(*INBOX_MONTH_KEYS, when(col("broken"), col("file_id")))
        .agg(_preferred_upload_agg(*_LOCATION_COLUMNS))
        .select("chosen.*")
        .select("file_id", *_LOCATION_COLUMNS)
    )


def find_conflicting_archives(uploads: DataFrame) -> DataFrame:
    """Return the ``file_id`` and dump location of archives that share an inbox and month.

    Like :func:`select_preferred_uploads`, this does not decompress anything.
    """
    return (
        locate_dumps(uploads.filter(is_archive()))
        .filter("dump_name is not null")
        .withColumn(
            "archives", F.count("*").over(Window.partitionBy(*INBOX_MONTH_KEYS))
        )
        .filter("archives > 1")
        .select("file_id", *_LOCATION_COLUMNS)
    )


def join_uploads(
    uploads: DataFrame, files: DataFrame, count: int, how: str = "inner"
) -> DataFrame:
    """Join uploads on ``file_id`` to ``files``, a narrow DataFrame with ``count`` rows.

    If ``files`` is small, it is broadcast to avoid shuffling the payloads.
    """
    joined = uploads.join(skew.broadcast_if_small(files, count), "file_id", how)
    if count > skew.BROADCAST_ROWS and "path" in uploads.columns:
        # Spark would size post-shuffle partitions by the path strings, not by the file sizes.
        return joined.repartition(get_shuffle_partitions(uploads.sparkSession))
    return joined


def filter_new_uploads(uploads: DataFrame, processed: DataFrame) -> DataFrame:
    """Return uploads whose ``file_id`` is not in ``processed``, which may be arbitrarily large."""
    processed_ids = processed.select("file_id")
    if (count := processed_ids.count()) > skew.BROADCAST_ROWS:
        processed_ids = processed_ids.join(uploads, "file_id", "left_semi")
        count = processed_ids.count()
    return (
        join_uploads(uploads, processed_ids, count, "left_anti") if count else uploads
    )


def read_dump_headers(uploads: DataFrame) -> DataFrame:
    """Return the ``written_header`` of each readable dump that has one, without parsing records."""
    header = read_csv_header(
        path_or_payload_column(uploads), col("member"), DUMP_DIALECT
    ).alias("written_header")
    return locate_dumps(uploads).filter("dump_name is not null").select(header).dropna()


def unpack_uploads(
    uploads: DataFrame, work_dir: str, where: Column | None = None
) -> UnpackResult:
    """Extract, validate and parse the uploads' dumps in a single stage.

    ``uploads`` must have the location columns from :func:`locate_dumps`. Results are staged in
    ``work_dir``. ``where`` filters on the dump fields; excluded records are still validated and
    counted, but not stored.
    """
    content = path_or_payload_column(uploads)
    has_dump = isnotnull("dump_name")
    parse_error = col("outline.flaw")
    payload_columns = {
        "oversized": content.isNull(),
        "payload": when(has_dump, content),
    }
    dumps = uploads.withColumns(payload_columns)
    metadata_columns = dumps.drop("payload", "path", "member").columns
    rows = csv_rows(
        dumps, DUMP_HEADERS, DUMP_DIALECT, metadata_columns, ["person_id", "link_type"]
    )
    rows = stage(
        rows if where is None else rows.filter(isnull("record_no") | where), work_dir
    )

    def build_defect(defect: str, reason: Column | str) -> Column:
        return struct(lit(defect).alias("defect"), lit(reason).alias("reason"))

    missing_headers = array_except(text_array(REQUIRED_DUMP_HEADERS), "outline.header")
    missing_reason = concat_ws(" ", lit("lacks"), missing_headers)
    too_large = col("oversized") & (has_dump | is_archive())
    validation_result = (
        when(too_large, build_defect("unreadable", "too large to read as one value"))
        .when(col("broken"), build_defect("unreadable", "not a readable archive"))
        .when(
            ~has_dump,
            build_defect("not_registry", f"holds no file named *{DUMP_SUFFIX}"),
        )
        .when(parse_error.isNotNull(), build_defect("unreadable", parse_error))
        .when(
            size(missing_headers) > 0, build_defect("missing_columns", missing_reason)
        )
    )
    has_id = col("has_person_id")
    has_link_type = col("has_link_type")
    inspected = (
        rows.filter("record_no is null")
        .withColumn("verdict", validation_result)
        .select(
            *metadata_columns,
            "outline.records",
            has_id.alias("has_id"),
            has_link_type,
            "verdict.*",
        )
    )
    records = with_person_key(
        rows.filter("record_no is not null"), has_id, has_link_type
    )
    parsed = records.select(
        "file_id", *INBOX_MONTH_KEYS, "record_no", "person_key", *DUMP_HEADERS
    )
    return UnpackResult(stage(inspected, work_dir), parsed)


def _preferred_upload_agg(*extra_columns: str) -> Column:
    """Build an aggregate selecting the preferred upload and its ``extra_columns`` as ``chosen``."""
    sort_keys = is_archive().alias("zipped"), "arrived_at", "file_id"
    return F.max(struct(*sort_keys, *extra_columns)).alias("chosen")
