"""Read directories of files into the ``inbox_files`` and ``dashboard_files`` table schemas.

Each directory containing files is one inbox or site; ``folder`` is its path relative to the root.
A numeric relative path is used directly as the ID. Any other path gets a stable hash, in a range
above all numeric IDs.

Uploads also have a ``path`` column, which lets jobs read only the byte ranges they need from a file
of any size without loading its payload. The column is omitted on storage that only Spark can open.
There, a file over the 2 GB limit for a single value is unreadable and has a null payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    regexp_substr,
    shiftrightunsigned,
    substr,
    substring_index,
    when,
    xxhash64,
)

from cadre.sources import filesystem, task_files
from cadre.sources.tables import empty_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_FILE_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"
_NUMERIC_ID_PATTERN = r"\A(0|[1-9][0-9]{0,17})\z"
_MIN_HASHED_ID = 2**62


def read_upload_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` as uploads. The result is empty if ``root`` does not exist."""
    if not filesystem.exists(spark, root):
        return _as_uploads(empty_table(spark, _BINARY_FILE_SCHEMA), root)
    return _as_uploads(
        spark.read.load(root, "binaryFile", recursiveFileLookup=True), root
    )


def stream_upload_folders(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read the files under ``root`` as a stream of uploads.

    Spark tracks processed files by path, so a corrected file needs a new name. ``options`` are
    passed through to Spark's file source.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    return _as_uploads(reader.load(root, "binaryFile", _BINARY_FILE_SCHEMA), root)


def read_site_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` as dashboard data files."""
    uploads_df = read_upload_folders(spark, root).withColumnRenamed(
        "inbox_id", "site_id"
    )
    return uploads_df.select("file_id", "site_id", "file_name", "payload", "folder")


def _as_uploads(files_df: DataFrame, root: str) -> DataFrame:
    spark = files_df.sparkSession
    # Spark pushes down the length filter and applies it before opening a file.
    within_limit = col("length") <= int(spark.conf.get(_MAX_FILE_LENGTH_KEY))
    content_df = files_df.filter(within_limit).union(
        files_df.filter(~within_limit).withColumn("content", lit(None))
    )
    prefix = f"{filesystem.qualify_path(spark, root).rstrip('/')}/"
    relative_path = when(
        col("path").startswith(prefix), substr("path", lit(len(prefix) + 1))
    )
    folder = regexp_replace(coalesce(relative_path, "path"), r"/?[^/]*\z", "")
    hashed_id = _stable_id(folder).bitwiseOR(_MIN_HASHED_ID)
    return content_df.select(
        _stable_id("path", "modificationTime").alias("file_id"),
        coalesce(
            regexp_substr(folder, lit(_NUMERIC_ID_PATTERN)).cast("long"), hashed_id
        ).alias("inbox_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("arrived_at"),
        col("content").alias("payload"),
        folder.alias("folder"),
        *(["path"] if task_files.is_supported_filesystem(prefix) else []),
    )


def _stable_id(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 1)
