"""Landing directory for working copies of uploads, which the run that created them can delete."""

import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit

from cadre.session import get_shuffle_partitions
from cadre.sources import filesystem
from cadre.sources.task_files import locate, open_content, replacing
from cadre.sources.uploads import path_or_payload_column

RECEIPTS_SCHEMA = (
    "file_id bigint, inbox_id bigint, file_name string, arrived_at timestamp, path string, "
    "bytes bigint"
)


class LandingFolder:
    """A unique directory under ``parent`` that stores each upload in a file named by its ID.

    An existing directory cannot be reopened, so an instance can only delete its own copies.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._root = filesystem.qualify_path(spark, f"{parent}/{uuid.uuid4().hex}")

    def receive(self, uploads_df: DataFrame) -> DataFrame:
        """Return a ``RECEIPTS_SCHEMA`` row per upload. Evaluating a row atomically copies its file.

        Destination paths do not depend on file names, so duplicate or malicious names are harmless.
        """

        @arrow_udf("bigint")
        def copy_files(contents: pa.Array, paths: pa.Array) -> pa.Array:
            sizes = []
            for content, path in zip(contents, paths.to_pylist()):
                with open_content(content.as_py()) as source, replacing(path) as target:
                    shutil.copyfileobj(source, target)
                    sizes.append(target.tell())
            return pa.array(sizes, pa.int64())

        path = concat(lit(f"{self._root}/"), col("file_id").cast("long").cast("string"))
        size = copy_files.asNondeterministic()(path_or_payload_column(uploads_df), path)
        receipt_columns = path.alias("path"), size.alias("bytes")
        return uploads_df.select(
            "file_id", "inbox_id", "file_name", "arrived_at", *receipt_columns
        )

    def free(self, files_df: DataFrame) -> None:
        """Delete this directory's copy of each ``file_id``, if it exists."""
        root = self._root

        def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, directory = locate(root)
            for batch in batches:
                paths = [
                    f"{directory}/{file_id:d}"
                    for file_id in batch["file_id"].to_pylist()
                ]
                for file_info in fs.get_file_info(paths):
                    if file_info.is_file:
                        fs.delete_file(file_info.path)
            return iter(())

        file_ids_df = files_df.select("file_id").repartition(
            get_shuffle_partitions(files_df.sparkSession)
        )
        file_ids_df.mapInArrow(delete_files, file_ids_df.schema).write.format(
            "noop"
        ).mode("append").save()
