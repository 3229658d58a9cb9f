"""Write large numbers of files with exact names directly from Spark tasks.

Spark's built-in writers generate their own file names and overwrite partitions sequentially at job
commit. That works for a few large partitions, but with one directory per inbox and month the commit
quickly dominates the runtime. Here each task commits its own files.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from cadre.sources import filesystem
from cadre.sources.task_files import replacing

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Writer = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]


def write_named_files(
    lines_df: DataFrame, root: str, order: Sequence[Column | str]
) -> None:
    """Write each ``line`` as UTF-8 to ``root/<folder>/<file_name>``, overwriting that file.

    Each folder is written by a single task, so file sizes should be bounded. Lines are sorted by
    ``order``, which must keep each file's lines contiguous. Files are written under a hidden name
    and then renamed, so readers see either the old or the new file and tasks are safe to retry.
    """
    path = concat_ws("/", "folder", "file_name")
    line = concat("line", lit("\n"))
    sorted_df = lines_df.repartition("folder").sortWithinPartitions("folder", *order)
    _publish(
        sorted_df.select(path.alias("path"), line.alias("line")), root, _write_text
    )


def replace_table_parts(rows: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Overwrite the key groups present in ``rows`` in a Parquet table with one file per group.

    Overwriting a file removes the group's previous rows, so there is no stale data to expire.
    As with ``write_named_files``, file sizes should be bounded. Files are named after the key
    values, which must be valid in a file name.
    """
    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    path = concat(concat_ws("_", *keys), lit(".parquet"))
    _publish(sorted_df.withColumn("path", path), root, _write_parquet)


def _publish(rows: DataFrame, root: str, write_fn: _Writer) -> None:
    root = filesystem.qualify_path(rows.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, parts in groupby(_split_batches_by_file(batches), itemgetter(0)):
            with replacing(f"{root}/{path}") as stream:
                write_fn(stream, map(itemgetter(1), parts))
        return iter(())

    rows.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield a ``(path, rows)`` pair for each file in each batch."""
    for batch in batches:
        path_runs, rows = pc.run_end_encode(batch["path"]), batch.drop_columns("path")
        parts = (
            rows[start:end]
            for start, end in pairwise([0, *path_runs.run_ends.to_pylist()])
        )
        yield from zip(path_runs.values.to_pylist(), parts)


def _write_text(stream: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
    for batch in parts:
        lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
        stream.write(
            pc.binary_join(lines, pa.scalar("", lines.type.value_type))[0].as_buffer()
        )


def _write_parquet(stream: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(parts)
    with pq.ParquetWriter(stream, first_batch.schema) as writer:
        writer.write_batch(first_batch)
        for batch in parts:
            writer.write_batch(batch)
