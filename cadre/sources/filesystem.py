"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any path Spark can read, with the same
credentials. They are used only for file names, headers and commit records, never for table rows.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from fnmatch import fnmatchcase
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file's modification time in milliseconds, fully qualified path and size in bytes."""

    written_at: int
    path: str
    size: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as reported by Spark's readers."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, directory: str, suffix: str) -> list[FileStatus]:
    """Return non-hidden files ending in ``suffix``, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [
        FileStatus(
            entry.getModificationTime(), entry.getPath().toString(), entry.getLen()
        )
        for entry in entries
        if fnmatchcase(entry.getPath().getName(), f"[!.]*{suffix}") and entry.isFile()
    ]


@contextmanager
def open_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> Iterator[Iterator[str]]:
    """Open a text file as a lazy iterator of lines, without line terminators."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), encoding)
    )
    with closing(reader):
        yield iter(reader.readLine, None)


def create_atomically(spark: SparkSession, path: str, draft: str, text: str) -> None:
    """Write a small file to the temporary path ``draft``, then rename it to avoid partial reads."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, draft)
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent.rstrip('/')}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def kept_if_complete(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique path under ``parent``, deleting any partial output if the block fails."""
    path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    try:
        yield path
    except Exception:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        raise


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
