"""Range reads and whole-file replacement from inside Spark tasks.

Python workers cannot access Hadoop's file systems, so these helpers use Arrow's. Paths must be
fully qualified, as Spark reports them.
"""

import io
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
}
_RANGE_BYTES = 2**20
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class StorageError(Exception):
    """Raised when a storage read fails. The file may still be valid, so the task must fail."""


def is_supported_filesystem(path: str) -> bool:
    """Return whether tasks can open files with the path's URI scheme."""
    return path.partition(":")[0] in _SCHEMES


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", path
    ).groups("")
    root = f"{_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = FileSystem.from_uri(root)
    file_system, base = _filesystem_cache[root]
    return file_system, base.rstrip("/") + uri_path


def open_content(source: bytes | str | None) -> BinaryIO:
    """Open raw bytes or a path as a binary stream. Paths are fetched lazily with range reads."""
    if isinstance(source, str):
        return io.BufferedReader(_RangeReader(source), _RANGE_BYTES)
    return io.BytesIO(source)


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and then rename it, so readers never see a partial write."""
    file_system, target = locate(path)
    parent, _, name = target.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    stream = file_system.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, target)


def file_size(path: Column) -> Column:
    """Return the file's size at task execution time, or null if it does not exist."""

    @arrow_udf("bigint")
    def get_sizes(paths: pa.Array) -> pa.Array:
        file_infos = (
            fs.get_file_info(fs_path) for fs, fs_path in map(locate, paths.to_pylist())
        )
        return pa.array([info.size for info in file_infos], pa.int64())

    return get_sizes.asNondeterministic()(path)


class _RangeReader(io.RawIOBase):
    """A seekable stream that issues a byte-range request for each read."""

    def __init__(self, path: str) -> None:
        self._path, self._position = path, 0
        with self._fetching():
            file_system, fs_path = locate(path)
            self._file = file_system.open_input_file(fs_path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
            whence
        ]
        if origin + offset < 0:
            raise OSError("Cannot seek before the start of a file.")
        self._position = origin + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        if num_bytes <= 0:
            return 0
        with self._fetching():
            data = self._file.read_at(num_bytes, self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    @contextmanager
    def _fetching(self) -> Iterator[None]:
        try:
            yield
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"Cannot read {self._path}") from error
