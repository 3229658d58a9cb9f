"""Parse plain or zipped CSV files from a ``payload`` column containing their bytes or path.

Spark cannot open a ZIP archive or split a column value into quoted CSV records, so Python tasks
handle just those steps, in the stage that scans the payloads. File selection, validation and null
handling remain native Spark expressions.

Each file is decompressed once and parsed by Arrow a few megabytes at a time. Tasks emit only the
requested columns, so payloads and unused text are never shuffled. An archive passed by path can be
any size: tasks read only its central directory and the one member they need.
"""

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cadre.functions.text import WHITE_SPACE, null_if_in
from cadre.schemas import MISSING_MARKERS
from cadre.sources.records import Dialect, MalformedCsvError, RecordParser, read_header
from cadre.sources.task_files import open_content

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**21

_CSV_SUMMARY_TYPE = pa.struct(
    {"header": pa.list_(pa.string()), "records": pa.int64(), "flaw": pa.string()}
)
# Exceptions raised when decompressing or decoding corrupt, encrypted or wrongly encoded files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Payload = bytes | str | None


def list_archive_members(payload: Column) -> Column:
    """Return a ZIP archive's member names in stored order, or null if they cannot be read."""

    @arrow_udf("array<string>")
    def list_members(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [_list_member_names(value.as_py()) for value in payloads],
            pa.list_(pa.string()),
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF in a downstream filter.
    return list_members.asNondeterministic()(payload)


def read_csv_header(payload: Column, member_index: Column, dialect: Dialect) -> Column:
    """Return a file's raw header, or null if it has none or cannot be fully decompressed.

    ``member_index`` is the file's index in the archive, or null if the payload is the file itself.
    """

    def try_read_header(content: _Payload, index: int | None) -> list[str] | None:
        try:
            stream = _open(content, index, dialect)
            header = read_header(stream, dialect)
            while stream.buffer.read(BLOCK_BYTES):
                pass
        except (MalformedCsvError, *_CORRUPT_FILE_ERRORS):
            return None
        return header

    @arrow_udf("array<string>")
    def read_headers(payloads: pa.Array, indices: pa.Array) -> pa.Array:
        headers = [
            try_read_header(value.as_py(), index)
            for value, index in zip(payloads, indices.to_pylist())
        ]
        return pa.array(headers, pa.list_(pa.string()))

    return read_headers.asNondeterministic()(payload, member_index)


def csv_rows(
    files: DataFrame,
    headers: Mapping[str, str],
    dialect: Dialect,
    keep: Sequence[str],
    optional: Sequence[str] = (),
    withhold_flawed: bool = False,
) -> DataFrame:
    """Parse each file into all-string records, followed by one summary row with its ``outline``.

    Args:
        files: ``payload`` and ``member`` (archive index) columns, as for :func:`read_csv_header`.
        headers: Column name -> CSV header. Duplicate headers resolve to the first occurrence.
        dialect: CSV dialect of the files.
        keep: Columns of ``files``, including its key, to pass through to each output row.
        optional: Columns that get a ``has_<name>`` flag indicating whether the file has the header.
        withhold_flawed: Buffer a file's records in memory and emit them only if it is well formed.
            Otherwise, records before an error are emitted too, and the caller must filter them out
            using ``outline``.

    Returns:
        The ``keep`` columns, the flags, a 1-based ``record_no`` per file, and one column per header.
        Missing columns, missing trailing fields and missing-value markers are null. ``outline`` is
        null on data rows. On summary rows it holds the ``header``, the record count (``records``)
        and any error message (``flaw``).
    """
    arrow_schema = pa.schema(
        {
            **{f"has_{name}": pa.bool_() for name in optional},
            "record_no": pa.int64(),
            **dict.fromkeys(headers, pa.string()),
            "outline": _CSV_SUMMARY_TYPE,
        }
    )

    def parse_file(
        payload: pa.Scalar, member_index: pa.Scalar, *passthrough_values: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        file = _CsvFile(payload.as_py(), member_index.as_py(), dialect)

        def build_batch(
            record_numbers: pa.Array, values: list[pa.Array], summary: pa.Array
        ) -> pa.RecordBatch:
            flags = (
                pa.scalar(headers[name] in file.header, pa.bool_()) for name in optional
            )
            constants = [
                pa.repeat(value, len(record_numbers))
                for value in (*passthrough_values, *flags)
            ]
            return pa.record_batch(
                [*constants, record_numbers, *values, summary],
                [*keep, *arrow_schema.names],
            )

        record_batches = (
            build_batch(
                record_numbers, values, pa.nulls(len(record_numbers), _CSV_SUMMARY_TYPE)
            )
            for record_numbers, values in file.blocks(list(headers.values()))
        )
        if withhold_flawed:
            record_batches = list(record_batches)
        if not file.flaw:
            yield from record_batches
        summary = pa.array([(file.header, file.records, file.flaw)], _CSV_SUMMARY_TYPE)
        yield build_batch(
            pa.nulls(1, pa.int64()), [pa.nulls(1, pa.string())] * len(headers), summary
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_per_file = (
            parse_file(*row) for batch in batches for row in zip(*batch.columns)
        )
        return _coalesce_batches(chain.from_iterable(batches_per_file))

    output_schema = StructType(
        [*files.select(*keep).schema, *from_arrow_schema(arrow_schema)]
    )
    return (
        files.select("payload", "member", *keep)
        .mapInArrow(read_files, output_schema)
        .withColumns({name: null_if_in(name, MISSING_MARKERS) for name in headers})
    )


class _CsvFile:
    """Single-pass CSV reader. ``records`` and ``flaw`` are final once ``blocks`` is exhausted."""

    def __init__(
        self, payload: _Payload, member_index: int | None, dialect: Dialect
    ) -> None:
        self._payload = payload
        self._member = member_index
        self._dialect = dialect
        self.header: list[str] = []
        self.records = 0
        self.flaw: str | None = None

    def blocks(
        self, selected_headers: Sequence[str]
    ) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
        """Yield the record numbers and the selected columns for each block of records."""
        try:
            stream = _open(self._payload, self._member, self._dialect)
            self.header = read_header(stream, self._dialect)
            if self._dialect.loose_headers:
                self.header = [name.strip(WHITE_SPACE).upper() for name in self.header]
            parser = RecordParser(self.header, selected_headers, self._dialect)
            yield from parser.blocks(
                lambda size: stream.read(size) + stream.readline(), BLOCK_BYTES
            )
            self.records = parser.records
        except MalformedCsvError as exc:
            self.flaw = str(exc)
        except _CORRUPT_FILE_ERRORS:
            self.flaw = "cannot be unpacked or decoded"


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to reduce the number of transfers to the JVM."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _list_member_names(payload: _Payload) -> list[str] | None:
    try:
        return zipfile.ZipFile(open_content(payload)).namelist()
    except _CORRUPT_FILE_ERRORS:
        return None


def _open(
    payload: _Payload, member_index: int | None, dialect: Dialect
) -> io.TextIOWrapper:
    stream = open_content(payload)
    if member_index is not None:
        archive = zipfile.ZipFile(stream)
        stream = archive.open(archive.infolist()[member_index])
    return io.TextIOWrapper(stream, dialect.encoding, newline="")
