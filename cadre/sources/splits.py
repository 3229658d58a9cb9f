"""Speculative parallel reader for large CSV files with multiline values.

Spark's reader supports multiline values only by assigning a whole file to one task, because a task
that starts mid-file cannot know whether it is inside quotes. Here each split assumes that it is
not, and reports its final quote state for both possible initial states. A running parity over those
reports gives the actual state at every split boundary. Only splits with a boundary inside quotes
are reread, and no split is read more than twice. Based on Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics" (2019).
"""

import io
import sys
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lag, lead, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from cadre.errors import MalformedFileError
from cadre.functions.text import null_if_in
from cadre.operators.skew import broadcast_if_small
from cadre.schemas import MISSING_MARKERS
from cadre.session import get_conf_bytes
from cadre.sources.records import (
    UNCLOSED_QUOTE,
    Dialect,
    MalformedCsvError,
    RecordParser,
)
from cadre.sources.scratch import stage
from cadre.sources.task_files import open_content

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 2**21
# The last two fields record whether the split ends inside quotes, for each initial quote state.
_SPLIT_REPORT_TYPE = pa.struct(
    {
        "file": pa.int32(),
        "records": pa.int64(),
        "flaw": pa.string(),
        "if_outside": pa.bool_(),
        "if_inside": pa.bool_(),
    }
)


@dataclass(frozen=True)
class CsvFile:
    """A CSV file's fully qualified ``path``, ``size`` in bytes and ``header`` column names."""

    path: str
    size: int
    header: Sequence[str]


def read_csv_splits(
    spark: SparkSession,
    files: Sequence[CsvFile],
    headers: Mapping[str, str],
    dialect: Dialect,
    work: str,
    where: Column | None = None,
) -> DataFrame:
    """Read CSV files in parallel splits, sized by the session's ``spark.sql.files`` settings.

    Args:
        spark: The Spark session.
        files: One or more files in a single-byte encoding.
        headers: Maps column names to CSV headers. For duplicate headers, the first is used.
        dialect: The CSV format of the files.
        work: The directory in which the records and split reports are staged.
        where: A filter on the columns. Excluded records are validated and counted, but not stored.

    Returns:
        The ``file`` index, a 1-based ``record_no`` per file, and one string column per header.
        Missing columns, missing trailing fields and missing-value markers are null.

    Raises:
        MalformedFileError: A file has an unclosed quote or a record longer than its header.
    """
    splits = _FileSplits(files, _split_size(spark, files), headers, dialect)
    fields = {name: null_if_in(name, MISSING_MARKERS) for name in headers}

    def scan(splits_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = splits_df.mapInArrow(
            splits.read, from_arrow_schema(splits.schema)
        ).withColumns(fields)
        rows = stage(
            rows if where is None else rows.where(isnotnull("report") | where), work
        )
        # Predicate pushdown works on a field but not a struct, and skips pages without a report.
        return rows, rows.where("report.file is not null").select(
            "split", "reread", "report.*"
        )

    all_splits = spark.range(splits.count, numPartitions=splits.count).toDF("split")
    quote_states = dict.fromkeys(["starts_inside", "ends_inside"], lit(False))
    rows, reports = scan(all_splits.withColumns(quote_states))
    reports = stage(_with_quote_states(reports), _reports_path(work))
    if reread_count := _validate_split_reports(reports, files):
        reread_splits = reports.where("misjudged").select("split", *quote_states)
        reread_rows, reread_reports = scan(reread_splits.repartition(reread_count))
        reread_reports = stage(
            reread_reports.withColumn("misjudged", lit(False)), _reports_path(work)
        )
        _validate_split_reports(reread_reports, files)
        rows = rows.union(reread_rows)
        reports = (
            reports.where("not misjudged")
            .select(*reread_reports.columns)
            .union(reread_reports)
        )

    # A file's header counts as record 0.
    record_offset = (
        F.sum("records").over(_cumulative_file_window()) - col("records") - 1
    )
    offsets = reports.select("split", "reread", "file", record_offset.alias("before"))
    return (
        rows.join(broadcast_if_small(offsets, splits.count), ["split", "reread"])
        .select("file", (col("before") + col("record_no")).alias("record_no"), *headers)
        .where("record_no > 0")
    )


def read_split_record_counts(spark: SparkSession, work: str) -> DataFrame:
    """Return each split's ``file`` and ``records`` count, header included, from its report alone.

    ``work`` is the staging directory of a single completed :func:`read_csv_splits` call.
    """
    reader = spark.read.schema("file int, records bigint, misjudged boolean")
    reports = reader.parquet(_reports_path(work), recursiveFileLookup=True)
    return reports.where("not misjudged").select("file", "records")


def ends_inside_quotes(lines: str, dialect: Dialect) -> tuple[bool, bool]:
    """Return whether complete lines end inside quotes when starting (outside, inside) quotes.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it where a
    field could start. Elsewhere it closes a value or is literal, so the state resets to outside.
    """
    if '"' not in lines:
        return False, True
    data = np.frombuffer(f"\n{lines}\n".encode(dialect.encoding), np.uint8)
    before_runs, run_ends = np.flatnonzero(np.diff(data == ord('"'))).reshape(-1, 2).T
    preceding = data[before_runs[(run_ends - before_runs) % 2 == 1]]
    resets = np.flatnonzero(
        ~np.isin(preceding, list(map(ord, f"{dialect.delimiter}\r\n")))
    )
    if len(resets):
        in_quotes = bool((len(preceding) - 1 - resets[-1]) % 2)
        return in_quotes, in_quotes
    return len(preceding) % 2 == 1, len(preceding) % 2 == 0


def _split_size(spark: SparkSession, files: Sequence[CsvFile]) -> int:
    bytes_per_core = (
        sum(file.size for file in files) // spark.sparkContext.defaultParallelism
    )
    open_cost = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    return min(
        max(bytes_per_core, open_cost, 1),
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )


def _reports_path(work: str) -> str:
    return f"{work.rstrip('/')}/reports"


def _cumulative_file_window() -> WindowSpec:
    """Return a cumulative window over a file's reports (one row per split, not per record)."""
    return Window.partitionBy("file").orderBy("split")


def _with_quote_states(reports: DataFrame) -> DataFrame:
    """Add each split's actual start and end quote states.

    A ``misjudged`` split has a boundary inside quotes, so its parse results are invalid.
    """
    opens_quote = col("if_outside").cast("int")
    flips = col("flips")
    at_reset = when(
        col("if_outside") == col("if_inside"), flips - opens_quote
    ).otherwise(0)
    is_unclosed = (
        col("ends_inside") & lead("split").over(_cumulative_file_window()).isNull()
    )
    parse_error = when(is_unclosed, UNCLOSED_QUOTE).when(~col("misjudged"), col("flaw"))
    return (
        reports.withColumn("flips", F.sum(opens_quote).over(_cumulative_file_window()))
        .withColumn(
            "ends_inside",
            (flips - F.max(at_reset).over(_cumulative_file_window())) % 2 == 1,
        )
        .withColumn(
            "starts_inside",
            lag("ends_inside", default=False).over(_cumulative_file_window()),
        )
        .withColumn("misjudged", col("starts_inside") | col("ends_inside"))
        .withColumn("flaw", parse_error)
    )


def _validate_split_reports(reports: DataFrame, files: Sequence[CsvFile]) -> int:
    """Raise the first reported parse error, or return the number of splits to reread."""
    error = when(isnotnull("flaw"), struct("split", "file", "flaw"))
    first_error, reread_count = reports.agg(F.min(error), count_if("misjudged")).first()
    if first_error:
        raise MalformedFileError(f"{files[first_error.file].path}: {first_error.flaw}.")
    return reread_count


class _FileSplits:
    """Divides files into fixed-size byte ranges, numbered consecutively across all files."""

    def __init__(
        self,
        files: Sequence[CsvFile],
        size: int,
        headers: Mapping[str, str],
        dialect: Dialect,
    ) -> None:
        self._files = files
        self._size = size
        self._headers = headers
        self._dialect = dialect
        self._firsts = list(
            accumulate((-(-file.size // size) for file in files), initial=0)
        )
        self.count = self._firsts[-1]
        self.schema = pa.schema(
            {"split": pa.int64(), "reread": pa.bool_(), "record_no": pa.int64()}
            | dict.fromkeys(headers, pa.string())
            | {"report": _SPLIT_REPORT_TYPE}
        )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each split, yield the records that start in it, numbered from 1, then its report."""
        for batch in batches:
            for row in batch.to_pylist():
                yield from self._read_one(**row)

    def _read_one(
        self, split: int, starts_inside: bool, ends_inside: bool
    ) -> Iterator[pa.RecordBatch]:
        file_index = bisect_right(self._firsts, split) - 1
        file = self._files[file_index]
        offset = (split - self._firsts[file_index]) * self._size
        reader = _LineRangeReader(file, self._dialect)
        end = reader.border(offset + self._size, ends_inside)
        reader.limit(reader.border(offset, starts_inside), end)
        parser = RecordParser(file.header, self._headers.values(), self._dialect)
        parse_error = None
        key = {"split": split, "reread": starts_inside or ends_inside}
        try:
            for record_numbers, fields in parser.blocks(reader.read, _BLOCK_BYTES):
                keys = (pa.repeat(value, len(record_numbers)) for value in key.values())
                null_reports = pa.nulls(len(record_numbers), _SPLIT_REPORT_TYPE)
                yield pa.record_batch(
                    [*keys, record_numbers, *fields, null_reports], schema=self.schema
                )
        except MalformedCsvError as error:
            parse_error = str(error)
            while reader.read(_BLOCK_BYTES):
                pass
        report = file_index, parser.records, parse_error, *reader.ends_inside
        yield pa.RecordBatch.from_pylist([key | {"report": report}], self.schema)


class _LineRangeReader:
    """Reads complete lines from a byte range of a file.

    ``ends_inside`` holds the result of :func:`ends_inside_quotes` for the lines read so far.
    """

    def __init__(self, file: CsvFile, dialect: Dialect) -> None:
        self._text = io.TextIOWrapper(
            open_content(file.path), dialect.encoding, newline=""
        )
        self._dialect, self._left = dialect, file.size
        self.ends_inside = False, True

    def border(self, offset: int, in_quotes: bool) -> int:
        """Return the first line start (record start if ``in_quotes``) at or after ``offset``."""
        if offset == 0:
            return 0
        position = self._text.seek(offset - 1) + len(self._text.readline())
        while in_quotes and (line := self._text.readline()):
            position += len(line)
            _, in_quotes = ends_inside_quotes(line, self._dialect)
        return position

    def limit(self, start: int, end: int) -> None:
        """Restrict reading to the byte range between two boundaries."""
        self._left = end - self._text.seek(start)

    def read(self, size: int) -> str:
        """Read the next complete lines, totaling roughly ``size`` characters."""
        lines = self._text.read(min(size, self._left))
        lines += self._text.readline(self._left - len(lines))
        self._left -= len(lines)
        end_states = ends_inside_quotes(lines, self._dialect)
        self.ends_inside = tuple(
            end_states[in_quotes] for in_quotes in self.ends_inside
        )
        return lines
