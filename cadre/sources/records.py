"""Splitting CSV text into records inside a task, with Arrow's parser and a block at a time.

Empty lines are skipped, a short record is padded with empty fields, and a quote that does not start
a field is an ordinary character.
"""

import csv
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle

# Send this module's code along with the tasks, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNCLOSED_QUOTE = "unclosed quote"

_MAX_FIELD_SIZE = 2**31 - 1
# Arrow's reader overlooks delimiters next to a NUL, so NULs pass through it as a pair of controls.
_NUL_ESCAPES = (("\x01", "\x01\x03"), ("\0", "\x01\x02"))


@dataclass(frozen=True)
class Dialect:
    """How a CSV file is written. Double quotes may enclose delimiters, line breaks and ``""``.

    With ``loose_headers``, headers are stripped and upper-cased before they are looked up.
    """

    encoding: str
    delimiter: str
    loose_headers: bool = False


class MalformedCsvError(Exception):
    """A file breaks the rules of CSV."""


def read_header(text: Iterable[str], dialect: Dialect) -> list[str]:
    """The first record among a file's lines, as written."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    # The reader asks for this line beyond the end only if it has not found a complete record.
    beyond = iter([""])
    header = next(
        filter(None, csv.reader(chain(text, beyond), delimiter=dialect.delimiter)), []
    )
    if next(beyond, None) is None:
        raise MalformedCsvError(UNCLOSED_QUOTE if header else "no header line")
    return header


class RecordParser:
    """Takes the fields under some headers from consecutive lines, and counts their ``records``."""

    def __init__(
        self, header: Sequence[str], wanted: Iterable[str], dialect: Dialect
    ) -> None:
        self._width = len(header)
        self._delimiter = dialect.delimiter
        self._places = [
            str(header.index(name)) if name in header else "absent" for name in wanted
        ]
        self.records = 0

    def blocks(
        self, read_lines: Callable[[int], str], size: int
    ) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
        """For each block of records: their numbers from 1, and their wanted fields.

        ``read_lines`` gives whole lines of about the length asked for, and at the end none.

        Raises:
            Malformed: A record is longer than the header, or the lines end inside quotes.
        """
        block = ""
        # A block that turns out to end inside quotes is doubled and parsed again.
        while more := read_lines(max(size, len(block))):
            block += more
            fields = self._parse(block)
            if fields is not None:
                before, block = self.records, ""
                self.records += len(fields[0])
                yield pa.array(np.arange(before, self.records) + 1), fields
        if block:
            raise MalformedCsvError(UNCLOSED_QUOTE)

    def _parse(self, block: str) -> list[pa.Array] | None:
        """A block's wanted fields, or nothing if it ends inside quotes."""
        escapes = _NUL_ESCAPES if "\0" in block else ()
        for plain, escaped in escapes:
            block = block.replace(plain, escaped)
        width, delimiter = self._width, self._delimiter
        # This added record is too long, and so is the last misfit unless an open quote swallows it.
        ending = delimiter * width
        table, misfits = self._full_records(f"{block}\n{ending}")
        rows = len(table) + len(misfits)
        if not misfits or (misfits[-1].number, misfits.pop().text) != (rows, ending):
            return None
        if any(row.actual_columns > width for row in misfits):
            raise MalformedCsvError("record longer than the header")
        if misfits:
            padded = (
                row.text + delimiter * (width - row.actual_columns) for row in misfits
            )
            short, _ = self._full_records("\n".join(padded))
            gaps = [row.number - 1 - earlier for earlier, row in enumerate(misfits)]
            order = np.insert(
                np.arange(len(table)), gaps, len(table) + np.arange(len(short))
            )
            table = pa.concat_tables([table, short]).take(order)
        fields = [table[place].combine_chunks() for place in self._places]
        for plain, escaped in reversed(escapes):
            fields = [pc.replace_substring(field, escaped, plain) for field in fields]
        return fields

    def _full_records(self, text: str) -> tuple[pa.Table, list]:
        """The records that are as long as the header, and Arrow's reports of all others."""
        misfits = []

        def set_aside(row: arrow_csv.InvalidRow) -> str:
            misfits.append(row)
            return "skip"

        # The empty first line keeps a value that starts like a byte-order mark from losing it.
        content = f"\n{text}\n".encode()
        names = list(map(str, range(self._width)))
        table = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(
                column_names=names, block_size=len(content) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(
                delimiter=self._delimiter,
                newlines_in_values=True,
                invalid_row_handler=set_aside,
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(self._places, pa.string()),
                include_columns=sorted(set(self._places)),
                include_missing_columns=True,
            ),
        )
        return table, misfits
