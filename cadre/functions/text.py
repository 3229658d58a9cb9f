"""Column expressions for cleaning free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat,
    get,
    lit,
    lower,
    nullifzero,
    regexp_like,
    substr,
    upper,
    when,
)

from cadre.functions.expressions import ColumnOrName, as_column, reusable

# Characters with the Unicode White_Space property. Spark's ``trim`` only removes ASCII spaces.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Registry placeholders for a missing value, after trimming and uppercasing.
PLACEHOLDERS = ("-1", "0", "NAN", "SEM INFORMAÇÃO")


@reusable
def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Fast path: nearly all values start and end with a visible ASCII character, and checking for
    # that is ten times faster than trimming with a custom character set.
    text = as_column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


@reusable
def normalize(text: ColumnOrName) -> Column:
    """Trim and uppercase a string so that codes, titles and agencies compare consistently."""
    return upper(strip(text))


def capitalize(text: ColumnOrName) -> Column:
    """Lowercase all but the first character of an uppercase string, even across multiple words."""
    return concat(F.substring(text, 1, 1), lower(substr(text, lit(2))))


@reusable
def null_if_in(text: ColumnOrName, values: tuple[str, ...]) -> Column:
    """Return ``text``, or null if it is in ``values``."""
    text = as_column(text)
    return when(~text.isin(*values), text)


@reusable
def matches_whole(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``^...$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case but not accents or spacing."""
    return regexp_like(text, lit(f"(?iu){re.escape(substring)}"))


def position_in(values: Iterable[str], text: ColumnOrName) -> Column:
    """Return the 1-based position of ``text`` in ``values``, or null if not found."""
    return nullifzero(array_position(text_array(tuple(values)), as_column(text))).cast(
        "int"
    )


def value_at(values: Iterable[str], position: Column) -> Column:
    """Return the value at a 1-based position, or null if out of bounds."""
    return get(text_array(tuple(values)), position - 1)


@reusable
def text_array(values: tuple[str, ...]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return lit(list(values)).cast("array<string>")
