"""Column expressions for sums, percentages, rounding and Brazilian number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    isnull,
    lit,
    regexp_extract,
    rint,
    translate,
    when,
    xxhash64,
)

from cadre.functions.expressions import ColumnOrName, as_column, reusable
from cadre.functions.text import strip

_BRAZILIAN_NUMBER_PATTERN = r"(?:[0-9]{1,9}|[0-9]{1,3}(?:\.[0-9]{3}){1,2}),[0-9]{2}"


@reusable
def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is null or not positive."""
    part, whole = as_column(part), as_column(whole)
    return when(whole > 0, part / whole * 100).otherwise(0.0)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def one_decimal(value: ColumnOrName) -> Column:
    """Round half to even at one decimal place: 6.25 becomes 6.2 and 18.75 becomes 18.8."""
    return rint(as_column(value) * 10) / 10


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number such as "1.234,56" as a decimal; return null for other formats."""
    return _parse_number_after("", text)


def parse_money(text: ColumnOrName) -> Column:
    """Parse "R$ 1.234,56" (currency sign optional) as a decimal; return null for other formats."""
    return _parse_number_after(r"(?:R\$)?\s*", text)


def _parse_number_after(prefix: str, text: ColumnOrName) -> Column:
    number = regexp_extract(
        strip(text), rf"(?U)\A{prefix}({_BRAZILIAN_NUMBER_PATTERN})\z", 1
    )
    return translate(number, ",.", ".").try_cast("decimal(18,2)")


def content_digest(*columns: ColumnOrName) -> Column:
    """Aggregate distinct rows into an order-independent checksum for change detection.

    ``xxhash64`` skips nulls, so each value is paired with a null flag to preserve its position.
    """
    hash_inputs = (expr for column in columns for expr in (column, isnull(column)))
    return F.hex(bit_xor(xxhash64(*hash_inputs)))
