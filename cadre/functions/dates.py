"""Column expressions for registry dates and snapshot months."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    last_day,
    lit,
    regexp_replace,
    regexp_substr,
    right,
    substring,
    substring_index,
    unix_seconds,
    when,
)

from cadre import labels
from cadre.functions.expressions import ColumnOrName, as_column, reusable
from cadre.functions.text import matches_whole, null_if_in, value_at

DAYS_PER_YEAR = 365.25
SNAPSHOT_PATTERN = "[0-9]{6}"
UNDATED = "undated"

# Registry placeholders for a missing date. Matching is case-sensitive.
_DATE_PLACEHOLDERS = ("", "-1", "0", "nan", "SEM INFORMAÇÃO")
_DAY_MONTH_YEAR_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_SECONDS_PER_DAY = 86_400


@reusable
def date_or_default(text: ColumnOrName) -> Column:
    """Return an already trimmed date string unchanged, or the default label if it is missing."""
    return coalesce(null_if_in(text, _DATE_PLACEHOLDERS), lit(labels.DATE_NOT_GIVEN))


@reusable
def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict day/month/year string, returning null for other formats or invalid dates.

    Converting to ISO format first avoids depending on the session's parser policy and time zone.
    """
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    iso_date = concat_ws("-", year, month, day)
    return when(matches_whole(text, _DAY_MONTH_YEAR_PATTERN), iso_date.try_cast("date"))


@reusable
def year_label(day: ColumnOrName) -> Column:
    """Return a date's year as a string, or the unknown-year label if the date is null."""
    return coalesce(F.year(day).cast("string"), lit(labels.UNKNOWN_YEAR))


@reusable
def legacy_year_label(text: ColumnOrName) -> Column:
    """Extract the legacy dashboard's year: the last four characters of any string with a slash."""
    has_slash = as_column(text).contains("/")
    return when(has_slash, right(text, lit(4))).otherwise(labels.UNKNOWN_YEAR)


def tenure_years(start: ColumnOrName, end: Column | date) -> Column:
    """Convert the days from ``start`` to ``end`` to years; negative if ``start`` is later."""
    return datediff(lit(end), start) / DAYS_PER_YEAR


def utc_day(instant: ColumnOrName) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


@reusable
def snapshot_of(dump_name: ColumnOrName) -> Column:
    """Extract the YYYYMM snapshot month from the first six consecutive digits in a dump's name."""
    return coalesce(regexp_substr(dump_name, lit(SNAPSHOT_PATTERN)), lit(UNDATED))


@reusable
def snapshot_label(snapshot: ColumnOrName) -> Column:
    """Format a snapshot month as a display label, such as "Maio de 2025"."""
    month_name = value_at(labels.MONTH_NAMES, substring(snapshot, 5, 2).try_cast("int"))
    label = concat_ws(
        " de ",
        coalesce(month_name, lit(labels.UNKNOWN_MONTH)),
        substring(snapshot, 1, 4),
    )
    return when(as_column(snapshot) == UNDATED, labels.UNDATED_LABEL).otherwise(label)


def snapshot_end(snapshot: ColumnOrName) -> Column:
    """Return the last day of a YYYYMM month, or null if the month is invalid."""
    return last_day(regexp_replace(snapshot, "^([0-9]{4})", "$1-").try_cast("date"))


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index for computing month differences across years."""
    return 12 * F.year(day) + F.month(day)
