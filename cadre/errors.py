"""Exceptions that abort a job before it overwrites valid output with bad data."""

from pyspark.sql import DataFrame


class CadreError(Exception):
    """Base class for expected job failures."""


class NoInputError(CadreError):
    """The job's input is missing."""


class MissingColumnsError(CadreError):
    """A file's header is missing a required column."""


class MalformedFileError(CadreError):
    """A CSV file has no header, an unclosed quote or a record that is longer than its header."""


class EmptyCohortError(CadreError):
    """No registry records match the career's job title."""


class EmptyRosterError(CadreError):
    """The roster has no records to report on."""


def require_rows(df: DataFrame, error: CadreError) -> DataFrame:
    """Return ``df``, or raise ``error`` if it is empty. The check stops at the first row."""
    if df.isEmpty():
        raise error
    return df
