"""Aggregate departure notices into yearly counts per career.

A career is a stripped, upper-cased title. Ids are compared exactly, without normalization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, when

from cadre.functions.dates import parse_date, year_label
from cadre.functions.text import PLACEHOLDERS, normalize, null_if_in, strip


def find_rejected_notices(notices: DataFrame) -> DataFrame:
    """Return invalid notices with their raw values and the first failed check as ``reason``."""
    reason = (
        when(_parse_departure_date().isNull(), "no valid date")
        .when(isnull("person_id"), "no person id")
        .when(_career().isNull(), "no career")
    )
    return notices.withColumn("reason", reason).filter("reason is not null")


def count_departures_by_year(notices: DataFrame) -> DataFrame:
    """Count ``departures`` and their source ``notices`` per ``career`` and ``flow_year``.

    Valid notices are deduplicated to one departure per person and career, on the latest date, so a
    correction moves the departure and a duplicate does not add one. Both aggregations are partially
    computed before their shuffle, so skew on an id or a career is harmless.
    """
    valid_notices = notices.select(
        "person_id", _career().alias("career"), _parse_departure_date().alias("day")
    ).dropna()
    return (
        valid_notices.groupBy("person_id", "career")
        .agg(F.max("day").alias("day"), count("*").alias("notices"))
        .groupBy("career", year_label("day").alias("flow_year"))
        .agg(count("*").alias("departures"), F.sum("notices").alias("notices"))
    )


def _career() -> Column:
    return null_if_in(normalize("title"), ("", *PLACEHOLDERS))


def _parse_departure_date() -> Column:
    return parse_date(strip("left_on"))
