"""Person-level views of an enriched roster."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from cadre.operators.facets import DEFAULT_SELECTION, Selection, apply_selection
from cadre.schemas import ROSTER_FIELDS

DETAIL_FIELDS = (*ROSTER_FIELDS, "grade_class", "entry_year", "role_summary")
SEARCHED_FIELDS = (*ROSTER_FIELDS, "role_summary")

# Unicode-aware case-insensitive matching and character classes (e.g. \w); only \n ends a line.
_SEARCH_FLAGS = "(?iUd)"


def build_detail_view(
    roster: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the roster rows matching a dashboard selection, without the helper columns."""
    return apply_selection(roster, selection).select(*DETAIL_FIELDS)


def search_roster(
    roster: DataFrame, pattern: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selected rows in which any visible column matches a regular expression.

    Matching is case-insensitive but accent-sensitive, and nulls never match. An empty pattern
    matches all rows. Each row includes the ``matched`` count and the ``total`` rows searched.
    """
    selected = apply_selection(roster, selection).select(*SEARCHED_FIELDS)
    predicates = (col(name).rlike(_SEARCH_FLAGS + pattern) for name in SEARCHED_FIELDS)
    is_match = reduce(operator.or_, predicates) if pattern else lit(True)
    counts = selected.agg(
        struct(count_if(is_match).alias("matched"), count("*").alias("total"))
    )
    return (
        selected.filter(is_match)
        .withColumn("counts", counts.scalar())
        .select(*SEARCHED_FIELDS, "counts.matched", "counts.total")
    )
