"""Pre-aggregated rosters.

A *cell* holds the summed measures for one combination of dimension values. Reports aggregate
with :func:`total`, so they return the same result for an enriched roster and for its cells.
This lets a dashboard scan the roster once and run all other queries on far fewer rows.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from cadre import labels
from cadre.functions.numbers import sum_where

# Measure name -> SQL expression for a single roster row's contribution.
_MEASURES = {
    "people": "1",
    "dated_people": "int(entry_date is not null)",
    "entry_days": "unix_date(entry_date)",
}


def total(
    roster: DataFrame, measure: str = "people", where: Column | None = None
) -> Column:
    """Return an aggregate that sums a measure over roster rows or cells; 0 if no rows match."""
    value = col(measure) if measure in roster.columns else expr(_MEASURES[measure])
    return sum_where(lit(True) if where is None else where, value)


def count_role_holders(roster: DataFrame) -> Column:
    """Return an aggregate that counts the people flagged as holding a role."""
    return total(roster, where=col("has_role") == labels.YES)


def count_by(
    roster: DataFrame,
    categories: Sequence[str],
    group_cols: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Count people per category as ``n``, excluding null categories and rows that fail ``where``.

    The conditions are applied inside the aggregate. As filters they would be pushed down below the
    derived columns they reference, and every row's date or role label would be parsed twice.
    """
    not_null = reduce(operator.and_, map(isnotnull, categories))
    n = total(roster, where=not_null if where is None else not_null & where)
    return roster.groupBy(*group_cols, *categories).agg(n.alias("n")).filter("n > 0")


def aggregate_cells(roster: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the roster to one cell per distinct combination of ``columns``."""
    return roster.groupBy(*columns).agg(*_sum_measures(roster))


def aggregate_grouping_sets(
    roster: DataFrame,
    groupings: Sequence[Sequence[str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate several grouping sets in one pass. Columns outside a cell's set are null."""
    columns = dict.fromkeys(name for grouping in groupings for name in grouping)
    grouping_sets = [[*group_cols, *grouping] for grouping in groupings]
    return roster.groupingSets(grouping_sets, *group_cols, *columns).agg(
        *_sum_measures(roster)
    )


def _sum_measures(roster: DataFrame) -> list[Column]:
    return [total(roster, measure).alias(measure) for measure in _MEASURES]
