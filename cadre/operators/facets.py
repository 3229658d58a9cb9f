"""The dashboard's four filters: listing their options and applying one or more selections."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, explode, expr, lit, when

from cadre import labels
from cadre.operators.cells import aggregate_cells
from cadre.operators.ranking import with_distributed_rank, with_dense_rank
from cadre.operators.reports import KPI_FIELDS, compute_kpis
from cadre.sources.scratch import stage

# Filter column -> the default value, which disables the filter.
FILTER_DEFAULTS = {
    "agency": labels.ALL,
    "has_role": labels.ALL,
    "grade_class": labels.ALL_CLASSES,
    "entry_year": labels.ALL,
}
FACETS = tuple(FILTER_DEFAULTS)


@dataclass(frozen=True)
class Selection:
    """The selected value of each filter. The defaults disable all four."""

    agency: str = labels.ALL
    has_role: str = labels.ALL
    grade_class: str = labels.ALL_CLASSES
    entry_year: str = labels.ALL


DEFAULT_SELECTION = Selection()


def apply_selection(roster: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows of an enriched roster that match every active filter."""
    for facet, default in FILTER_DEFAULTS.items():
        choice = getattr(selection, facet)
        if choice != default:
            roster = roster.filter(col(facet) == choice)
    return roster


def match_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each cell to every saved selection that it matches, adding ``selection_id``.

    A cell can match at most sixteen distinct selections, since each filter is either disabled or
    set to the cell's value. Exploding each cell over the active-filter bitmasks in use turns the
    match into an equi-join, whose cost does not grow with the number of non-matching selections.
    Every selection also gets one placeholder cell with null measures and dimensions, so that
    selections with no matches still have KPIs.
    """
    choice_cols = [_choice(facet) for facet in FACETS]
    selection_keys = selections.select("selection_id", *FACETS).toDF(
        "selection_id", *choice_cols
    )
    bits = {facet: 1 << index for index, facet in enumerate(FACETS)}
    is_set = {
        facet: col(facet) != default for facet, default in FILTER_DEFAULTS.items()
    }
    bitmask = sum(when(is_set[facet], bit).otherwise(0) for facet, bit in bits.items())
    used_bitmasks = selections.agg(collect_set(bitmask)).scalar()
    join_key_exprs = {
        _choice(facet): when(expr(f"pattern & {bit} > 0"), col(facet)).otherwise(
            default
        )
        for (facet, bit), default in zip(bits.items(), FILTER_DEFAULTS.values())
    }
    matched = (
        cells.withColumn("pattern", explode(used_bitmasks))
        .filter(col("pattern").bitwiseAND(bitmask) == col("pattern"))
        .withColumns(join_key_exprs)
        .join(selection_keys, choice_cols)
        .drop("pattern", *choice_cols)
    )
    return matched.unionByName(
        selections.select("selection_id"), allowMissingColumns=True
    )


def selection_kpis(roster: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPIs for every saved selection."""
    matched = match_selections(aggregate_cells(roster, FACETS), selections)
    return compute_kpis(matched, ["selection_id"]).select("selection_id", *KPI_FIELDS)


def build_facet_cube(roster: DataFrame) -> DataFrame:
    """Compute the KPIs for every combination of filter options that matches at least one person."""
    choice_cols = [_choice(facet) for facet in FACETS]
    cells = _explode_matching_selections(aggregate_cells(roster, FACETS))
    for facet, default in FILTER_DEFAULTS.items():
        choice = col(_choice(facet))
        cells = cells.filter((choice == default) | _is_filter_option(facet, choice))
    kpis = compute_kpis(cells, choice_cols).select(*choice_cols, *KPI_FIELDS)
    return kpis.toDF(*FACETS, *KPI_FIELDS)


def get_facet_values(roster: DataFrame) -> DataFrame:
    """Return each filter's options with their sort position (``place``), in one roster scan.

    Agencies and classes sort ascending, years descending. The role flag always has yes and no.
    """
    choice = col("choice")
    roster_facets = ["agency", "grade_class", "entry_year"]
    values = stage(roster.unpivot([], roster_facets, "facet", "choice").distinct())

    def get_options(facet: str) -> DataFrame:
        return values.filter((col("facet") == facet) & _is_filter_option(facet, choice))

    role_options = roster.sparkSession.sql(
        "select 'has_role' as facet, stack(2, :yes, 1, :no, 2) as (choice, place)",
        args={"yes": labels.YES, "no": labels.NO},
    )
    return (
        with_distributed_rank(get_options("agency"), [choice])
        .unionByName(role_options)
        .unionByName(with_dense_rank(get_options("grade_class"), [choice]))
        .unionByName(with_dense_rank(get_options("entry_year"), [choice.desc()]))
    )


def _choice(facet: str) -> str:
    return f"{facet}_choice"


def _is_filter_option(facet: str, value: Column) -> Column:
    if facet == "has_role":
        return value.isin(labels.YES, labels.NO)
    if facet == "grade_class":
        return value != labels.UNKNOWN
    if facet == "entry_year":
        return value != labels.UNKNOWN_YEAR
    return value.isNotNull()


def _explode_matching_selections(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per matching selection. Nulls match only disabled filters."""
    for facet, default in FILTER_DEFAULTS.items():
        value, wildcard = col(facet), lit(default)
        options = when(value != default, array(wildcard, value)).otherwise(
            array(wildcard)
        )
        cells = cells.withColumn(_choice(facet), explode(options))
    return cells
