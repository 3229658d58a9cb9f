"""Build dashboards as long-format tables with one row per panel and category.

The roster is scanned once and aggregated into the grouping sets that the panels need. Each report
filters out rows whose category is null, which selects its own grouping set.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.operators import reports
from cadre.operators.cells import aggregate_cells, aggregate_grouping_sets
from cadre.operators.facets import FACETS, match_selections
from cadre.sources.scratch import stage

_BY_SELECTION = ("selection_id",)
_GROUPINGS = (
    ("agency", "has_role"),
    ("grade", "grade_class", "has_role"),
    ("entry_year", "has_role"),
    ("role_type", "level_label", "level_order"),
)
_LEGACY_GROUPINGS = (("agency", "has_role"), ("grade_class", "level_order"))
_KPI_STACK_EXPR = """stack(
    4,
    'kpi', 'total', total,
    'kpi', 'with_role', with_role,
    'kpi', 'agencies', agencies,
    'modal_year', modal_year, modal_year_n
) as (panel, category, n)"""


def build_dashboard_cells(roster: DataFrame) -> DataFrame:
    """Aggregate an enriched roster by the columns that the filters and panels use."""
    return aggregate_cells(
        roster, [*FACETS, "grade", "role_type", "level_label", "level_order"]
    )


def build_dashboard_panels(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the dashboard's KPIs and six charts for each ``by`` group."""
    cells = stage(aggregate_grouping_sets(roster, _GROUPINGS, by))
    charts = {
        "top_agencies_by_role": (reports.top_agencies_by_role(cells, by=by), "agency"),
        "grade_by_role": (reports.count_by_grade_and_role(cells, by=by), "grade"),
        "entries_by_year": (reports.count_entries_by_year(cells, by=by), "entry_year"),
        "class_by_role": (reports.class_by_role(cells, by=by), "grade_class"),
        "role_type_distribution": (
            reports.compute_role_type_distribution(cells, by=by),
            "role_type",
        ),
        "level_histogram": (
            reports.compute_level_histogram(cells, by=by),
            "level_label",
        ),
    }
    panels = [reports.compute_kpis(cells, by).selectExpr(*by, _KPI_STACK_EXPR)]
    for name, (chart, category) in charts.items():
        role_columns = ["has_role"] if "has_role" in chart.columns else []
        panels.append(
            chart.selectExpr(
                *by, *_build_panel_exprs(name, category), *role_columns, "n"
            )
        )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panels)
    return combined.fillna(labels.ALL, "has_role").select(
        *by, "panel", "category", "has_role", "n"
    )


def build_selection_panels(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Build a dashboard per saved selection from the output of :func:`build_dashboard_cells`."""
    return build_dashboard_panels(match_selections(cells, selections), _BY_SELECTION)


def build_legacy_selection_panels(
    roster: DataFrame, selections: DataFrame, as_of: date, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Build the five panels specific to the legacy dashboard for each saved selection."""
    by = _BY_SELECTION
    matched = match_selections(
        aggregate_cells(roster, [*FACETS, "level_order"]), selections
    )
    cells = stage(aggregate_grouping_sets(matched, _LEGACY_GROUPINGS, by))
    # The class grouping set counts each person once; empty cells ensure every selection has a row.
    tenure_cells = cells.filter("grade_class is not null or people = 0")
    tenure = reports.mean_tenure(tenure_cells, as_of, by).withColumns(
        {"scope": lit(labels.ALL), "place": lit(1)}
    )
    mean_levels = reports.mean_level_by_class(cells, by)
    charts = {
        "class_distribution": (
            reports.class_distribution(cells, career, by),
            "grade_class",
            "pct",
        ),
        "top_agencies": (reports.top_agencies(cells, by=by), "agency", "n"),
        "top_agencies_by_rate": (
            reports.top_agencies_by_rate(cells, by=by),
            "agency",
            "pct",
        ),
        "mean_level_by_class": (mean_levels, "grade_class", "mean_level"),
        "mean_tenure": (tenure, "scope", "shown_years"),
    }
    panels = (
        chart.selectExpr(
            *by,
            *_build_panel_exprs(name, category),
            f"double({measure}) as measure",
            "place",
        )
        for name, (chart, category, measure) in charts.items()
    )
    return reduce(DataFrame.unionByName, panels)


def _build_panel_exprs(panel: str, category: str) -> tuple[str, str]:
    return f"'{panel}' as panel", f"{category} as category"
