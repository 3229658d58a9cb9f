"""Compute and publish dashboards."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.errors import EmptyRosterError, require_rows
from cadre.functions.dates import snapshot_label
from cadre.operators import flows, panels
from cadre.operators.enrich import enrich_roster, with_legacy_entry_year
from cadre.operators.facets import (
    DEFAULT_SELECTION,
    Selection,
    apply_selection,
    build_facet_cube,
    get_facet_values,
)
from cadre.operators.reports import count_entries_by_year
from cadre.operators.timeline import Timeline
from cadre.plans.departures import validate_departures
from cadre.plans.rosters import publish_roster
from cadre.session import run_concurrently
from cadre.sources.editions import new_edition
from cadre.sources.published import read_export, write_export, write_label
from cadre.sources.scratch import stage, temporary_staging
from cadre.sources.tables import write_snapshots, write_table


@dataclass(frozen=True)
class RosterMonth:
    """One month's roster rows, with its ``snapshot`` and display ``label``."""

    people: DataFrame
    snapshot: str | None
    label: str


def select_month(roster: DataFrame, snapshot: str | None = None) -> RosterMonth:
    """Select one month of a stored roster (the latest by default), so reports count a person once.

    A roster whose ``snapshot`` is entirely null is treated as a single month of unknown date.

    Raises:
        EmptyRosterError: The requested month has no rows.
    """
    candidates = (
        roster if snapshot is None else roster.filter(col("snapshot") == snapshot)
    )
    latest = candidates.agg(F.max("snapshot").alias("snapshot"))
    resolved_snapshot, label = latest.select(
        "snapshot", snapshot_label("snapshot")
    ).first()
    if snapshot not in (None, resolved_snapshot):
        raise EmptyRosterError(f"The roster has nobody in {snapshot}.")
    people = roster.filter(col("snapshot").eqNullSafe(resolved_snapshot)).drop(
        "snapshot", "person_key"
    )
    return RosterMonth(
        people, resolved_snapshot, label if resolved_snapshot else labels.UPDATE_PENDING
    )


def publish_current_month(
    stored_roster: DataFrame,
    departures: DataFrame,
    selections: DataFrame,
    output: str,
    snapshot: str | None = None,
    career: Career = IT_ANALYSTS,
) -> DataFrame:
    """Run :func:`publish_dashboard` for the month chosen by :func:`select_month`.

    Returns the panels with ``snapshot`` and ``snapshot_label`` columns added.
    """
    month = select_month(stored_roster, snapshot)
    written_panels = publish_dashboard(
        month.people, departures, selections, output, career, label=month.label
    )
    month_cols = lit(month.snapshot).alias("snapshot"), lit(month.label).alias(
        "snapshot_label"
    )
    return written_panels.select(*month_cols, "*")


def publish_dashboard(
    roster: DataFrame,
    departures: DataFrame,
    selections: DataFrame,
    output: str,
    career: Career = IT_ANALYSTS,
    since: int = flows.FIRST_YEAR,
    label: str = labels.UPDATE_PENDING,
) -> DataFrame:
    """Write all dashboard tables from one scan of the roster and return the panels.

    Creates a new edition in ``output`` with the tables ``panels`` (per saved selection),
    ``facet_values``, ``flow_balance`` and ``attrition_summary``. The last three cover the whole
    roster and ignore selections. Departure lines with an invalid count go to ``quarantine``, and
    the month's ``label`` goes to ``metadata``. Readers locate the tables through
    :func:`~cadre.sources.editions.get_current_edition_path`, so a failed run leaves the previous
    dashboard intact.

    Raises:
        EmptyRosterError: The roster has no rows. Nothing is written.
    """
    spark = roster.sparkSession
    enriched = enrich_roster(_require_non_empty_roster(roster), career)
    with temporary_staging(spark), new_edition(spark, output) as edition:
        cells = stage(panels.build_dashboard_cells(enriched))

        def write_flow_tables() -> DataFrame:
            valid_departures = validate_departures(departures, edition)
            balance = flows.flow_balance(
                count_entries_by_year(cells), valid_departures, since
            )
            written_balance = write_table(balance, edition, "flow_balance")
            return write_table(
                flows.attrition_summary(written_balance), edition, "attrition_summary"
            )

        written_panels, *_ = run_concurrently(
            spark,
            lambda: write_table(
                panels.build_selection_panels(cells, selections), edition, "panels"
            ),
            lambda: write_table(get_facet_values(cells), edition, "facet_values"),
            lambda: write_label(spark, label, edition),
            write_flow_tables,
        )
    return written_panels


def publish_legacy_dashboard(
    roster: DataFrame,
    selections: DataFrame,
    output: str,
    as_of: date,
    career: Career = IT_ANALYSTS,
) -> DataFrame:
    """Write and return ``output/legacy_panels``, the panels specific to the legacy dashboard.

    Selections are matched using the legacy entry-year rule.

    Raises:
        EmptyRosterError: The roster has no rows. Nothing is written.
    """
    enriched = with_legacy_entry_year(
        enrich_roster(_require_non_empty_roster(roster), career)
    )
    with temporary_staging(roster.sparkSession):
        legacy_panels = panels.build_legacy_selection_panels(
            enriched, selections, as_of, career
        )
        return write_table(legacy_panels, output, "legacy_panels")


def publish_monthly_dashboards(
    registry: DataFrame, output: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Publish the roster to ``output/roster``, then its unfiltered panels to ``output/panels``.

    Both tables are partitioned by snapshot, and only the months in the registry are overwritten.
    Returns the full panels table.

    Raises:
        EmptyCohortError: Nobody holds the career's title. Nothing is written.
    """
    published = publish_roster(registry, f"{output}/roster", career)
    is_rebuilt = col("snapshot").isin(Timeline.of(registry).snapshots)
    enriched = enrich_roster(published.filter(is_rebuilt), career)
    with temporary_staging(registry.sparkSession):
        return write_snapshots(
            panels.build_dashboard_panels(enriched, ["snapshot"]), f"{output}/panels"
        )


def publish_facet_cube(
    roster: DataFrame, output: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Write and return ``output/facet_cube``: the KPIs for every possible selection."""
    return write_table(
        build_facet_cube(enrich_roster(roster, career)), output, "facet_cube"
    )


def export_roster(
    roster: DataFrame,
    output_dir: str,
    label: str,
    selection: Selection = DEFAULT_SELECTION,
    career: Career = IT_ANALYSTS,
) -> DataFrame:
    """Export the selected rows to a CSV named after the month label, then read it back."""
    path = write_export(
        apply_selection(enrich_roster(roster, career), selection), output_dir, label
    )
    return read_export(roster.sparkSession, path)


def _require_non_empty_roster(roster: DataFrame) -> DataFrame:
    return require_rows(
        roster, EmptyRosterError("The roster is empty: nobody to report on.")
    )
