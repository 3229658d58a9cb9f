"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, regexp_substr

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.errors import CadreError
from cadre.models import staff
from cadre.operators import exits
from cadre.operators.conflicts import find_order_dependent_values
from cadre.operators.enrich import enrich_roster
from cadre.operators.facets import FILTER_DEFAULTS, Selection
from cadre.operators.flows import FIRST_YEAR
from cadre.operators.identity import resolve_person_identities
from cadre.operators.pay import role_cost_by_agency, parse_pay_table
from cadre.operators.roster import build_roster_with_timeline
from cadre.operators.views import search_roster
from cadre.plans import cumulative, dashboards, ingest, intake, rosters
from cadre.plans.departures import compile_departure_reports
from cadre.plans.landing import LandingRun
from cadre.plans.sites import check_site_readiness
from cadre.queries.catalog import all_queries
from cadre.schemas import MONTHLY_ROSTER_SCHEMA
from cadre.session import create_session
from cadre.sources import folders, published, tables
from cadre.streaming.counters import LiveFlowBalance, LoadMonitor
from cadre.streaming.job import StreamingJob
from cadre.streaming.refresh import RosterRefresh
from cadre.streaming.rosters import LiveHeadcounts, LiveRoleFeed, LiveRoster

_Job = Callable[[SparkSession, Namespace], None]

_REGISTRY_STREAMING_JOBS = {
    "roster": LiveRoster,
    "headcounts": LiveHeadcounts,
    "role-feed": LiveRoleFeed,
    "loads": LoadMonitor,
}
_OPTIONS = {
    "registry": {"required": True, "help": "Parquet table of registry rows"},
    "uploads": {
        "required": True,
        "help": "Parquet table of uploads, or a folder of inboxes",
    },
    "dumps": {"required": True, "help": "folder of loose monthly CSV dumps"},
    "ingested": {"required": True, "help": "the output folder of ingest-dumps"},
    "roster": {"required": True, "help": "the roster of one month, or a table of many"},
    "snapshot": {
        "metavar": "YYYYMM",
        "help": "the roster's month to use (default: the latest)",
    },
    "notices": {"required": True, "help": "Parquet table of departure notices"},
    "window-months": {
        "type": int,
        "default": exits.WINDOW_MONTHS,
        "help": "how long an absence may last before it counts as a departure",
    },
    "roster-table": {"required": True, "help": "Parquet table of monthly rosters"},
    "departures": {"required": True, "help": "departures reports"},
    "pay-rates": {"required": True, "help": "the role pay table"},
    "sites": {"required": True, "help": "dashboards' data files"},
    "selections": {
        "help": "Parquet table of saved selections (default: one without filters)"
    },
    "data-dir": {"required": True, "help": "folder of Parquet input tables"},
    "output": {"required": True, "help": "where the results go"},
    "plain-files": {
        "action": "store_true",
        "help": "read ZIP and text files, not Parquet tables",
    },
    "title": {"default": IT_ANALYSTS.title, "help": "text in the career's job title"},
    "since": {"type": int, "default": FIRST_YEAR, "help": "first year of the balance"},
    "as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day to count service up to",
    },
    "label": {"help": "the month's label (default: that of the roster's snapshot)"},
    "metadata": {"help": "a metadata file to take the label from instead"},
    "pattern": {"default": "", "help": "a regular expression, matched in any case"},
    "keep": {
        "choices": _REGISTRY_STREAMING_JOBS,
        "required": True,
        "help": "the result to keep current",
    },
    "every": {
        "help": 'keep running at this interval, such as "5 minutes", instead of catching up'
    },
    "source-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "an option of Spark's file source, such as maxFilesPerTrigger",
    },
    "name": {
        "choices": all_queries(),
        "required": True,
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
    "agency": {"default": labels.ALL, "help": "keep this agency only"},
    "has-role": {
        "default": labels.ALL,
        "help": f"keep {labels.YES} or {labels.NO} only",
    },
    "grade-class": {"default": labels.ALL_CLASSES, "help": "keep this class only"},
    "entry-year": {"default": labels.ALL, "help": "keep this entry year only"},
}
_FILTER_OPTIONS = ("agency", "has-role", "grade-class", "entry-year")
_LABEL_OPTIONS = ("label", "metadata")
_COMMANDS: dict[str, tuple[_Job, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Job], _Job]:
    def register(job: _Job) -> _Job:
        snapshot_options = ["snapshot"] if "roster" in options else []
        _COMMANDS[name] = job, (*options, *snapshot_options, "output")
        return job

    return register


@_register_command("etl", "uploads", "plain-files", "title")
def _run_etl(spark: SparkSession, args: Namespace) -> None:
    """Publish a roster file and a month label for every inbox's monthly upload."""
    intake.run_monthly_etl(_read_uploads(spark, args), args.output, Career(args.title))


@_register_command("land-uploads", "uploads", "plain-files", "title")
def _land_uploads(spark: SparkSession, args: Namespace) -> None:
    """Copy new uploads to a landing folder, publish the archives and clean up processed copies."""
    LandingRun(spark, args.output, Career(args.title)).process(
        _read_uploads(spark, args)
    )


@_register_command("validate", "uploads", "plain-files", "title")
def _validate_uploads(spark: SparkSession, args: Namespace) -> None:
    """List the uploads that fail validation, with the failure reason."""
    intake.validate_uploads(_read_uploads(spark, args), args.output, Career(args.title))


@_register_command("corrections", "uploads", "plain-files", "title")
def _report_corrections(spark: SparkSession, args: Namespace) -> None:
    """Report the roster records added, removed or changed by each re-upload of a month."""
    intake.audit_corrections(
        _read_uploads(spark, args), args.output, Career(args.title)
    )


@_register_command("stage", "uploads", "plain-files")
def _stage_uploads(spark: SparkSession, args: Namespace) -> None:
    """Parse all uploaded dumps into a single staging table."""
    intake.stage_dump_records(_read_uploads(spark, args), args.output)


@_register_command("roster", "registry", "title")
def _publish_roster(spark: SparkSession, args: Namespace) -> None:
    """Publish a career's monthly rosters from the registry table."""
    rosters.publish_roster(_read_registry(spark, args), args.output, Career(args.title))


@_register_command("roster-from-dumps", "dumps", "title")
def _publish_roster_from_dumps(spark: SparkSession, args: Namespace) -> None:
    """Publish a career's monthly rosters from unarchived CSV dumps of any size."""
    rosters.publish_roster_from_dumps(
        spark, args.dumps, args.output, Career(args.title)
    )


@_register_command("ingest-dumps", "dumps")
def _ingest_dumps(spark: SparkSession, args: Namespace) -> None:
    """Ingest unarchived CSV dumps of any size into a single table covering all careers."""
    ingest.ingest_dumps(spark, args.dumps, args.output)


@_register_command("roster-from-ingested", "ingested", "title")
def _publish_roster_from_ingested(spark: SparkSession, args: Namespace) -> None:
    """Publish a career's monthly rosters from the output of ingest-dumps."""
    registry = ingest.read_ingested_registry(spark, args.ingested)
    rosters.publish_roster(registry, args.output, Career(args.title), "person_key")


@_register_command("roster-csv", "roster-table")
def _write_roster_csv(spark: SparkSession, args: Namespace) -> None:
    """Write a published roster table as CSV files with month labels."""
    roster = tables.read_output(spark, args.roster_table, MONTHLY_ROSTER_SCHEMA)
    rosters.publish_roster_csv(roster, args.output)


@_register_command("all-careers", "registry")
def _publish_all_careers(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly rosters of all careers as one table."""
    rosters.publish_all_careers(_read_registry(spark, args), args.output)


@_register_command("early-roster", "registry", "title")
def _publish_early_roster(spark: SparkSession, args: Namespace) -> None:
    """Publish preliminary rosters from on-time rows, to be updated by late-rows."""
    rosters.publish_early_roster(
        _read_registry(spark, args), args.output, Career(args.title)
    )


@_register_command("late-rows", "registry", "title")
def _apply_late_rows(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving rows into the rosters published by early-roster."""
    rosters.merge_late_rows(
        _read_registry(spark, args), args.output, Career(args.title)
    )


@_register_command("current-roster", "registry", "title")
def _upsert_current_roster(spark: SparkSession, args: Namespace) -> None:
    """Upsert new monthly snapshots into the table of each person's latest record."""
    cumulative.upsert_current_roster(
        _read_registry(spark, args), args.output, Career(args.title)
    )


@_register_command("history", "registry", "title")
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new monthly snapshots into the versioned history of agency, grade and role."""
    cumulative.update_roster_history(
        _read_registry(spark, args), args.output, Career(args.title)
    )


@_register_command(
    "dashboard",
    "roster",
    "departures",
    "selections",
    "plain-files",
    "since",
    *_LABEL_OPTIONS,
)
def _publish_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish one month's dashboard panels, filter options and flow balance with its label."""
    if args.plain_files:
        departures = published.read_departures_csv(spark, args.departures)
    else:
        departures = tables.read_input(spark, args.departures, "departures")
    month = _read_roster_month(spark, args)
    selections = _load_selections(spark, args)
    options = {"since": args.since, "label": _resolve_label(month, args)}
    dashboards.publish_dashboard(
        month.people, departures, selections, args.output, **options
    )


@_register_command("legacy-dashboard", "roster", "selections", "plain-files", "as-of")
def _publish_legacy_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the panels specific to the legacy dashboard."""
    roster = _read_roster_month(spark, args).people
    selections = _load_selections(spark, args)
    dashboards.publish_legacy_dashboard(roster, selections, args.output, args.as_of)


@_register_command("monthly-dashboards", "registry", "title")
def _publish_monthly_dashboards(spark: SparkSession, args: Namespace) -> None:
    """Publish each month's roster and its unfiltered dashboard from the registry table."""
    dashboards.publish_monthly_dashboards(
        _read_registry(spark, args), args.output, Career(args.title)
    )


@_register_command("export", "roster", "plain-files", *_LABEL_OPTIONS, *_FILTER_OPTIONS)
def _export_roster(spark: SparkSession, args: Namespace) -> None:
    """Export the filtered roster as CSV, with its derived columns."""
    month = _read_roster_month(spark, args)
    dashboards.export_roster(
        month.people, args.output, _resolve_label(month, args), _build_selection(args)
    )


@_register_command("search", "roster", "plain-files", "pattern", *_FILTER_OPTIONS)
def _search_roster(spark: SparkSession, args: Namespace) -> None:
    """Search the filtered roster for rows where any column matches a pattern."""
    roster = enrich_roster(_read_roster_month(spark, args).people)
    tables.write_table(
        search_roster(roster, args.pattern, _build_selection(args)),
        args.output,
        "found",
    )


@_register_command("role-costs", "roster", "pay-rates", "plain-files")
def _report_role_costs(spark: SparkSession, args: Namespace) -> None:
    """Compute the total monthly role cost per agency."""
    if args.plain_files:
        rates = published.read_pay_rates_tsv(spark, args.pay_rates)
    else:
        rates = tables.read_input(spark, args.pay_rates, "pay_rates")
    costs = role_cost_by_agency(
        _read_roster_month(spark, args).people, parse_pay_table(rates)
    )
    tables.write_table(costs, args.output, "role_costs")


@_register_command("check-sites", "sites", "plain-files")
def _check_sites(spark: SparkSession, args: Namespace) -> None:
    """Check which reports can be rendered from each dashboard's data folder."""
    if args.plain_files:
        files = folders.read_site_folders(spark, args.sites)
    else:
        files = tables.read_input(spark, args.sites, "dashboard_files")
    readiness = check_site_readiness(files)
    if args.plain_files:
        readiness = readiness.join(
            files.select("site_id", "folder").distinct(), "site_id"
        )
    tables.write_table(readiness, args.output, "readiness")


@_register_command("attrition", "registry", "notices", "title", "window-months")
def _report_attrition(spark: SparkSession, args: Namespace) -> None:
    """Classify roster exits, reconcile them with departure notices and build a life table."""
    registry = _read_registry(spark, args)
    career = Career(args.title)
    raw_notices = tables.read_input(spark, args.notices, "departure_notices")
    valid_notices = exits.filter_valid_notices(raw_notices, career)
    identities = resolve_person_identities(registry)
    roster, timeline = build_roster_with_timeline(registry, career)
    roster_with_exits = exits.with_exits(
        roster, timeline, identities, args.window_months
    )
    results = {
        "exits": exits.count_exits_by_kind(roster_with_exits, timeline),
        "reconciliation": exits.reconcile_departures(
            roster_with_exits, timeline, valid_notices
        ),
        "life_table": exits.build_survival_table(roster_with_exits, timeline),
    }
    for name, df in results.items():
        tables.write_table(df, args.output, name)


@_register_command("departure-reports", "notices")
def _build_departure_reports(spark: SparkSession, args: Namespace) -> None:
    """Compile every career's yearly departures report from individual notices."""
    notices = tables.read_input(spark, args.notices, "departure_notices")
    compile_departure_reports(notices, args.output)


@_register_command("link-conflicts", "registry", "title")
def _report_link_conflicts(spark: SparkSession, args: Namespace) -> None:
    """List the roster values determined solely by row order within a dump."""
    conflicts = find_order_dependent_values(
        _read_registry(spark, args), Career(args.title)
    )
    tables.write_table(conflicts, args.output, "conflicts")


@_register_command("role-model", "registry", "title")
def _train_role_model(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the model that predicts role holders."""
    staff.train_role_holder_model(
        _read_registry(spark, args), args.output, Career(args.title)
    )


@_register_command("leaver-model", "registry", "title")
def _train_leaver_model(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the attrition risk model."""
    roster, timeline = build_roster_with_timeline(
        _read_registry(spark, args), Career(args.title)
    )
    staff.train_leaver_risk_model(roster, timeline, args.output)


@_register_command(
    "follow-uploads", "uploads", "plain-files", "title", "every", "source-option"
)
def _stream_uploads(spark: SparkSession, args: Namespace) -> None:
    """Republish a month's roster whenever a new archive arrives."""
    options = dict(args.source_option)
    if args.plain_files:
        uploads = folders.stream_upload_folders(spark, args.uploads, **options)
    else:
        uploads = tables.stream_input(spark, args.uploads, "inbox_files", **options)
    _run_streaming_job(
        RosterRefresh(spark, args.output, Career(args.title)), uploads, args
    )


@_register_command(
    "follow-registry", "registry", "keep", "title", "every", "source-option"
)
def _stream_registry(spark: SparkSession, args: Namespace) -> None:
    """Update rosters, headcounts, role events or load counts as registry rows arrive."""
    stream = tables.stream_input(
        spark, args.registry, "registry", **dict(args.source_option)
    )
    _run_streaming_job(
        _REGISTRY_STREAMING_JOBS[args.keep](spark, args.output, Career(args.title)),
        stream,
        args,
    )


@_register_command(
    "follow-departures", "roster", "departures", "since", "every", "source-option"
)
def _stream_departures(spark: SparkSession, args: Namespace) -> None:
    """Update the yearly flow balance as departures are reported."""
    roster = enrich_roster(_read_roster_month(spark, args).people)
    stream = tables.stream_input(
        spark, args.departures, "departures", **dict(args.source_option)
    )
    _run_streaming_job(LiveFlowBalance(roster, args.output, args.since), stream, args)


@_register_command("query", "name", "data-dir")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query with its default parameters and write the result to a table of the same name."""
    tables.write_table(
        all_queries()[args.name](spark, args.data_dir), args.output, args.name
    )


def _read_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return tables.read_input(spark, args.registry, "registry")


def _read_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.plain_files:
        return folders.read_upload_folders(spark, args.uploads)
    return tables.read_input(spark, args.uploads, "inbox_files")


def _read_roster_month(spark: SparkSession, args: Namespace) -> dashboards.RosterMonth:
    if getattr(args, "plain_files", False):
        path_snapshot = regexp_substr(
            input_file_name(), lit("(?<=/snapshot=)[0-9]{6}(?=/)")
        )
        roster = published.read_roster_csv(spark, args.roster).withColumn(
            "snapshot", path_snapshot
        )
    else:
        roster = tables.read_input(
            spark, args.roster, "published_roster", "snapshot string"
        )
    return dashboards.select_month(roster, args.snapshot)


def _resolve_label(month: dashboards.RosterMonth, args: Namespace) -> str:
    if args.metadata:
        return published.read_metadata(
            month.people.sparkSession, args.metadata
        ).first()[0]
    return args.label or month.label


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.agency, args.has_role, args.grade_class, args.entry_year)


def _load_selections(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.selections:
        return tables.read_input(spark, args.selections, "selections")
    default_filters = {
        facet: lit(default) for facet, default in FILTER_DEFAULTS.items()
    }
    return spark.range(1).toDF("selection_id").withColumns(default_filters)


def _run_streaming_job(job: StreamingJob, stream: DataFrame, args: Namespace) -> None:
    job.start(stream, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cadre", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _COMMANDS.items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 if it raises ``CadreError``."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(create_session(), args)
    except CadreError as error:
        print(f"cadre: {error}", file=sys.stderr)
        return 1
    return 0
