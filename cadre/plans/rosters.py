"""Publish monthly rosters as a table and merge in late-arriving rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unix_micros

from cadre.career import IT_ANALYSTS, Career
from cadre.errors import EmptyCohortError, EmptyRosterError, NoInputError, require_rows
from cadre.functions.numbers import content_digest
from cadre.operators.links import (
    LINKS_SCHEMA,
    PERSON_MONTH_KEYS,
    filter_base_rows,
    get_first_links,
    may_be_link,
    merge_links,
)
from cadre.operators.merges import find_roster_upserts, upsert
from cadre.operators.roster import (
    build_all_careers_roster,
    build_roster,
    build_roster_from_links,
)
from cadre.operators.timeline import Timeline
from cadre.schemas import MONTHLY_ROSTER_SCHEMA
from cadre.sources import filesystem
from cadre.sources.dumps import find_dumps, read_dumps
from cadre.sources.published import write_metadata, write_roster_csv
from cadre.sources.scratch import leaves_only_result, stage, work_folder
from cadre.sources.tables import read_output, write_snapshots, write_table

GRACE_PERIOD = timedelta(hours=168)


def publish_roster(
    registry: DataFrame, path: str, career: Career = IT_ANALYSTS, key: str = "person_id"
) -> DataFrame:
    """Overwrite the roster partitions at ``path`` for the registry's months; return the full table.

    Raises:
        EmptyCohortError: Nobody holds the career's title. Nothing is written.
    """
    empty_cohort_error = EmptyCohortError(
        f"Nobody in the registry has the title {career.title!r}."
    )
    require_rows(filter_base_rows(registry, career, key), empty_cohort_error)
    return write_snapshots(build_roster(registry, career, key), path)


def publish_roster_from_dumps(
    spark: SparkSession, folder: str, path: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Run :func:`publish_roster` on a folder of unarchived monthly CSV dumps of any size."""
    dumps = find_dumps(spark, folder)
    with work_folder(spark) as work_dir:
        links = read_dumps(spark, dumps, work_dir, may_be_link(career))
        return publish_roster(links, path, career, "person_key")


def publish_roster_csv(roster: DataFrame, output: str) -> None:
    """Write rosters of any size to ``output/rosters`` as CSV part files, partitioned by month.

    Month labels are then written to ``output/metadata``. Other months are left unchanged.

    Raises:
        EmptyRosterError: The roster has no rows. Nothing is written.
    """
    require_rows(roster, EmptyRosterError("The roster is empty: nobody to publish."))
    write_roster_csv(roster, f"{output}/rosters")
    write_metadata(roster, f"{output}/metadata")


def publish_all_careers(
    registry: DataFrame, path: str, rules: Career = IT_ANALYSTS
) -> DataFrame:
    """Overwrite the registry's months in the all-careers roster table and return the table.

    The join output is already evenly partitioned and sorted by month, so it is written without
    another shuffle: each task writes one file per month.
    """
    roster = build_all_careers_roster(registry, rules, month_first=True)
    return write_snapshots(roster, path, rebalance=False)


def publish_early_roster(
    registry: DataFrame,
    output: str,
    career: Career = IT_ANALYSTS,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Publish ``output/roster`` from rows loaded within ``grace`` of their month's earliest load.

    The underlying employment links are saved to ``output/links``, so :func:`merge_late_rows` only
    needs to consolidate the late-arriving rows.
    """
    on_time_rows = _with_late_flag(registry, grace).filter("not is_late")
    links = write_snapshots(get_first_links(on_time_rows, career), f"{output}/links")
    return write_snapshots(build_roster_from_links(links), f"{output}/roster")


@leaves_only_result
def merge_late_rows(
    registry: DataFrame,
    output: str,
    career: Career = IT_ANALYSTS,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Upsert late rows into the :func:`publish_early_roster` output; return the inserts and updates.

    Only people with a late-arriving row are recomputed, and only changed months are rewritten. The
    merge is idempotent. Each run's changes are logged to ``output/corrections``. The log is written
    first, to a ``run`` partition named by its content hash, so an interruption cannot lose or
    duplicate an entry.

    Raises:
        NoInputError: No early roster has been published in ``output``.
    """
    spark = registry.sparkSession
    join_keys = list(PERSON_MONTH_KEYS)
    if not filesystem.exists(spark, f"{output}/links"):
        raise NoInputError(f"There is no early roster to correct in {output}.")
    late_links = stage(
        get_first_links(_with_late_flag(registry, grace).filter("is_late"), career)
    )
    early_links = read_output(spark, f"{output}/links", LINKS_SCHEMA)
    rebuilt = build_roster_from_links(merge_links(early_links, late_links))
    published = read_output(spark, f"{output}/roster", MONTHLY_ROSTER_SCHEMA)
    corrections = stage(
        find_roster_upserts(published.join(late_links, join_keys, "left_semi"), rebuilt)
    )
    affected = published.filter(
        col("snapshot").isin(Timeline.of(corrections).snapshots)
    )
    (run_digest,) = corrections.agg(content_digest(*corrections.columns)).first()
    if run_digest:
        write_table(corrections, output, f"corrections/run=x{run_digest}")
        write_snapshots(upsert(affected, corrections), f"{output}/roster")
    return corrections


def _with_late_flag(registry: DataFrame, grace: timedelta) -> DataFrame:
    loaded_at_micros = unix_micros("loaded_at")
    deadline = F.min(loaded_at_micros) + grace // timedelta(microseconds=1)
    # One row per month, so the broadcast does not grow with the registry.
    deadlines = broadcast(registry.groupBy("snapshot").agg(deadline.alias("deadline")))
    return registry.join(deadlines, "snapshot").withColumn(
        "is_late", loaded_at_micros > col("deadline")
    )
