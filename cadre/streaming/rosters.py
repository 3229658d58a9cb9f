"""Monthly rosters, headcounts and role events from a stream of registry rows.

A row may correct any month at any time, so state store entries could never be evicted. State is
instead kept in a ``links`` table covering all people, stored alongside the ``roster`` table. Each
batch reads only the hash buckets of its person keys and writes only the affected rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, struct, when

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.operators.links import (
    LINKS_SCHEMA,
    PERSON_MONTH_KEYS,
    get_first_links,
    merge_links,
)
from cadre.operators.movement import detect_role_events
from cadre.operators.roster import build_roster_from_links
from cadre.schemas import MONTHLY_ROSTER_SCHEMA
from cadre.sources.scratch import stage, work_folder
from cadre.sources.upserts import UpsertTable, hash_bucket
from cadre.streaming.job import StreamingJob

_KEY_COLUMNS = ["person_key", "snapshot"]
_SOURCE_ROW_COLUMNS = ("base_row_ord", "role_row_ord")
_ROSTER_SCHEMA = f"{MONTHLY_ROSTER_SCHEMA}, base_row_ord bigint, role_row_ord bigint"
_HEADCOUNTS_SCHEMA = "snapshot string, agency string, total bigint, with_role bigint"
_EVENTS_SCHEMA = (
    "snapshot string, person_key string, event_type string, previous_snapshot string, "
    "old_role string, new_role string"
)


class LiveRoster(StreamingJob):
    """Maintains the monthly rosters, with the ``row_ord`` of each person's base and role rows."""

    def __init__(
        self, spark: SparkSession, folder: str, career: Career = IT_ANALYSTS
    ) -> None:
        super().__init__(folder)
        self._career = career
        self._links = UpsertTable(
            spark, f"{self.folder}/links", LINKS_SCHEMA, "person_key"
        )
        self.roster = UpsertTable(
            spark, f"{self.folder}/roster", _ROSTER_SCHEMA, "person_key"
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert the people in the batch. A role row is buffered until its base row arrives.

        The roster is written last, so a retried batch detects either the same changes or none.
        """
        with work_folder(batch.sparkSession) as work_dir:
            valid_links = get_first_links(batch, self._career).dropna(
                "all", subset=_SOURCE_ROW_COLUMNS
            )
            new_links = stage(valid_links, work_dir)
            partition_aggs = collect_set("snapshot"), collect_set(
                hash_bucket("person_key")
            )
            months, buckets = new_links.agg(*partition_aggs).first()
            if not months:
                return
            links = stage(
                merge_links(self._links.read(months, buckets), new_links), work_dir
            )
            old_roster = self.roster.read(months, buckets).join(
                new_links, _KEY_COLUMNS, "left_semi"
            )
            new_roster = build_roster_from_links(
                links, [*PERSON_MONTH_KEYS, *_SOURCE_ROW_COLUMNS]
            )
            changes = stage(_find_changed_rows(old_roster, new_roster), work_dir)
            self._links.upsert(links)
            if not changes.isEmpty():
                self._derive(changes, months, buckets)
                self.roster.upsert(changes.select(*_KEY_COLUMNS, "new.*"))

    def result(self) -> DataFrame:
        return self.roster.read()

    def _derive(
        self, changes: DataFrame, months: list[str], buckets: list[int]
    ) -> None:
        """Update derived tables from the pending roster changes (``old`` and ``new`` structs)."""


class LiveHeadcounts(LiveRoster):
    """Maintains counts of people and role holders per month and agency."""

    def __init__(
        self, spark: SparkSession, folder: str, career: Career = IT_ANALYSTS
    ) -> None:
        super().__init__(spark, folder, career)
        self._counts = UpsertTable(
            spark, f"{self.folder}/headcounts", _HEADCOUNTS_SCHEMA, "agency"
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _derive(
        self, changes: DataFrame, months: list[str], buckets: list[int]
    ) -> None:
        # Deltas must be applied exactly once, so record the roster version in the commit metadata.
        commit_metadata = {"changes_to_version": self.roster.version}
        if self._counts.notes == commit_metadata:
            return
        signed_rows = changes.selectExpr(
            "snapshot", "stack(2, old, -1L, new, 1L) as (person, total)"
        )
        role_delta = when(col("person.has_role") == labels.YES, col("total")).otherwise(
            0
        )
        deltas = signed_rows.select(
            "snapshot", "person.agency", "total", role_delta.alias("role")
        ).dropna()
        existing_counts = self._counts.read(months).join(
            deltas, ["snapshot", "agency"], "left_semi"
        )
        counts = (
            existing_counts.union(deltas)
            .groupBy("snapshot", "agency")
            .agg(F.sum("total").alias("total"), F.sum("with_role").alias("with_role"))
        )
        self._counts.upsert(
            counts.withColumn("gone", col("total") == 0), commit_metadata
        )


class LiveRoleFeed(LiveRoster):
    """Tracks appointments, role changes and dismissals, retracting any invalidated by late rows."""

    def __init__(
        self, spark: SparkSession, folder: str, career: Career = IT_ANALYSTS
    ) -> None:
        super().__init__(spark, folder, career)
        self._feed = UpsertTable(
            spark, f"{self.folder}/events", _EVENTS_SCHEMA, "person_key"
        )

    def result(self) -> DataFrame:
        return self._feed.read()

    def _derive(
        self, changes: DataFrame, months: list[str], buckets: list[int]
    ) -> None:
        # Read all months: a row can affect its own event and the person's next, in any later month.
        role_changes = changes.filter("not old.role_label <=> new.role_label")
        new_roles = role_changes.select(*_KEY_COLUMNS, "new.role_label")

        def read_affected_people(table: UpsertTable) -> DataFrame:
            return table.read(buckets=buckets).join(
                new_roles, "person_key", "left_semi"
            )

        unchanged = read_affected_people(self.roster).join(
            new_roles, _KEY_COLUMNS, "left_anti"
        )
        events = detect_role_events(
            new_roles.unionByName(unchanged.select(*new_roles.columns))
        )
        corrections = _find_changed_rows(read_affected_people(self._feed), events)
        self._feed.upsert(
            corrections.select(*_KEY_COLUMNS, "new.*", isnull("new").alias("gone"))
        )


def _find_changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the person-months that differ, with non-key columns in ``old`` and ``new`` structs."""
    value_struct = struct(*old_df.drop(*_KEY_COLUMNS).columns)
    joined_df = old_df.select(*_KEY_COLUMNS, value_struct.alias("old")).join(
        new_df.select(*_KEY_COLUMNS, value_struct.alias("new")), _KEY_COLUMNS, "full"
    )
    return joined_df.filter("not old <=> new")
