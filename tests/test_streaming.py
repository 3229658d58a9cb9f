"""Streaming results match batch results regardless of order, batch size, failures and restarts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cadre.queries import sql
from cadre.schemas import TABLE_SCHEMAS
from cadre.sources import upserts
from cadre.sources.tables import stream_input
from cadre.streaming import refresh
from cadre.streaming.counters import LoadMonitor
from cadre.streaming.rosters import LiveHeadcounts, LiveRoleFeed, LiveRoster
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dump_bytes,
    post,
    registry,
    role,
    read_text_files,
    make_upload,
    values,
    make_zipped_upload,
)


class MicroBatchFeed:
    """A file-based streaming source where each delivered Parquet file is one micro-batch."""

    def __init__(self, spark, folder, table_name):
        self._spark = spark
        self._folder = folder / "feed"
        self._table = table_name
        self._folder.mkdir()

    @property
    def files(self):
        return sorted(self._folder.iterdir())

    def deliver(self, rows):
        path = self._folder / f"{len(self.files)}.parquet"
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[self._table]), path)

    def stream(self):
        return stream_input(
            self._spark, str(self._folder), self._table, maxFilesPerTrigger="1"
        )


def inject_failure_after(func):
    """Wrap a function so that it runs to completion and then raises a RuntimeError."""

    def wrapper(*args):
        func(*args)
        raise RuntimeError("power cut")

    return wrapper


def run_with_batch_replay(spark, data_dir, tmp_path, table_name, job_factory):
    """Stream a table in random order and uneven batches, failing one post-write to force a replay."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(11).shuffle(rows)
    feed = MicroBatchFeed(spark, tmp_path, table_name)
    midpoint = len(rows) // 2
    feed.deliver(rows[:midpoint])
    job_factory().catch_up(feed.stream())

    feed.deliver(rows[midpoint:-10])
    feed.deliver(rows[-10:])
    failing_job = job_factory()
    failing_job.apply = inject_failure_after(failing_job.apply)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(feed.stream())
    return job_factory().catch_up(feed.stream())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (LiveRoster, "stream_roster_upsert"),
        (LiveHeadcounts, "stream_agency_headcount"),
        (LiveRoleFeed, "stream_role_changes"),
        (LoadMonitor, "stream_load_monitor"),
    ],
)
def test_registry_streams_match_batch_sql(
    spark, data_dir, database, tmp_path, folder, job, statement
):
    result_df = run_with_batch_replay(
        spark, data_dir, tmp_path, "registry", lambda: job(spark, folder)
    )
    assert_same_rows(
        result_df, database.execute(sql.build_statement(statement)).fetchall()
    )


def test_agency_is_removed_when_headcount_drops_to_zero(spark, folder):
    job = LiveHeadcounts(spark, folder)
    job.apply(registry(spark, post("1")))
    assert values(job.result()) == [("202501", "ORGAO A", 1, 0)]
    job.apply(registry(spark, role("1", row_ord=2)))
    assert values(job.result()) == [("202501", "ORGAO B", 1, 1)]


@pytest.mark.parametrize(
    ("kind", "derived"),
    [(LiveHeadcounts, {"headcounts": 2}), (LiveRoleFeed, {"events": 1})],
)
def test_single_row_batch_writes_only_changed_rows(spark, folder, kind, derived):
    job = kind(spark, folder)
    months = ("202501", "202502")
    posts = (
        post(f"{n}", snapshot=month, agency=f"{n}")
        for n in range(50)
        for month in months
    )
    job.apply(registry(spark, *posts))
    existing_files = set(Path(folder).rglob("*.parquet"))
    rows_written = Counter()

    job.apply(registry(spark, role("7", row_ord=999)))

    for path in set(Path(folder).rglob("*.parquet")) - existing_files:
        rows_written[path.relative_to(folder).parts[0]] += pq.read_metadata(
            path
        ).num_rows
    assert rows_written == {"links": 1, "roster": 1, **derived}
    assert values(job.roster.read().filter("has_role = 'Sim'"), "agency") == ["ORGAO B"]


def test_failure_between_headcount_and_roster_writes_does_not_double_count(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 2)
    job = LiveHeadcounts(spark, folder)
    job.apply(registry(spark, post("1")))
    batch_df = registry(
        spark, role("1", row_ord=2), post("2", row_ord=3, agency="ORGAO B")
    )
    job._derive = inject_failure_after(job._derive)
    with pytest.raises(RuntimeError, match="power cut"):
        job.apply(batch_df)

    restarted_job = LiveHeadcounts(spark, folder)
    restarted_job.apply(batch_df)

    assert values(restarted_job.result()) == [("202501", "ORGAO B", 2, 1)]
    assert len({Path(path).parent for path in restarted_job.result().inputFiles()}) == 1


def test_late_arriving_row_retracts_invalidated_event(spark, folder):
    job = LiveRoleFeed(spark, folder)
    march_rows = [post("1", snapshot="202503"), role("1", snapshot="202503")]
    job.apply(registry(spark, post("1"), *march_rows))
    assert values(job.result(), "snapshot", "event_type") == [("202503", "appointed")]
    job.apply(registry(spark, role("1", row_ord=9)))
    assert job.result().isEmpty()


def test_refresh_applies_corrections_and_ignores_stale_or_invalid_archives(
    spark, tmp_path, folder, monkeypatch
):
    feed = MicroBatchFeed(spark, tmp_path, "inbox_files")
    job = refresh.RosterRefresh(spark, folder)
    original_upload = make_zipped_upload(
        1, "202502", [post("stays"), post("removed")], hour=1
    )
    feed.deliver(
        [
            original_upload,
            make_zipped_upload(2, "202502", [post("elsewhere")], inbox_id=2),
        ]
    )
    assert values(job.catch_up(feed.stream()), "person_key") == [
        "elsewhere",
        "removed",
        "stays",
    ]

    feed.deliver([make_zipped_upload(3, "202502", [post("stays")], hour=3)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            refresh,
            "publish_roster_files",
            inject_failure_after(refresh.publish_roster_files),
        )
        job.catch_up(feed.stream())
    feed.deliver(
        [
            original_upload,
            make_zipped_upload(4, "202502", [post("stale")], hour=2),
            make_zipped_upload(5, "202502", [role("unfit")], hour=9),
            make_upload(
                6, "202502_Cadastro.csv", make_dump_bytes([post("loose")]), hour=9
            ),
            make_zipped_upload(7, "202501", [post("late month")], hour=9),
        ]
    )
    result = values(job.catch_up(feed.stream()), "file_id", "person_key")

    assert result == [(2, "elsewhere"), (3, "stays"), (7, "late month")]
    assert values(job.rejected(), "file_id", "status") == [(5, "empty_cohort")]
    february_csv = read_text_files(f"{folder}/rosters", "roster.csv")[
        "inbox_id=1/snapshot=202502"
    ]
    assert [line.split(",")[0] for line in february_csv.splitlines()] == [
        "Nome",
        "PESSOA stays",
    ]
    assert len(read_text_files(f"{folder}/rosters", "metadata.json")) == 3
    assert len(feed.files) == 3


def test_refresh_leaves_no_orphaned_files_after_ten_batches_and_a_failure(
    spark, tmp_path, folder, scratch, monkeypatch
):
    feed = MicroBatchFeed(spark, tmp_path, "inbox_files")
    job = refresh.RosterRefresh(spark, folder)
    for file_id in range(10):
        links = [post(f"version {file_id}"), post("other career", title="Auditor")]
        feed.deliver(
            [
                make_zipped_upload(
                    file_id, f"20250{1 + file_id % 2}", links, hour=file_id
                )
            ]
        )
        if file_id == 3:
            job.catch_up(feed.stream())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            refresh,
            "replace_table_parts",
            inject_failure_after(refresh.replace_table_parts),
        )
        job.catch_up(feed.stream())
    assert not list(scratch.iterdir())

    job.catch_up(feed.stream())

    assert not list(scratch.iterdir())
    assert values(job.ledger(), "file_id") == list(range(10))
    assert values(job.winners(), "file_id") == [8, 9]
    files = [
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    ]
    assert sorted(
        str(path) for path in files if path.parts[0] not in ("checkpoint", "ledger")
    ) == [
        "published/1_202501.parquet",
        "published/1_202502.parquet",
        "rosters/inbox_id=1/snapshot=202501/metadata.json",
        "rosters/inbox_id=1/snapshot=202501/roster.csv",
        "rosters/inbox_id=1/snapshot=202502/metadata.json",
        "rosters/inbox_id=1/snapshot=202502/roster.csv",
    ]
    published_df = spark.read.parquet(f"{folder}/published")
    assert values(published_df, "file_id", "person_key") == [
        (8, "version 8"),
        (9, "version 9"),
    ]
