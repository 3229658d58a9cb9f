"""Tests for persisted roster tables under reruns, late-arriving rows and months, and failures."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cadre import Career
from cadre.errors import EmptyCohortError, NoInputError
from cadre.operators import merges
from cadre.operators.roster import build_roster
from cadre.operators.timeline import Timeline
from cadre.plans import cumulative, rosters
from cadre.schemas import MONTHLY_ROSTER_SCHEMA
from cadre.sources.tables import read_output, write_snapshots
from cadre.sources.versioned import VersionedTable
from tests.support import (
    START_TIME,
    TITLE,
    assert_same_rows,
    make_df,
    make_monthly_roster,
    post,
    registry,
    role,
    values,
)

MONTHS = ["202501", "202502", "202504", "202505", "202506"]


def test_rerun_overwrites_only_input_months(spark, folder):
    rosters.publish_roster(
        registry(spark, post("1"), post("2", snapshot="202502")), folder
    )
    roster_df = rosters.publish_roster(
        registry(spark, post("3", snapshot="202502")), folder
    )
    assert values(roster_df, "snapshot", "person_key") == [
        ("202501", "1"),
        ("202502", "3"),
    ]


def test_empty_cohort_raises_and_preserves_published_roster(spark, folder):
    roster_df = rosters.publish_roster(registry(spark, post("1")), folder)
    with pytest.raises(EmptyCohortError):
        rosters.publish_roster(registry(spark, post("2")), folder, Career("ASTRONAUTA"))
    assert values(roster_df, "person_key") == ["1"]


def test_late_row_merge_corrects_roster_idempotently(spark, folder):
    cutoff = START_TIME + timedelta(hours=168)
    after_cutoff = cutoff + timedelta(microseconds=1)
    registry_df = registry(
        spark,
        post("displaced", cls="B", loaded_at=after_cutoff),
        post("displaced"),
        post("kept"),
        post("kept", cls="B", loaded_at=after_cutoff),
        post("punctual", loaded_at=cutoff),
        role("new"),
        post("new", loaded_at=after_cutoff),
        post("next month", snapshot="202502", loaded_at=after_cutoff),
    )
    early_roster_df = rosters.publish_early_roster(registry_df, folder)
    assert values(early_roster_df, "person_key") == [
        "displaced",
        "kept",
        "next month",
        "punctual",
    ]

    changes = values(
        rosters.merge_late_rows(registry_df, folder),
        "person_key",
        "change_type",
        "has_role",
    )

    assert changes == [("displaced", "update", "Não"), ("new", "insert", "Sim")]
    assert rosters.merge_late_rows(registry_df, folder).isEmpty()
    assert spark.read.parquet(f"{folder}/corrections").count() == 2
    corrected_df = read_output(spark, f"{folder}/roster", MONTHLY_ROSTER_SCHEMA)
    assert_same_rows(corrected_df, build_roster(registry_df).collect())


@pytest.mark.parametrize("roster_is_written", [False, True])
def test_retry_after_crash_records_corrections_exactly_once(
    spark, folder, monkeypatch, roster_is_written
):
    registry_df = registry(
        spark, post("1"), post("2", loaded_at=START_TIME + timedelta(days=30))
    )
    rosters.publish_early_roster(registry_df, folder)

    def simulate_crash(*args):
        if roster_is_written:
            write_snapshots(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(rosters, "write_snapshots", simulate_crash)
        rosters.merge_late_rows(registry_df, folder)
    rosters.merge_late_rows(registry_df, folder)

    assert values(spark.read.parquet(f"{folder}/corrections"), "person_key") == ["2"]
    assert values(spark.read.parquet(f"{folder}/roster"), "person_key") == ["1", "2"]


def test_late_row_merge_requires_early_roster(spark, folder):
    with pytest.raises(NoInputError):
        rosters.merge_late_rows(registry(spark, post("1")), folder)


def test_upsert_does_not_overwrite_newer_snapshot_with_older(spark, folder):
    late_load_time = START_TIME + timedelta(days=40)
    registry_df = registry(
        spark,
        post("stays", snapshot="202502", person_name=None),
        post("stays", loaded_at=late_load_time),
        post("left", loaded_at=late_load_time),
        role("outsider", snapshot="202503"),
    )
    current_df = cumulative.upsert_current_roster(
        registry_df, folder, months_per_merge=1
    )
    columns = ("person_key", "person_name", "first_snapshot", "last_snapshot", "active")
    assert values(current_df, *columns) == [
        ("left", "PESSOA left", "202501", "202501", False),
        ("stays", None, "202501", "202502", True),
    ]


def test_restart_processes_only_months_with_new_rows(spark, folder):
    table = VersionedTable(spark, folder, merges.CURRENT_ROSTER_SCHEMA)
    cumulative.upsert_current_roster(registry(spark, post("1")), folder)
    folders_before = table.folders
    cumulative.upsert_current_roster(registry(spark, post("1")), folder)
    assert table.folders == folders_before

    updated_registry_df = registry(
        spark, post("1"), role("1"), post("2", snapshot="202502")
    )
    current_df = cumulative.upsert_current_roster(updated_registry_df, folder)
    expected = [("1", "Sim", False), ("2", "Não", True)]
    assert values(current_df, "person_key", "has_role", "active") == expected


@pytest.mark.parametrize(
    "job", [cumulative.upsert_current_roster, cumulative.update_roster_history]
)
def test_reprocessing_corrected_month_matches_full_rebuild(spark, tmp_path, job):
    def make_registry(**overrides):
        keys_by_month = {
            "202501": "1 2",
            "202502": "1 2 3 4",
            "202503": "1 3",
            **overrides,
        }
        links = [
            (month, key)
            for month, keys in keys_by_month.items()
            for key in keys.split()
        ]
        return registry(
            spark, *(post(key[0], snapshot=month, agency=key) for month, key in links)
        )

    job(make_registry(), f"{tmp_path}/kept")
    corrections = [
        {"202503": "1-moved 3"},
        {"202502": "1", "202503": "1-moved 3"},
        {"202503": "1"},
    ]
    for i, overrides in enumerate(corrections):
        rebuilt_df = job(make_registry(**overrides), f"{tmp_path}/fresh-{i}")
        assert_same_rows(
            job(make_registry(**overrides), f"{tmp_path}/kept"), rebuilt_df.collect()
        )


def expected_history(agencies, months):
    versions = []
    for key in {key for _, key in agencies}:
        agency_by_month = {
            month: agencies.get((month, key), "absent") for month in months
        }
        for agency, month_group in itertools.groupby(months, agency_by_month.get):
            version_months = list(month_group)
            if agency != "absent":
                fields = (agency, "A-I", "Sem Função")
                is_current = version_months[-1] == months[-1]
                versions.append(
                    (
                        key,
                        version_months[0],
                        version_months[-1],
                        *fields,
                        len(version_months),
                        is_current,
                    )
                )
    return versions


@pytest.mark.parametrize(
    "deliveries",
    [[[0, 1, 2], [3], [4], [4]], [[1, 4], [0, 3], [2], [1, 3]]],
    ids=["in order", "out of order"],
)
def test_history_is_correct_after_each_batch_of_new_or_replaced_months(
    spark, deliveries
):
    rng, agencies, loaded_timeline, history = random.Random(5), {}, Timeline([]), []
    for batch in deliveries:
        batch_timeline = Timeline(MONTHS[index] for index in batch)
        batch_agencies = {
            (month, str(key)): rng.choice(["A", "A", None])
            for month in batch_timeline.snapshots
            for key in rng.sample(range(200), 160)
        }
        agencies = {
            key: agency
            for key, agency in agencies.items()
            if key[0] not in batch_timeline.snapshots
        }
        agencies |= batch_agencies
        roster_df = make_monthly_roster(
            spark,
            *[(*key, {"agency": agency}) for key, agency in batch_agencies.items()],
        )

        history_df = make_df(spark, history, merges.HISTORY_SCHEMA)
        result_df = merges.extend_history(
            history_df, loaded_timeline, roster_df, batch_timeline
        )

        loaded_timeline |= batch_timeline
        history = expected_history(agencies, loaded_timeline.snapshots)
        assert_same_rows(result_df, history)


def test_failed_replace_preserves_previous_version(spark, folder):
    table = VersionedTable(spark, folder, "id bigint")
    table.replace(spark.range(3), notes={"step": 1})
    failing_col = when(col("id") < 99, col("id")).otherwise(raise_error(lit("lost")))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100).select(failing_col.alias("id")), notes={"step": 2}
        )

    reopened_table = VersionedTable(spark, folder, "id bigint")
    assert (values(reopened_table.read(), "id"), reopened_table.notes) == (
        [0, 1, 2],
        {"step": 1},
    )


def test_replace_snapshots_can_clear_a_month_without_rewriting_others(spark, folder):
    schema = "snapshot string, n int"
    table = VersionedTable(spark, folder, schema)
    table.replace_snapshots(
        make_df(spark, [(month, 1) for month in MONTHS[:3]], schema), MONTHS[:3]
    )
    folders_before = table.folders

    table.replace_snapshots(make_df(spark, [(MONTHS[1], 2)], schema), MONTHS[1:3])

    assert values(table.read()) == [(MONTHS[0], 1), (MONTHS[1], 2)]
    assert values(table.read([MONTHS[1]])) == [(MONTHS[1], 2)]
    assert folders_before[0] in table.folders


def test_all_careers_keeps_edge_case_rows_and_rerun_overwrites_only_input_months(
    spark, folder
):
    links = [
        *[
            post("1"),
            post("1", cls="B"),
            post("1", title=" auditor", row_ord=90),
            role("1"),
        ],
        *[post("1", title="Auditor", row_ord=90), post("2", snapshot="202502")],
        *[
            post("3", snapshot=None),
            role("3", snapshot=None),
            post(None),
            post("4", title=None),
        ],
    ]
    rosters.publish_all_careers(registry(spark, *links), folder)
    stored_df = rosters.publish_all_careers(
        registry(spark, post("5", snapshot="202502")), folder
    )
    assert values(
        stored_df, "snapshot", "career", "person_key", "grade", "has_role"
    ) == [
        (None, TITLE, "3", "A-I", "Não"),
        ("202501", TITLE, "1", "A-I", "Sim"),
        ("202501", "AUDITOR", "1", "A-I", "Sim"),
        ("202502", TITLE, "5", "A-I", "Não"),
    ]
