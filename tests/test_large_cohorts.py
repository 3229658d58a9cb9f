"""Test that cohorts too large to broadcast retain all rows and shuffle only candidate matches.

All person records in these tests are synthetic.
"""

import re

import pytest

from cadre.operators import skew
from cadre.operators.links import cohort_rows
from cadre.queries import rosters, sql
from cadre.session import settings
from tests.support import (
    TITLE,
    assert_no_intermediate_tables,
    assert_same_rows,
    post,
    registry,
    role,
    values,
)


@pytest.fixture(autouse=True)
def nothing_is_few(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_executed_plan(df, capsys):
    """Return the executed plan of an already collected DataFrame, including shuffle statistics."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_base_rows_and_other_careers_are_excluded_from_shuffle(spark, capsys):
    posts = [post(str(person_id)) for person_id in range(300)]
    roles = [role(str(person_id)) for person_id in range(100)]
    non_cohort_posts = [
        post(str(person_id), title="AUDITOR") for person_id in range(300, 2300)
    ]
    cohort_df = cohort_rows(registry(spark, *posts, *roles, *non_cohort_posts))
    assert len(cohort_df.collect()) == len(posts) + len(roles)

    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_executed_plan(cohort_df, capsys)
    )
    link_count, key_count = map(float, shuffle_row_counts)
    assert key_count == len(posts)
    assert len(roles) <= link_count <= len(roles) + 0.03 * len(non_cohort_posts)


def test_role_rows_with_skewed_join_key_are_split_across_tasks(spark, capsys):
    posts = [post(str(person_id)) for person_id in range(-9, 6000)]
    roles = [role("-9" if i % 3 == 0 else str(i)) for i in range(6000)]
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with settings(spark, skew_join_conf):
        cohort_df = cohort_rows(registry(spark, *posts, *roles))
        assert len(cohort_df.collect()) == len(posts) + len(roles)
    assert "skew=true" in get_executed_plan(cohort_df, capsys)


def test_cohort_membership_requires_exact_id_and_snapshot_match(spark):
    links = [
        post("1"),
        post("1", title=f"{TITLE.lower()} II"),
        role("1"),
        role("1", title=None),
        role("1", snapshot="202502"),
        role(" 1"),
        post(None),
        role(None),
        post("2", snapshot=None),
        role("2", snapshot=None),
        post("1", row_ord=1),
        role("1", row_ord=3),
    ]
    actual = values(cohort_rows(registry(spark, *links)), "row_ord", "is_base")
    assert actual == [
        (1, True),
        (1, True),
        (2, True),
        (3, False),
        (3, False),
        (4, False),
    ]


@pytest.mark.parametrize("overfull", [False, True])
def test_cohort_rows_match_sql_regardless_of_filter_saturation(
    spark, data_dir, database, scratch, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(skew, "_FILTER_WORDS", 1)
    cursor = database.execute(sql.build_statement("cohort_rows"))
    cohort_df = rosters.cohort_rows(spark, data_dir)
    assert cohort_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(cohort_df, cursor.fetchall())
    assert_no_intermediate_tables(scratch, cohort_df)
