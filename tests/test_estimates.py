"""Validate sketches and models using exact computations and holdout accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cadre.models import outlook, peers, probability, staff
from cadre.operators import sketches
from cadre.operators.enrich import enrich_roster
from cadre.operators.links import get_first_base_rows
from cadre.operators.roster import build_roster_with_timeline
from cadre.operators.timeline import Timeline
from cadre.queries import estimates, sql
from cadre.sources.tables import load
from tests import support
from tests.support import (
    assert_same_rows,
    make_df,
    make_monthly_roster,
    make_roster_row,
    post,
    registry,
    role,
    values,
)


def query_statement_result(database, statement_name, query):
    """Run a query against the named SQL statement, exposed as the ``source`` CTE."""
    return database.execute(
        f"WITH source AS ({sql.build_statement(statement_name)}) {query}"
    ).fetchall()


def roc_auc(outcomes, scores):
    ranks = scores.rank()
    positive_count = outcomes.sum()
    u_statistic = ranks[outcomes].sum() - positive_count * (positive_count + 1) / 2
    return u_statistic / (positive_count * (~outcomes).sum())


@pytest.fixture(scope="module")
def learning_dir(request, tables_root):
    """Return the path to a dataset large enough for model training."""
    return str(tables_root / (request.config.getoption("--tables", None) or "sf0.01"))


def test_approx_distinct_staff_is_close_to_exact_counts(spark, data_dir, database):
    exact_rows = query_statement_result(
        database,
        "cleaned_registry",
        """SELECT role_agency, count(*), count(DISTINCT person_id),
               count(DISTINCT person_id) FILTER (is_base)
           FROM source WHERE person_id IS NOT NULL AND role_agency != '' GROUP BY ALL""",
    )
    approx_rows = values(estimates.approx_distinct_staff(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in sorted(exact_rows)]
    for row, exact_row in zip(approx_rows, sorted(exact_rows)):
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_sketches_estimate_distinct_staff_for_selected_or_all_months(spark):
    registry_df = spark.range(60_000).selectExpr(
        "if(id < 30000, '202501', '202502') as snapshot",
        "string(id % 40000) as person_id",
        "'ORGAO A' as agency",
        "'PROFESSOR' as title",
    )
    sketches_df = sketches.build_staff_sketches(registry_df)
    for months, expected_count in [(["202502"], 30_000), (None, 40_000)]:
        estimate = sketches.estimate_distinct_staff(sketches_df, months).first()
        assert (estimate.people, estimate.cohort_people) == (
            pytest.approx(expected_count, rel=0.05),
            0,
        )


def test_frequent_activities_match_exact_threshold_query(spark, data_dir, database):
    query = """SELECT activity_text, count(*) AS n, sum(n) OVER () AS total
        FROM source JOIN registry USING (row_ord)
        WHERE regexp_full_match(link_type, '[\\s\\pZ]*1[\\s\\pZ]*') AND activity_text IS NOT NULL
        GROUP BY activity_text QUALIFY n * 200 >= total"""
    expected = query_statement_result(database, "role_labels", query)
    assert_same_rows(estimates.approx_frequent_activities(spark, data_dir), expected)


def test_finds_activity_at_frequency_threshold_in_long_tail(spark):
    activities_df = spark.range(20_000).selectExpr(
        "'1' as link_type",
        "if(id % 200 = 0, 'chefe', concat('setor ', id)) as activity",
    )
    assert values(sketches.find_frequent_activities(activities_df)) == [
        ("CHEFE", 100, 20_000)
    ]
    assert sketches.find_frequent_activities(
        activities_df.where("activity = 'none'")
    ).isEmpty()


def test_class_projection_uses_observed_transition_rates(spark, data_dir, database):
    states = ["A", "B", "C", "ESPECIAL", "OUTRA"]
    states_by_month = defaultdict(dict)
    query = "SELECT snapshot, person_key, grade_class FROM source ORDER BY snapshot"
    for snapshot, key, grade_class in query_statement_result(
        database, "enriched_monthly_roster", query
    ):
        states_by_month[snapshot][key] = (
            grade_class if grade_class in states else "OUTRA"
        )
    months = list(states_by_month.values())
    transition_counts = Counter(
        (old.get(key), new.get(key))
        for old, new in zip(months, months[1:])
        for key in old | new
    )
    exposure_counts = Counter(
        state for month in months[:-1] for state in month.values()
    )

    def get_transition_rate(old, new):
        return (
            transition_counts[old, new] / exposure_counts[old]
            if exposure_counts[old]
            else old == new
        )

    expected, headcount = [], Counter(months[-1].values())
    for months_ahead in range(25):
        expected += [(months_ahead, state, float(headcount[state])) for state in states]
        headcount = {
            new: transition_counts[None, new] / (len(months) - 1)
            + sum(headcount[old] * get_transition_rate(old, new) for old in states)
            for new in states
        }
    assert_same_rows(estimates.class_headcount_projection(spark, data_dir), expected)


def test_insufficient_history_returns_no_projection_or_risk_scores(spark, folder):
    roster_df = make_monthly_roster(spark, ("202501", "1", {}))
    assert outlook.project_class_headcounts(roster_df, Timeline.of(roster_df)).isEmpty()
    assert staff.train_leaver_risk_model(
        roster_df, Timeline.of(roster_df), folder
    ).isEmpty()


def assert_comparable_to_class_baseline(spark, model_dir, train_pdf, test_pdf, margin):
    """Assert AUC is at most ``margin`` below the grade class baseline and saved AUCs are correct."""
    class_rates = train_pdf.groupby("grade_class")["outcome"].mean()
    baseline_scores = (
        test_pdf["grade_class"].map(class_rates).fillna(train_pdf["outcome"].mean())
    )
    measured_auc = {
        "model": roc_auc(test_pdf["outcome"], test_pdf["score"]),
        "baseline": roc_auc(test_pdf["outcome"], baseline_scores),
    }
    assert test_pdf["score"].between(0, 1).all()
    assert measured_auc["model"] >= measured_auc["baseline"] - margin
    saved_auc = dict(
        values(spark.read.parquet(f"{model_dir}/quality"), "scorer", "auc")
    )
    assert saved_auc == pytest.approx(measured_auc, abs=0.002)


def test_role_model_on_holdout_set(spark, learning_dir, folder):
    registry_df = load(spark, learning_dir, "registry")
    scored_df = staff.train_role_holder_model(registry_df, folder)
    roster_df, timeline = build_roster_with_timeline(registry_df)
    classes_df = enrich_roster(roster_df.where(timeline.is_last())).select(
        "person_key", "grade_class"
    )
    people_pdf = scored_df.join(classes_df, "person_key").toPandas()
    people_pdf = people_pdf.assign(
        outcome=people_pdf["has_role"] == "Sim", score=people_pdf["probability"]
    )

    is_held_out = people_pdf["held_out"]
    assert len(people_pdf) == classes_df.count()
    assert is_held_out.equals(people_pdf["person_key"].str.endswith(("0", "1", "2")))
    margin = 0.02 if is_held_out.sum() >= 1000 else 0.08
    assert_comparable_to_class_baseline(
        spark, folder, people_pdf[~is_held_out], people_pdf[is_held_out], margin
    )
    rescored_df = staff.score_role_holders(
        get_first_base_rows(registry_df.where(timeline.is_last())), folder
    )
    expected = values(scored_df, "person_key", "probability")
    assert_same_rows(rescored_df.select("person_id", "probability"), expected)


def test_holdout_roles_do_not_leak_into_training(spark, folder):
    registry_df = registry(
        spark, post("10"), role("10"), post("13"), post("14", service_entry=None)
    )
    assert (
        values(staff.train_role_holder_model(registry_df, folder), "probability")
        == [0.0] * 3
    )


@pytest.mark.parametrize(("outcomes", "expected"), [([], 0.5), ([True, True], 1.0)])
def test_model_is_constant_for_empty_or_single_class_training_data(
    spark, outcomes, expected
):
    train_df = make_df(
        spark, [("A", outcome) for outcome in outcomes], "cls string, outcome boolean"
    )
    model = probability.fit(
        probability.aggregate_training_examples(train_df, ["cls"]), ["cls"]
    )
    unseen_df = make_df(spark, [("B",), (None,)], "cls string")
    assert (
        values(probability.with_probability(unseen_df, model), "probability")
        == [expected] * 2
    )


def test_leaver_model_on_out_of_time_holdout(spark, tables_root, folder):
    data_dir = str(tables_root / "sf0.1")
    query = """SELECT snapshot, person_key, grade_class, later.month_no IS NULL, is_last
        FROM source LEFT JOIN (SELECT person_key, month_no - 1 AS month_no FROM source) AS later
        USING (person_key, month_no)"""
    people_pdf = pd.DataFrame(
        query_statement_result(
            support.connect_duckdb(data_dir), "enriched_monthly_roster", query
        ),
        columns=["snapshot", "person_key", "grade_class", "outcome", "is_last"],
    )
    roster_df, timeline = build_roster_with_timeline(load(spark, data_dir, "registry"))
    risks_df = staff.train_leaver_risk_model(roster_df, timeline, folder)

    is_recent = people_pdf["snapshot"].isin(timeline.snapshots[-4:])
    recent_pdf = people_pdf.merge(
        risks_df.withColumnRenamed("risk", "score").toPandas()
    )
    test_pdf = recent_pdf[~recent_pdf["is_last"]]
    assert len(recent_pdf) == risks_df.count() == is_recent.sum()
    assert recent_pdf["left_next"].isna().equals(recent_pdf["is_last"])
    assert (test_pdf["left_next"] == test_pdf["outcome"]).all()
    assert_comparable_to_class_baseline(
        spark, folder, people_pdf[~is_recent], test_pdf, margin=0.02
    )
    rescored_df = staff.score_leaver_risk(roster_df.where(timeline.is_last()), folder)
    expected = values(risks_df.where(timeline.is_last()), "person_key", "risk")
    assert_same_rows(rescored_df.select("person_key", "risk"), expected)


def test_agency_clusters_are_compact_and_converged(spark, learning_dir):
    agencies_pdf = estimates.agency_profile_clusters(spark, learning_dir).toPandas()
    agencies_pdf = agencies_pdf.sort_values(["share_role", "agency"], ignore_index=True)
    profiles_pdf = agencies_pdf.filter(like="share_")

    def compute_inertia(cluster_ids):
        return (
            ((profiles_pdf - profiles_pdf.groupby(cluster_ids).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    role_share_quintiles = np.sort(np.arange(len(agencies_pdf)) % 5)
    assert compute_inertia(agencies_pdf["cluster_id"]) <= compute_inertia(
        role_share_quintiles
    )
    centroids_pdf = profiles_pdf.groupby(agencies_pdf["cluster_id"]).mean()
    distances = {
        cluster_id: ((profiles_pdf - centroid) ** 2).sum(axis=1)
        for cluster_id, centroid in centroids_pdf.iterrows()
    }
    nearest_cluster_ids = pd.DataFrame(distances).idxmin(axis=1)
    assert (agencies_pdf["cluster_id"] == nearest_cluster_ids).mean() >= 0.95


def test_profiles_count_all_staff_and_identical_profiles_share_cluster(spark):
    staff_rows = [make_roster_row(grade="b-ii", role_label="CHEFE")] * 4 + [
        make_roster_row(grade=None, has_role=None)
    ] * 6
    agency_rows = [
        {**row, "agency": agency} for agency in ("X", "Y", None) for row in staff_rows
    ]
    roster_df = make_df(spark, agency_rows + staff_rows[:9], "published_roster")
    profiles_df = peers.build_agency_profiles(enrich_roster(roster_df))
    expected = [(agency, 10, 0.0, 0.4, 0.0, 0.0, 0.4, 0) for agency in "XY"]
    assert values(peers.cluster_agencies(profiles_df)) == expected
    assert peers.cluster_agencies(profiles_df.limit(0)).isEmpty()
