"""Tests for the query plan properties that determine scalability."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from cadre.career import Career
from cadre.errors import CadreError
from cadre.operators.conflicts import find_order_dependent_values
from cadre.operators.links import cohort_rows
from cadre.operators.roster import build_roster
from cadre.plans.rosters import publish_all_careers
from cadre.queries.catalog import all_queries
from cadre.session import settings
from cadre.sources import filesystem, scratch
from cadre.sources.tables import load
from cadre.streaming.refresh import RosterRefresh
from tests.support import post, registry, role


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]))


def test_roster_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(build_roster(load(spark, data_dir, "registry")))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )
    assert "partial_min_by" in plan


def test_roster_evaluates_career_title_predicate_once(spark, data_dir, plan_of):
    plan = plan_of(
        build_roster(load(spark, data_dir, "registry"), Career(title="AUDITOR"))
    )
    assert plan.count("AUDITOR") == 1


def test_all_careers_write_reuses_snapshot_ordering_from_join(
    spark, data_dir, folder, plan_of, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    publish_all_careers(load(spark, data_dir, "registry"), folder)
    (plan,) = plans
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        2,
        3,
    )
    assert re.search(r"Left keys \[2\]: \[snapshot#\d+, person_id#\d+\]", plan)
    assert "partial_min_by" in plan and "Broadcast" not in plan


def test_roster_supports_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    roster_df = build_roster(load(spark, data_dir, "registry"))
    plan = plan_of(roster_df.filter("snapshot = '202501'").select("grade"))
    assert "EqualTo(snapshot,202501)" in plan
    assert not get_scanned_columns(plan) & {
        "person_name",
        "activity",
        "agency",
        "service_entry",
    }


def test_report_scans_only_required_columns(spark, data_dir, plan_of):
    plan = plan_of(all_queries()["class_by_role"](spark, data_dir))
    assert get_scanned_columns(plan) == {"grade", "has_role"}


@pytest.mark.parametrize(
    "name", ["top_agencies", "top_agencies_by_rate", "top_agencies_by_role"]
)
def test_rankings_apply_partial_limit_before_single_partition_shuffle(
    spark, data_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, data_dir))
    assert re.search(r"dense_rank\(.*\), \d+, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "joiners_and_leavers",
        "monthly_kpi_trend",
        "registry_field_profile",
        "registry_reconciliation",
        "retention_by_intake",
        "role_spells",
        "roster_changes",
    ],
)
def test_query_uses_one_scan_and_no_joins(spark, data_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, data_dir))
    assert count_plan_nodes(plan, "Scan") == 1
    assert not re.search("Join|Python", plan)


@pytest.mark.parametrize(
    "name", ["cohort_rows", "role_cost_by_agency", "search_roster", "selection_kpis"]
)
def test_query_avoids_broadcasts_and_cartesian_products(spark, data_dir, plan_of, name):
    assert not re.search(
        "Broadcast|Cartesian", plan_of(all_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_roster_etl",
        "read_registry_files",
        "validate_inbox",
        "header_drift",
        "refresh",
    ],
)
def test_payloads_are_unpacked_once_and_never_shuffled(
    spark, data_dir, folder, plan_of, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    if name == "refresh":
        RosterRefresh(spark, folder).apply(load(spark, data_dir, "inbox_files"))
    else:
        plans.append(plan_of(all_queries()[name](spark, data_dir)))
    payload_plans = [plan for plan in plans if "payload#" in plan]
    if name == "monthly_roster_etl":
        listing_plan, unpack_plan = payload_plans
        assert (
            count_plan_nodes(listing_plan, "MapInArrow"),
            count_plan_nodes(unpack_plan, "MapInArrow"),
        ) == (0, 1)
        for plan in payload_plans:
            (shuffled_columns,) = re.findall(r"Exchange\nInput (.*)", plan)
            assert (
                "payload" not in shuffled_columns
                and len(re.findall("ReadSchema: .*payload", plan)) == 1
            )
    else:
        (plan,) = payload_plans
        assert (
            count_plan_nodes(plan, "Scan"),
            count_plan_nodes(plan, r"\w*Exchange"),
        ) == (1, 0)


def test_cohort_join_splits_skewed_key_across_tasks(spark, plan_of):
    links = [post("-9" if i % 3 == 0 else str(i)) for i in range(9000)]
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with settings(spark, skew_join_conf):
        cohort_df = cohort_rows(registry(spark, *links))
        assert len(cohort_df.collect()) == len(links)
    assert "skew=true" in plan_of(cohort_df)


def test_conflict_audit_shuffles_values_only_for_people_with_multiple_links(
    spark, plan_of
):
    unique_links = [
        make_link(str(i)) for i in range(2_000) for make_link in (post, role)
    ]
    conflicts_df = find_order_dependent_values(
        registry(spark, *unique_links, post("7", cls="B"))
    )
    assert [(row.person_key, row.field_name) for row in conflicts_df.collect()] == [
        ("7", "grade")
    ]
    final_plan = plan_of(conflicts_df).partition("== Initial Plan ==")[0]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", final_plan
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 100
    assert "Broadcast" not in final_plan


def test_conflict_audit_splits_skewed_key_across_tasks(spark, plan_of):
    skewed_links = [post("-9", agency=f"ORGAO {i}") for i in range(6_000)]
    other_links = [post(str(i // 2)) for i in range(2_000)]
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with settings(spark, skew_join_conf):
        conflicts_df = find_order_dependent_values(
            registry(spark, *skewed_links, *other_links)
        )
        assert [(row.person_key, row.choices) for row in conflicts_df.collect()] == [
            ("-9", 6_000)
        ]
    assert "skew=true" in plan_of(conflicts_df)


def test_scratch_tables_are_staged_in_shared_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_work_folder_cleanup_deletes_only_its_own_tables(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.work_folder(spark) as work_dir:
        assert scratch.stage(outer_df, work_dir).count() == 3
    assert not filesystem.exists(spark, work_dir)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master=master)
    )
    with pytest.raises(CadreError, match="spark.checkpoint.dir"):
        scratch.shared_folder(unconfigured_spark)
