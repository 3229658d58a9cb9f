"""Tests that jobs clean up their intermediate staging tables on both success and failure."""

from pathlib import Path

import pytest

from cadre.queries import estimates
from cadre.session import run_concurrently
from cadre.sources.scratch import leaves_only_result, stage, temporary_staging
from tests.support import assert_no_intermediate_tables


@leaves_only_result
def doubled(rows):
    return stage(stage(rows).selectExpr("2 * id as id"))


def test_outer_job_cleans_up_nested_job_results(spark, scratch):
    @leaves_only_result
    def quadruple_ids(session):
        return doubled(rows=doubled(session.range(3)))

    result_df = quadruple_ids(spark)
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    assert_no_intermediate_tables(scratch, result_df)


def test_failed_job_cleans_up_staging_and_preserves_input(spark, scratch):
    @leaves_only_result
    def failing_job(rows):
        return stage(rows).selectExpr("if(id < 2, id, raise_error('stopped')) as id")

    input_df = stage(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        failing_job(input_df)
    assert input_df.count() == 3
    assert_no_intermediate_tables(scratch, input_df)


def test_concurrent_actions_use_job_staging_dir(spark, scratch):
    with temporary_staging(spark):
        staged_dfs = run_concurrently(
            spark, lambda: stage(spark.range(2)), lambda: stage(spark.range(3))
        )
        assert [df.count() for df in staged_dfs] == [2, 3]
    assert not list(scratch.iterdir())


def test_compression_codec_applies_per_table(spark):
    staged_dfs = stage(spark.range(3), compression="gzip"), stage(spark.range(3))
    codecs = [
        {Path(file).suffixes[-2] for file in df.inputFiles()} for df in staged_dfs
    ]
    assert codecs == [{".gz"}, {".snappy"}]


@pytest.mark.parametrize(
    "query",
    [
        estimates.role_holder_model,
        estimates.leaver_risk_model,
        estimates.agency_profile_clusters,
    ],
)
def test_model_cleans_up_staged_training_data(spark, data_dir, scratch, query):
    result_df = query(spark, data_dir)
    assert result_df.collect()
    assert_no_intermediate_tables(scratch, result_df)
