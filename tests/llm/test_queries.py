"""Smoke tests that queries not run elsewhere return a row for each document in a data directory."""

import pytest

from cadre.llm import queries
from cadre.llm.__main__ import main
from cadre.llm.documents import load_documents
from tests.support import values


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.shard_assignment,
        queries.document_fingerprints,
        queries.token_counts,
        queries.quality_resampling,
        queries.cross_entropy_scores,
        queries.quality_rules,
    ],
)
def test_query_returns_one_row_per_document(spark, tables_root, query):
    data_dir = str(tables_root / "sf0.001")
    assert values(query(spark, data_dir), "doc_id") == values(
        load_documents(spark, data_dir), "doc_id"
    )


def test_cli_writes_output_to_directory_named_after_query(spark, tables_root, folder):
    data_dir = str(tables_root / "sf0.001")
    main(["token_counts", "--data-dir", data_dir, "--output", folder])
    output_df = spark.read.parquet(f"{folder}/token_counts")
    assert values(output_df, "doc_id") == values(
        load_documents(spark, data_dir), "doc_id"
    )
