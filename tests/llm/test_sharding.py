"""Tests sharding against a reference that splits oversized buckets one hash bit at a time."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from cadre.llm import queries, sharding
from cadre.llm.documents import DOCUMENT_COLUMNS
from cadre.session import get_shuffle_partitions
from tests.llm.support import make_edge_case_rows, sort_rows, documents


def brute_force_shards(docs, max_bytes):
    hashed_df = docs.select(
        "doc_id", xxhash64("doc_id", coalesce("text", lit(""))), "text"
    )
    rows = [
        (n, f"{h % 2**64:064b}", len((text or "").encode()))
        for n, h, text in hashed_df.collect()
    ]

    def split_bucket(bucket, prefix):
        total_bytes = sum(size for *_, size in bucket)
        if total_bytes <= max_bytes or len({bits for _, bits, _ in bucket}) == 1:
            return [
                (n, size, f"s{prefix}", total_bytes, total_bytes > max_bytes)
                for n, _, size in bucket
            ]
        children = {
            bit: [row for row in bucket if row[1][len(prefix)] == bit] for bit in "01"
        }
        return [
            row
            for bit, child in children.items()
            for row in split_bucket(child, prefix + bit)
        ]

    return split_bucket(rows, "")


def collect_shard_assignments(docs, max_bytes):
    assignments_df = sharding.assign_shards(docs, max_bytes)
    return assignments_df.select(
        "doc_id", "n_bytes", "shard", "shard_bytes", "oversized"
    ).collect()


def test_assignments_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BROADCAST_ROWS", 0)
    duplicate_text_rows = [(1_000 + n, "é" * 100) for n in range(900)]
    duplicate_id_rows = [(7, f"text {n}" * 20) for n in range(300)]
    docs = documents(
        spark, [*make_edge_case_rows(), *duplicate_text_rows, *duplicate_id_rows]
    )
    actual = collect_shard_assignments(docs, 1_000)
    assert sort_rows(actual) == sort_rows(brute_force_shards(docs, 1_000))
    assert max(len(row.shard) for row in actual) > 12
    assert {row.doc_id for row in actual if row.oversized} == {7, 8, 99, 100}


def test_corpus_at_size_limit_fits_in_one_shard(spark):
    docs = documents(spark, [(1, "abc"), (2, "dé"), (3, None)])
    assert {
        (row.shard, row.shard_bytes) for row in collect_shard_assignments(docs, 6)
    } == {("s", 6)}


def test_adding_rows_only_splits_shards_and_writes_one_file_per_shard(spark, folder):
    rows = [(n, "x" * 50) for n in range(150)]
    shards_before = {
        row.doc_id: row.shard
        for row in collect_shard_assignments(documents(spark, rows[:120]), 1_000)
    }
    docs = documents(spark, rows)
    sharding.write_shards(docs, folder, 1_000)
    output_df = spark.read.parquet(folder)
    assert sort_rows(output_df.drop("shard").collect()) == sort_rows(
        docs.drop("shard").collect()
    )
    shards_after = dict(output_df.select("doc_id", "shard").collect())
    assert all(
        shards_after[doc_id].startswith(shard)
        for doc_id, shard in shards_before.items()
    )
    assert len(list(Path(folder).glob("shard=*/*.parquet"))) == len(
        set(shards_after.values())
    )


def test_shards_are_balanced_across_write_tasks(spark, folder):
    docs = documents(spark, [(n, "x" * 10) for n in range(4_800)])
    sharding.write_shards(docs, folder, 4_200)
    files_per_task = Counter(
        file.name.split("-")[1] for file in Path(folder).glob("shard=*/*.parquet")
    )
    assert list(files_per_task.values()) == [2] * get_shuffle_partitions(spark)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_query_writes_all_documents_and_returns_shard_assignments(
    spark, monkeypatch, folder, scratch, rows
):
    monkeypatch.setattr(queries, "SHARD_BYTES", 1_000)
    docs = documents(spark, rows).select(*DOCUMENT_COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    result_df = queries.shard_assignment(spark, folder)
    (path,) = scratch.glob("shards-*")
    output_df = spark.read.schema(docs.schema).parquet(str(path))
    assert sort_rows(output_df.drop("shard").collect()) == sort_rows(docs.collect())
    expected_df = sharding.assign_shards(docs, 1_000)
    assert result_df.dtypes == expected_df.dtypes
    assert sort_rows(result_df.collect()) == sort_rows(expected_df.collect())


def test_empty_input(spark):
    assert collect_shard_assignments(documents(spark, []), 10) == []
