"""Tests near-duplicate groups against an all-pairs reference, and MinHash estimate accuracy."""

from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cadre.llm import execution, near_dedup
from cadre.llm.arrays import flatten_lists
from cadre.llm.minhash import MinHash
from cadre.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from cadre.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from cadre.operators import identity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    sort_rows,
    documents,
    replace_random_words,
    generate_text,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, size):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def brute_force_near_dedup(rows, minhash):
    shingle_sets = {
        doc_id: shingles(text, minhash.shingle_words) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= minhash.min_percent * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingle_sets[n]), min(group), n == min(group))
        for n, group in groups.items()
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("block_bytes, broadcast_rows", [(2**21, 10**6), (20_000, 0)])
def test_groups_match_brute_force(spark, monkeypatch, block_bytes, broadcast_rows):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", broadcast_rows)
    base_text = generate_text(1, 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two  WORDS",
        "İstanbul école Straße 数据处理 🙂🙂 é",
        # A cluster near the similarity threshold, plus a subcluster linked through an outlier.
        *(replace_random_words(base_text, 1 + n % 8, n) for n in range(90)),
        *(
            replace_random_words(replace_random_words(base_text, 8, 7), 2, n)
            for n in range(200, 210)
        ),
        # A transitive chain whose endpoints share no shingles.
        *(make_numbered_words(start, start + 100) for start in range(0, 150, 6)),
        # Jaccard similarities of exactly 0.85 (at the threshold) and 0.84 (just below it).
        *(make_numbered_words(1_000, end) for end in (1_102, 1_087)),
        *(make_numbered_words(2_000, end) for end in (2_102, 2_086)),
        *[generate_text(2, 60)] * 70,
    ]
    rows = [(i * 7_919 % 1_009, text) for i, text in enumerate(texts)]
    minhash = MinHash(shingle_words=3, min_percent=85)
    result_df = group_near_duplicates(documents(spark, rows), minhash, block_bytes)
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_near_dedup(rows, minhash)
    )


def test_distributed_connected_components_merges_chain(spark, monkeypatch):
    calls, small_star = [], identity._small_star
    monkeypatch.setattr(
        identity, "_small_star", lambda rows: calls.append(1) or small_star(rows)
    )
    rows = [
        (start, make_numbered_words(start, start + 100)) for start in range(0, 200, 8)
    ]
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert {row.component_id for row in actual} == {0} and calls


def test_skips_pairwise_comparison_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    member_counts = []
    original_compare = near_dedup._CandidateSearch._compare

    def compare_spy(search, members, sizes, among_guests):
        member_counts.append(members.select("node").distinct().count())
        return original_compare(search, members, sizes, among_guests)

    def make_page(start, length):
        return f"{make_numbered_words(0, 150)} {make_numbered_words(start, start + length)}"

    monkeypatch.setattr(near_dedup._CandidateSearch, "_compare", compare_spy)
    texts = [make_page(1_000 * n, 20 + n % 30) for n in range(1, 500)]
    rows = list(
        enumerate(
            [*texts, *(make_page(1_000 * n + 3, 20 + n % 30) for n in (7, 28, 300))]
        )
    )
    minhash = MinHash(shingle_words=3, min_percent=85)
    result_df = group_near_duplicates(
        documents(spark, rows), minhash, block_bytes=20_000
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_near_dedup(rows, minhash)
    )
    n_compared_to_hubs, n_compared_pairwise = member_counts
    assert (
        n_compared_to_hubs > 450
        and n_compared_pairwise < 50
        and result_df.filter("not kept").count() == 3
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_estimates_are_corrected_for_random_collisions(bits):
    texts = pa.array(
        [make_numbered_words(start, start + 300) for start in (0, 0, 20, 100, 300)]
    )
    estimates = []
    for seed in range(20):
        minhash = MinHash(shingle_words=1, bits=bits, seed=seed)
        signatures = flatten_lists(minhash.sketch(texts)["signature"]).reshape(
            len(texts), -1
        )
        assert signatures[0].nbytes == 256 * bits // 8
        estimates.append(minhash.estimate(signatures[0], signatures[1:]))
    assert np.mean(estimates, axis=0) == pytest.approx([1, 280 / 320, 0.5, 0], abs=0.04)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        (500, generate_text(103, 60)),
        (501, replace_random_words(generate_text(99, 30_000), 50, 0)),
        (101, generate_text(102, 91)),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *duplicates])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [
        *range(len(EDGE_CASE_TEXTS)),
        99,
        100,
        101,
        101,
        500,
        None,
        -(2**63),
    ]
    assert sort_rows(deduplicated_df.select("doc_id", "kept").collect()) == sort_rows(
        (n, "other") for n in expected_ids
    )


def test_query_matches_reference_sql(spark, tables_root):
    connection = duckdb.connect()
    connection.read_parquet(str(tables_root / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    actual = near_duplicates(spark, str(tables_root / "sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(
        connection.sql(NEAR_DUPLICATES_SQL).fetchall()
    )


def test_empty_input(spark):
    assert (
        group_near_duplicates(documents(spark, [])).select(*RESULT_COLUMNS).collect()
        == []
    )
