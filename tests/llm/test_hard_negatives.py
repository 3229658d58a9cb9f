"""Tests hard negative mining against brute force. Hand-written and random vectors are synthetic."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from cadre.llm import queries
from cadre.llm.hard_negatives import MiningConfig, mine_hard_negatives
from cadre.llm.sorted_lists import MAX_SCORE, SortedListIndex
from tests.llm.support import sort_rows

CONFLICTING_COLUMNS = (
    "id vector is_anchor anchor_id version rows anchors kin window score rank".split()
)
ANCHOR_FILTER = "vec_id % 5 = 0"


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


def brute_force_triplets(rows, spacing=5):
    valid_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in {
        row for row in valid_rows if row[0] % spacing == 0
    }:
        dot_products = (
            sum(a * b for a, b in zip(anchor, vector)) for _, vector, _ in valid_rows
        )
        scores = (max(-MAX_SCORE, min(product, MAX_SCORE)) for product in dot_products)
        ranked = sorted(
            zip(scores, valid_rows), key=lambda pair: (-pair[0], pair[1][0])
        )
        positives = [
            (i, score)
            for score, (i, _, label) in ranked
            if label == anchor_label and i != anchor_id
        ]
        negatives = [
            (i, score) for score, (i, _, label) in ranked if label != anchor_label
        ]
        for positive_rank, (positive_id, positive_score) in enumerate(positives[:5], 1):
            hard_negatives = [
                (i, score)
                for i, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(hard_negatives[:3], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        score,
                        positive_rank,
                    )
                )
    return sort_rows(triplets)


def test_score_window_bounds_are_inclusive(spark):
    scores = {
        1: (100, 0),
        2: (96, 1),
        3: (95, 1),
        4: (50, 2),
        6: (49, 1),
        7: (-20, 0),
        8: (-15, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((i, [s / 256], label) for i, (s, label) in scores.items()),
    ]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), expr(ANCHOR_FILTER)
    )
    assert sort_rows(result_df.collect()) == [
        (0, 1, 1, 3, 100, 95, 1),
        (0, 1, 2, 4, 100, 50, 1),
    ]


def test_query_matches_brute_force(spark, tables_root):
    table = pq.read_table(tables_root / "sf0.01/embeddings.parquet")
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]
    result_df = queries.hard_negatives(spark, str(tables_root / "sf0.01"))
    assert (
        sort_rows(result_df.collect()) == brute_force_triplets(rows, spacing=50) != []
    )


@pytest.mark.parametrize("block_rows", [16, 10_000])
def test_handles_ties_label_skew_and_edge_cases_across_block_sizes(spark, block_rows):
    rng = random.Random(4)
    rows = [
        (
            vec_id,
            [rng.randrange(-4, 5) / 300 for _ in range(4)],
            rng.choice([0, 0, 0, 1, 2, -3]),
        )
        for vec_id in range(-20, 180)
    ]
    rows += [
        *rows[:12],
        *((vec_id, [0.01] * 4, vec_id % 2) for vec_id in range(300, 340)),
        (0, [0.02, 0.0, -0.01, 0.0], 1),
        (None, [1.0] * 4, 0),
        (200, None, 0),
        (205, [1.0] * 4, None),
        (210, [1.0, None], 0),
        (215, [math.nan, 1.0], 0),
        (220, [-math.inf, 1.0], 1),
        (225, [], 0),
        (230, [0.01] * 9, 1),
        (235, [0.01] * 4, 77),
        (240, [3e6, -2e6], 0),
        (241, [2e6, -2e6], 1),
        (245, [3e38, 1e30], 2),
    ]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        expr(ANCHOR_FILTER),
        MiningConfig(block_rows=block_rows),
    )
    assert sort_rows(result_df.collect()) == brute_force_triplets(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)]], ids=["empty", "no anchor"]
)
def test_returns_no_triplets_without_anchors(spark, rows):
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), expr(ANCHOR_FILTER)
    )
    assert result_df.collect() == []
    assert result_df.dtypes[2] == ("rank", "int")


def search(vectors, anchor, k, low=-MAX_SCORE, high=MAX_SCORE):
    index = SortedListIndex(np.array(vectors))
    exclude_mask = np.zeros(len(vectors), bool)
    return index.search(
        np.array(anchor), np.array([low]), np.array([high]), k, exclude_mask
    )


@pytest.mark.parametrize("anchor", [(3, 2), (-3, 2), (-1, -4), (0, -1)])
def test_search_stops_early_regardless_of_anchor_signs(anchor):
    vectors = np.random.default_rng(1).normal(0, 100, (20_000, 2)).astype(np.int64)
    result = search(vectors, anchor, k=3)
    assert (
        result.rows.tolist()
        == np.argsort(-vectors @ anchor, kind="stable")[:3].tolist()
    )
    assert result.scored < len(vectors) / 20


def test_search_continues_while_unseen_rows_can_tie():
    result = search([[7]] * 500 + [[0]] * 5_000, [1], k=2)
    assert result.rows.tolist() == [0, 1]
    assert 500 <= result.scored < 2_000


def test_search_stops_at_lower_bound_of_empty_score_window():
    result = search(
        [[value] for value in range(0, 10_000, 10)], [1], k=1, low=9_901, high=9_909
    )
    assert len(result.rows) == 0 and result.scored < 50
