"""Tests that fingerprint collision rates match the generalised Jaccard similarity."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col

from cadre.llm import queries
from cadre.llm.fingerprints import (
    compare_edits,
    fingerprint_documents,
    fingerprint_similarity,
)
from cadre.llm.neighbours import with_next_document
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    documents,
    generate_text,
    spark_hash,
    words,
)

# Word counts for pairs of texts. The first three pairs share their words, so only weights matter.
WORD_COUNT_PAIRS = [
    ((1, 1), (1, 1)),
    ((9, 1), (1, 9)),
    ((2, 40), (4, 80)),
    ((3, 5, 0), (3, 0, 2)),
    ((1, 0), (0, 1)),
]


def make_text_with_counts(counts, trial):
    return "".join(f"{trial}-{word} " * count for word, count in enumerate(counts))


def compute_fingerprints(spark, rows, **options):
    return fingerprint_documents(documents(spark, rows), **options)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    trials = 150
    rows = [
        (2 * (case * trials + trial) + side, make_text_with_counts(counts, trial))
        for case, pair in enumerate(WORD_COUNT_PAIRS)
        for trial in range(trials)
        for side, counts in enumerate(pair)
    ]
    fingerprints = [
        value
        for _, value in sorted(compute_fingerprints(spark, rows, samples=16).collect())
    ]
    pairs_df = spark.createDataFrame(
        list(zip(fingerprints[::2], fingerprints[1::2])), "one string, other string"
    )
    rates = np.reshape(
        pairs_df.select(fingerprint_similarity("one", "other")).collect(),
        (len(WORD_COUNT_PAIRS), trials),
    )
    expected = [
        np.minimum(*pair).sum() / np.maximum(*pair).sum() for pair in WORD_COUNT_PAIRS
    ]
    assert rates.mean(axis=1) == pytest.approx(expected, abs=0.035)


def test_pruning_does_not_change_fingerprints(spark):
    rows = [(n, generate_text(n, 40 * n)) for n in range(40)]
    pruned = compute_fingerprints(spark, rows, samples=16).collect()
    assert sort_rows(
        compute_fingerprints(spark, rows, samples=16, hopeless=math.inf).collect()
    ) == sort_rows(pruned)


@cache
def variates(word, salt):
    """Return two Gamma(2, 1) variates and one uniform variate, seeded by the word and salt."""
    first_hash = spark_hash("q", spark_hash("s", word) ^ salt)
    second_hash = spark_hash("q", first_hash)
    halves = (divmod(bits % 2**64, 2**32) for bits in (first_hash, second_hash))
    gammas = (sum(-math.log((half + 0.5) / 2**32) for half in pair) for pair in halves)
    return *gammas, spark_hash("q", second_hash) % 2**64 / 2**64


def consistent_weighted_sample(text, salt):
    candidates = []
    for word, weight in Counter(words(text)).items():
        r, c, beta = variates(word, salt)
        step = math.floor(math.log(weight) / r + beta)
        candidates.append((c / (math.exp(r * (step - beta)) * math.exp(r)), word, step))
    return min(candidates)[1:]


def test_query_matches_brute_force_weighted_sampling(spark, tmp_path):
    texts = [generate_text(n, 5 + 9 * n) for n in range(30)]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(queries.document_fingerprints(spark, str(tmp_path)).collect())
    rng = random.Random(0)
    for offset in range(0, 256, 4):
        salt = rng.getrandbits(63)
        samples = [consistent_weighted_sample(text, salt) for text in texts]
        sample_hashes = [
            fingerprints[n][offset : offset + 4] for n in range(len(texts))
        ]
        assert list(map(sample_hashes.index, sample_hashes)) == list(
            map(samples.index, samples)
        )


def test_compare_edits_preserves_rows_with_duplicate_and_null_ids(spark, folder):
    ids = [1, 2, 2, 3, 900, None, None]
    rows = [(doc_id, generate_text(n, 20 + n)) for n, doc_id in enumerate(ids)]
    docs = documents(spark, [*rows, rows[0], rows[0], rows[4], rows[5], (4, None)])

    edited_df = with_next_document(docs, folder).withColumn("text", col("next.text"))
    actual = compare_edits(docs, edited_df).collect()

    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (r.doc_id, r.n_chars or 0) for r in docs.collect()
    )
    assert all(row.near_edited == row.near_next < 1 for row in actual)
    by_fingerprint = {row.fingerprint: row for row in actual}
    cycle = [next(row for row in actual if row.doc_id == 1)]
    for _ in range(len(set(actual))):
        cycle.append(by_fingerprint[cycle[-1].edited_fingerprint])
    assert [row.doc_id for row in cycle] == [1, 2, 2, 3, 4, 900, None, None, 1]


def test_single_duplicated_document_is_its_own_successor(spark, folder):
    (row,) = with_next_document(
        documents(spark, [(None, "alone")] * 3), folder
    ).collect()
    assert (row.doc_id, row.copies, row.next.text) == (None, 3, "alone")


def test_edge_case_fingerprints_match_iff_word_counts_match(spark):
    rows = [
        *make_edge_case_rows(),
        (200, "words\nTwo"),
        (201, generate_text(99, 30_000)),
    ]
    actual = compute_fingerprints(spark, rows).collect()
    assert {len(row.fingerprint) for row in actual} == {256}

    def group_ids_by_value(pairs):
        values = {value for _, value in pairs}
        return sort_rows(
            sorted((repr(n) for n, other in pairs if other == value))
            for value in values
        )

    assert group_ids_by_value(actual) == group_ids_by_value(
        [(n, frozenset(Counter(words(t)).items())) for n, t in rows]
    )


def test_empty_input(spark):
    assert compute_fingerprints(spark, [], samples=4).collect() == []
