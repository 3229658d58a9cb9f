"""Tests that importance resampling favours target-like documents in proportion to their weights."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cadre.llm import queries
from cadre.llm.documents import (
    LABELS_SCHEMA,
    select_with_key,
    load_documents,
    load_labels,
)
from cadre.llm.importance import (
    classify_quality,
    fit_log_ratios,
    filter_sampled_documents,
    resample,
)
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    documents,
    spark_hash,
    words,
)


def mix_hash(value):
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_hash(word):
    data = word.encode()
    chunks = (
        data[offset : offset + 8].rjust(8, b"\0") for offset in range(0, len(data), 8)
    )
    first, *rest = (mix_hash(int.from_bytes(chunk, "little")) for chunk in chunks)
    return mix_hash(
        first + len(data) + sum(mix_hash(sum(pair)) for pair in enumerate(rest, 1))
    )


def hash_feature_buckets(text):
    unigrams = list(map(word_hash, words(text)))
    multiplier = 0x9E3779B97F4A7C15
    bigrams = (
        mix_hash((2 * multiplier + left) * multiplier + right)
        for left, right in pairwise(unigrams)
    )
    return [feature % 2**16 for feature in (*unigrams, *bigrams)]


def test_query_matches_reference_gumbel_top_k_sampling(spark, tables_root):
    data_dir = str(tables_root / "sf0.001")
    rows = select_with_key(load_documents(spark, data_dir), "text").collect()
    quality = dict(load_labels(spark, data_dir).select("doc_id", "quality").collect())
    features = {row.id: hash_feature_buckets(row.text) for row in rows}
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket
        for n, buckets in features.items()
        if quality.get(n)
        for bucket in buckets
    )
    scale = target_counts.total() / raw_counts.total()
    expected = {}
    for row in rows:
        log_ratios = [
            math.log((target_counts[b] + 4) / (raw_counts[b] * scale + 4))
            for b in features[row.id]
        ]
        uniform = spark_hash("qii", row.id, row.version, 0) % 2**64 / 2**64
        expected[row.id] = 512 * np.mean(log_ratios) - math.log(-math.log(uniform))
    k = -(-len(rows) * sum(quality.values()) // len(quality))

    actual = queries.quality_resampling(spark, data_dir).collect()

    assert {row.doc_id: row.perturbed for row in actual} == pytest.approx(expected)
    assert {row.doc_id for row in actual if row.kept} == set(
        sorted(expected, key=expected.get)[-k:]
    )


def test_explicit_share_is_independent_of_label_balance(spark):
    docs = documents(
        spark, [(n, f"good {n}" if n % 10 else f"bad {n}") for n in range(100)]
    )
    for labelled_ids in (range(100), (1, 10)):
        labels = spark.createDataFrame(
            [(n, int(n % 10 > 0), 0) for n in labelled_ids], LABELS_SCHEMA
        )
        assert classify_quality(docs, labels, share=0.9).filter("kept").count() == 90


def test_raises_when_all_labels_are_negative(spark):
    with pytest.raises(ValueError, match="labelled good"):
        classify_quality(
            documents(spark, [(1, "a")]),
            spark.createDataFrame([(1, 0, 0)], LABELS_SCHEMA),
        )


def test_held_out_accuracy(spark, tables_root):
    data_dir = str(tables_root / "sf0.01")
    docs = load_documents(spark, data_dir)
    labels = load_labels(spark, data_dir)
    is_held_out = col("doc_id") % 3 == 0
    predictions_df = classify_quality(docs, labels.filter(~is_held_out))
    predictions_df = predictions_df.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        predictions_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.93 and keep_rates[0] < 0.2


def test_sampling_is_weighted_and_deterministic(spark):
    docs = documents(
        spark, [(doc_id, "good" if doc_id % 2 else "bad") for doc_id in range(6_000)]
    )
    log_ratios = fit_log_ratios(docs, docs.filter("text = 'good' or doc_id % 6 = 0"))
    rows = resample(docs, log_ratios, share=0.1, length=1).collect()
    log_weights = {row.doc_id % 2: row.log_weight for row in rows}
    assert math.exp(log_weights[1] - log_weights[0]) == pytest.approx(3, rel=0.01)
    sampled_ids = {row.doc_id for row in rows if row.kept}
    assert sampled_ids == {
        row.doc_id for row in sorted(rows, key=lambda row: -row.perturbed)[:600]
    }
    assert np.mean([doc_id % 2 for doc_id in sampled_ids]) == pytest.approx(
        0.74, abs=0.05
    )
    assert sort_rows(
        resample(docs.repartition(5), log_ratios, share=0.1, length=1).collect()
    ) == sort_rows(rows)


def test_keeps_unlabelled_edge_case_rows_that_contain_words(spark):
    docs = documents(spark, make_edge_case_rows())
    predictions_df = classify_quality(
        docs, spark.createDataFrame([(3, None, None)], LABELS_SCHEMA)
    )
    expected = [
        (n, max(2 * len(words(t)) - 1, 0), bool(words(t)))
        for n, t in make_edge_case_rows()
    ]
    assert sort_rows(
        predictions_df.select("doc_id", "n_features", "kept").collect()
    ) == sort_rows(expected)
    sampled_df = filter_sampled_documents(docs, predictions_df)
    assert sampled_df.columns == docs.columns
    assert sort_rows(sampled_df.collect()) == sort_rows(
        row for row in docs.collect() if words(row.text)
    )


def test_duplicate_rows_tie_and_are_sampled_together(spark):
    result_df = resample(documents(spark, [(1, "same")] * 4), np.zeros(8), share=0.25)
    assert [row.kept for row in result_df.collect()] == [True] * 4


def test_empty_input(spark):
    labels = spark.createDataFrame([(1, 1, 0)], LABELS_SCHEMA)
    assert classify_quality(documents(spark, []), labels).collect() == []
