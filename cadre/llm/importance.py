"""Importance resampling to select documents that resemble a trusted target set.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): fit two
bag-of-n-grams models over hash buckets, then apply Gumbel top-k sampling to their likelihood ratio.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cadre.llm.arrays import sizes_to_segment_ids, split_batches
from cadre.llm.documents import KEY_COLUMNS, select_with_key, mark_target, row_as_struct
from cadre.llm.execution import Columns, broadcast_if_small, stage, make_text_udf
from cadre.llm.frequencies import Occurrences, count_symbols
from cadre.llm.words import WordBatch, hash_ngrams

_SCORE_FIELDS = {"n_features": pa.int64(), "mean_log_ratio": pa.float64()}
_RADIX_BITS = 16
# Fixed-point scale factor for ranking perturbed weights as integers.
_PRIORITY_SCALE = 2.0**40


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, n_buckets: int = 2**16, prior: float = 4.0
) -> np.ndarray:
    """Estimate ``log p_target - log p_raw`` for each bucket of hashed unigrams and bigrams.

    A single scan fits the raw model on all documents and the target model on those whose ``doc_id``
    is in ``target_ids``. Raw counts are scaled to the target's size before both are smoothed by
    adding ``prior``, so sparse buckets have log ratios near 0. If there is no target text, all log
    ratios are 0.
    """

    def iter_occurrences(batches: Iterable[pa.RecordBatch]) -> Occurrences:
        for batch in split_batches(batches):
            features, doc_idx = _hash_features(batch["text"], n_buckets)
            yield features, batch["in_target"].to_numpy(zero_copy_only=False)[doc_idx]

    target_counts, raw_counts = count_symbols(
        mark_target(docs, target_ids), iter_occurrences, n_buckets
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior) / (expected_counts + prior))


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    share: float,
    length: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction ``share`` of the documents that have words, weighted, without replacement.

    Returns each row's ``KEY_COLUMNS``, ``doc_id``, ``n_features``, ``log_weight``, ``perturbed``
    (log weight plus Gumbel noise) and ``kept``. Weights are normalized to ``length`` features,
    because summing over all features would rank documents mostly by their length.

    The noise is derived from a hash of id, text and ``seed``, so it is deterministic across reruns
    and task retries. Duplicate rows tie, and are all kept or all rejected. A text without words has
    a null weight and is rejected. Other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1.")
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_texts(texts: pa.Array) -> Columns:
        features, doc_idx = _hash_features(texts, len(log_ratios_bc.value))
        counts = np.bincount(doc_idx, minlength=len(texts))
        means = np.bincount(
            doc_idx, log_ratios_bc.value[features], len(texts)
        ) / np.maximum(counts, 1)
        return {
            "n_features": counts,
            "mean_log_ratio": pa.array(means, mask=counts == 0),
        }

    score_col = make_text_udf(docs.sparkSession, score_texts, _SCORE_FIELDS)(
        "text"
    ).alias("weighed")
    uniform = (shiftrightunsigned(xxhash64(*KEY_COLUMNS, lit(seed)), 12) + 0.5) / 2**52
    weights = stage(
        select_with_key(docs, "doc_id", score_col)
        .withColumn("log_weight", col("weighed.mean_log_ratio") * length)
        .withColumn("perturbed", col("log_weight") - log(-log(uniform)))
        .select(*KEY_COLUMNS, "doc_id", "weighed.n_features", "log_weight", "perturbed")
    )
    priority = floor(col("perturbed") * _PRIORITY_SCALE)
    priorities = weights.select(priority.alias("value")).dropna()
    k = math.ceil(round(share * priorities.count(), 6))
    is_sampled = priority >= _kth_largest(priorities, k) if k else lit(False)
    return weights.withColumn("kept", coalesce(is_sampled, lit(False)))


def classify_quality(
    docs: DataFrame, labels: DataFrame, seed: int = 0, share: float | None = None
) -> DataFrame:
    """``resample`` a ``share`` of the documents towards those labelled good.

    The default is the good ones' share of the labels, which suits labels on a random sample. Give
    it if they were balanced or picked by hand. All labels are used, except null ones. Without any,
    the draw is uniform, and by default keeps every document that has words.

    Raises:
        ValueError: There are labels but none is good, so there is nothing to resample towards.
    """
    is_good = col("quality") == 1
    (good_share,) = labels.agg(coalesce(avg(is_good.cast("double")), lit(1.0))).first()
    if not good_share:
        raise ValueError("No document is labelled good.")
    log_ratios = fit_log_ratios(docs, labels.filter(is_good))
    return resample(docs, log_ratios, good_share if share is None else share, seed=seed)


def filter_sampled_documents(docs: DataFrame, sampling_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``resample`` kept, preserving all columns."""
    rejected_keys = broadcast_if_small(
        sampling_results.filter(~col("kept")).select(*KEY_COLUMNS)
    )
    return (
        select_with_key(docs, row_as_struct())
        .join(rejected_keys, KEY_COLUMNS, "left_anti")
        .select("doc.*")
    )


def _hash_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    words = WordBatch(texts)
    hashes = words.hashes()
    bigram_starts, bigram_counts = words.windows(2)
    features = (
        np.concatenate([hashes, hash_ngrams(hashes, 2)[bigram_starts]]) % n_buckets
    )
    return features.view(np.int64), np.concatenate(
        [sizes_to_segment_ids(words.counts), sizes_to_segment_ids(bigram_counts)]
    )


def _kth_largest(values: DataFrame, k: int) -> int:
    """Find the k-th largest value by radix selection on bounded histograms, avoiding a full sort."""
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        prefix_col = shiftright("value", shift)
        for prefix, count in sorted(
            values.groupBy(prefix_col).count().collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
        values = values.filter(prefix_col == prefix)
    return prefix
