"""Vocabulary divergence between the sources of a language, and each source's distinctive terms.

A *term* is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A *group* is a
(language, source) pair. A language's *vocabulary* is the terms that meet a minimum document
frequency. Each group, and the language as a whole, assigns every vocabulary term a smoothed
fixed-point probability (its *share*):

    1 + floor(PROBABILITY_SCALE * (count + smoothing) / (total count + smoothing * vocabulary size))

All arithmetic uses integers, so results are exact and deterministic.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cadre.llm import arrays
from cadre.llm.execution import (
    BATCH_BYTES,
    Columns,
    broadcast_if_small,
    map_batches,
    stage,
)
from cadre.llm.words import WordBatch
from cadre.session import get_shuffle_partitions
from cadre.sources.scratch import work_folder

PROBABILITY_SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]
_TERM_KEY_FIELDS = dict.fromkeys([*_GROUP_COLUMNS, "term"], pa.string())
_TERM_COUNT_FIELDS = _TERM_KEY_FIELDS | {"count": pa.int64(), "documents": pa.int64()}
_SKYBAND_FIELDS = _TERM_KEY_FIELDS | dict.fromkeys(
    ["count", "lang_count", "value"], pa.int64()
)
_DISTANCE_SCHEMA = pa.schema(
    dict.fromkeys([*_GROUP_COLUMNS, "item"], pa.string()) | {"value": pa.int64()}
)
# Lowercases ASCII letters and maps other ASCII bytes to spaces, so splitting into words yields terms.
_TERM_BYTE_LOOKUP = np.frombuffer(
    re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)
_TERM_BATCH_SIZE = 256


@dataclass(frozen=True)
class AuditConfig:
    """Configuration for the source vocabulary audit.

    Attributes:
        min_documents: Minimum document frequency for a term to enter a language's vocabulary.
        smoothing: Pseudocount added to every vocabulary term.
        top_terms: Number of terms to report per group.
        tile_terms: Approximate maximum number of terms per tile. Does not affect results.
        tile_sources: Approximate maximum number of sources on each side of a tile. Does not
            affect results.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    tile_terms: int = 4_096
    tile_sources: int = 128

    def __post_init__(self):
        if min(vars(self).values()) < 1:
            raise ValueError(f"Not a usable setting: {self}")


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compute pairwise source distances and each source's most over-represented terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    "pair", the item is another source of the language and the value is the L1 distance between
    their term distributions. Where it is "term", the item is one of the group's top terms and the
    value is its probability in the group minus that in the language. Ranks start at 1 per group
    and part, ordered by descending value and then by the item's UTF-8 bytes.

    A null text, language or source is treated as empty, and texts are not truncated. A group with
    no terms still gets pair rows, whose value is 0 if the vocabulary is empty. Duplicate rows count
    as separate documents. Ids and other columns are ignored, and empty input gives an empty result.
    """
    docs = docs.select(*_GROUP_COLUMNS, "text").fillna("")
    with work_folder(docs.sparkSession) as work_dir:
        counts = stage(_count_vocabulary_terms(docs, config), work_dir)
        groups = stage(_compute_group_totals(docs, counts), work_dir)
        term_probs = counts.join(broadcast_if_small(groups), _GROUP_COLUMNS).withColumn(
            "share", _smoothed_probability("count", "total", config)
        )
        pairs = _rank_within_groups(
            _compute_pairwise_distances(term_probs, groups, config), "pair"
        )
        terms = _rank_within_groups(_find_candidate_terms(term_probs, config), "term")
        return stage(pairs.union(terms.where(col("rank") <= config.top_terms)))


def compute_skyband(terms: DataFrame, k: int) -> DataFrame:
    """Return the k-skyband of each partition and group: terms dominated by fewer than ``k`` others.

    A term dominates another if its ``count`` is no lower, its ``lang_count`` is no higher, and it
    sorts earlier by UTF-8 bytes. It then ranks higher even if rounding ties their values, so a term
    with ``k`` dominators in any subset cannot be in the overall top ``k``.
    """
    sorted_terms = terms.select(*_SKYBAND_FIELDS).sortWithinPartitions(
        *_GROUP_COLUMNS, "term"
    )
    return map_batches(sorted_terms, partial(_scan_skyband, k=k), _SKYBAND_FIELDS)


def term_bucket_count(config: AuditConfig, tasks: int) -> Column:
    """Return the number of term buckets for a language, given its ``vocabulary`` and ``sources``.

    Even a small vocabulary gets one bucket per task, so a large language is not skewed onto a
    single task. However, each bucket emits a row per source pair, so parallelism is capped to keep
    four terms per bucket for each source in a block. This keeps the output smaller than the input.
    """
    min_buckets = ceil(col("vocabulary") / config.tile_terms)
    max_useful_buckets = expr(
        f"vocabulary div (4 * least(sources, {config.tile_sources}))"
    )
    return greatest(min_buckets, least(max_useful_buckets, lit(tasks)), lit(1))


def _count_vocabulary_terms(docs: DataFrame, config: AuditConfig) -> DataFrame:
    """Return each vocabulary term's ``count`` per group that contains it, and its ``lang_count``.

    Counts are pre-aggregated map-side and shuffled once by term, so large sources cause no skew.
    """
    term_window = Window.partitionBy("term", "lang")
    return (
        map_batches(docs, _count_terms, _TERM_COUNT_FIELDS)
        .repartition("term", "lang")
        .groupBy("term", *_GROUP_COLUMNS)
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("lang_documents", F.sum("documents").over(term_window))
        .where(col("lang_documents") >= config.min_documents)
        .select(*_GROUP_COLUMNS, "term", "count", "lang_count")
    )


def _compute_group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's ``total`` with its language's ``lang_total``, ``vocabulary`` and ``sources``."""
    totals = counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
    groups = (
        docs.select(*_GROUP_COLUMNS).distinct().join(totals, _GROUP_COLUMNS, "left")
    )
    lang_totals = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), count("*").alias("sources")
    )
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    return groups.join(lang_totals.join(vocab_sizes, "lang", "left"), "lang").fillna(0)


def _smoothed_probability(
    count_sql: str, total_sql: str, config: AuditConfig
) -> Column:
    numerator = f"cast({count_sql} + {config.smoothing} as decimal(20, 0))"
    denominator = f"greatest({total_sql} + {config.smoothing} * vocabulary, 1)"
    return expr(f"1 + {numerator} * {PROBABILITY_SCALE} div {denominator}")


def _rank_within_groups(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _find_candidate_terms(term_probs: DataFrame, config: AuditConfig) -> DataFrame:
    """Return each group's skyband of over-represented terms by merging per-partition skybands."""
    excess = col("share") - _smoothed_probability("lang_count", "lang_total", config)
    skybands = compute_skyband(
        term_probs.withColumn("value", excess).where("value > 0"), config.top_terms
    )
    return compute_skyband(
        skybands.repartition(*_GROUP_COLUMNS), config.top_terms
    ).withColumnRenamed("term", "item")


def _compute_pairwise_distances(
    term_probs: DataFrame, groups: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute the L1 distance between every pair of sources in a language.

    A tile covers one term bucket and two source blocks. Its input is sparse: each group sends only
    its observed terms, plus one null-term row with the default probability for unseen terms.
    """
    num_buckets = term_bucket_count(
        config, get_shuffle_partitions(term_probs.sparkSession)
    )
    num_blocks = ceil(col("sources") / config.tile_sources)
    observed = term_probs.withColumn("bucket", pmod(xxhash64("term"), num_buckets))
    defaults = groups.withColumn(
        "share", _smoothed_probability("0L", "total", config)
    ).withColumn("bucket", explode(sequence(lit(0), num_buckets - 1)))
    return (
        observed.unionByName(defaults, allowMissingColumns=True)
        .where("sources > 1")
        .withColumn("block", pmod(xxhash64("source"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            *_GROUP_COLUMNS,
            "bucket",
            "low",
            "high",
            "block",
            "partner",
            "term",
            "share",
            "vocabulary",
        )
        .groupBy("lang", "bucket", "low", "high")
        .applyInArrow(_compute_tile_distances, from_arrow_schema(_DISTANCE_SCHEMA))
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one bucket's partial distances between two source blocks, in both directions.

    Bucket 0 contributes a baseline that treats the whole vocabulary as unseen in both sources.
    Each bucket then adds a correction for its own terms.
    """
    source_ids = _dictionary_encode(tile["source"])
    term_ids = _dictionary_encode(tile["term"])
    probs = tile["share"].to_numpy()
    is_default = term_ids < 0
    groups = tile.filter(is_default).take(np.argsort(source_ids[is_default]))
    default_probs, blocks, partners = (
        groups[name].to_numpy() for name in ("share", "block", "partner")
    )
    matrix = np.repeat(default_probs[:, None], term_ids.max() + 1, axis=1)
    matrix[source_ids[~is_default], term_ids[~is_default]] = probs[~is_default]
    (first_row,) = groups[:1].to_pylist()
    default_weight = (
        first_row["vocabulary"] if first_row["bucket"] == 0 else 0
    ) - matrix.shape[1]

    pair_mask = (partners[:, None] == blocks) & ~np.eye(len(groups), dtype=bool)
    left, right = np.nonzero(pair_mask)
    observed_distances = [
        np.abs(matrix[mask] - row).sum(axis=1) for row, mask in zip(matrix, pair_mask)
    ]
    distances = np.concatenate(observed_distances) + default_weight * np.abs(
        default_probs[left] - default_probs[right]
    )
    key_arrays = *groups.select(_GROUP_COLUMNS).take(left).columns, groups[
        "source"
    ].take(right)
    return pa.table([*key_arrays, distances], schema=_DISTANCE_SCHEMA)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield term and document frequencies for each batch, by group and term."""
    for batch in arrays.split_batches(batches, BATCH_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
        texts = arrays.text_bytes(batch["text"])
        _, offsets, data = texts.buffers()
        normalized = pa.py_buffer(_TERM_BYTE_LOOKUP[np.frombuffer(data, np.uint8)])
        words = WordBatch(
            pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
        )
        terms = words.strings().dictionary_encode()
        packed_keys = terms.indices.to_numpy().astype(
            np.int64
        ) << 32 | arrays.sizes_to_segment_ids(words.counts)
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        term_ids, row_ids = packed_keys >> 32, packed_keys & (2**32 - 1)
        runs = arrays.find_run_offsets(
            term_ids,
            arrays.sizes_to_segment_ids(np.diff(_find_group_offsets(batch)))[row_ids],
        )
        yield {
            **{name: batch[name].take(row_ids[runs[:-1]]) for name in _GROUP_COLUMNS},
            "term": terms.dictionary.cast(pa.binary())
            .view(pa.string())
            .take(term_ids[runs[:-1]]),
            "count": arrays.segment_sums(counts, runs),
            "documents": np.diff(runs),
        }


def _scan_skyband(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Filter sorted terms in one pass, keeping only the current group's skyband in memory.

    A term's dominators always precede it, and if it has ``k`` of them, it has ``k`` in the skyband.
    """
    group, skyband = None, None
    for batch in batches:
        points = np.stack([batch["count"].to_numpy(), -batch["lang_count"].to_numpy()])
        in_skyband = np.zeros(len(batch), bool)
        for group_start, group_end in pairwise(_find_group_offsets(batch).tolist()):
            if group != (
                group := [batch[name][group_start].as_py() for name in _GROUP_COLUMNS]
            ):
                skyband = points[:, :0]
            for start in range(group_start, group_end, _TERM_BATCH_SIZE):
                rows = slice(start, min(start + _TERM_BATCH_SIZE, group_end))
                chunk = points[:, rows]
                num_dominators = _weakly_dominates(skyband, chunk).sum(
                    axis=1
                ) + np.tril(_weakly_dominates(chunk, chunk), -1).sum(1)
                in_skyband[rows] = num_dominators < k
                skyband = np.hstack([skyband, chunk[:, in_skyband[rows]]])
        yield dict(zip(batch.schema.names, batch.filter(in_skyband).columns))


def _weakly_dominates(candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if candidate ``j`` >= point ``i`` in both coordinates."""
    return (candidates[0] >= points[0][:, None]) & (candidates[1] >= points[1][:, None])


def _find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.find_run_offsets(
        *(_dictionary_encode(batch[name]) for name in _GROUP_COLUMNS)
    )


def _dictionary_encode(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return zero-based dictionary indices for a column, with -1 for nulls."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.dictionary_encode().indices.fill_null(-1).to_numpy()
