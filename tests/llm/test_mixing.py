"""Tests that source mixing meets its targets, reports usage accurately, and is deterministic."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from cadre.llm import queries
from cadre.llm.documents import select_with_key, load_documents
from cadre.llm.mixing import MixtureConfig, assign_cyclic_weights, mix_sources, permute
from cadre.session import SHUFFLE_PARTITIONS_KEY, settings
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    documents,
    spark_hash,
    words,
)
from tests.support import assert_same_rows

RECIPE = MixtureConfig(block_words=8, shard_blocks=250)
# Listed in sort order, so the cyclic weights are 1, 2, 3, 1 and 2.
SOURCE_SIZES = {"Z": 8_003, "a": 100, "b": 1_000, "é": 0, None: 897}
# "a" hits the epoch cap first, then "b" and null after redistribution; "Z" fills the remainder.
TARGETS = {"Z": 4_009, "a": 300, "b": 3_000, "é": 0, None: 2_691}


def make_corpus_rows():
    """Build rows in which each word encodes its document ID and position."""
    rows = []
    for source, size in SOURCE_SIZES.items():
        for length in [37] * (size // 37) + [size % 37]:
            text = "\n".join(f"{len(rows)}:{position}" for position in range(length))
            rows.append((len(rows), text, source))
    return rows


@pytest.fixture(scope="module")
def mixture(spark):
    docs = documents(spark, make_corpus_rows())
    return mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE)


def test_sources_meet_target_word_counts(mixture):
    usage = mixture.usage().collect()
    sampled_counts = Counter()
    assert sort_rows((r.doc_id, r.size) for r in usage) == sort_rows(
        (n, len(words(t))) for n, t, _ in make_corpus_rows()
    )
    for row in usage:
        sampled_counts[row.source] += row.taken
        assert row.source_size == SOURCE_SIZES[row.source]
        assert row.target == pytest.approx(TARGETS[row.source])
        assert row.taken <= row.size if row.source == "Z" else row.taken == 3 * row.size
    assert dict(sampled_counts) == TARGETS


def test_blocks_and_documents_match_reported_usage(mixture):
    blocks = mixture.blocks().orderBy("slot").collect()
    assert [(b.shard, b.slot) for b in blocks] == [
        (n // 250, n) for n in range(len(blocks))
    ]
    assert max(len(block.words) for block in blocks) == 8
    assert sum(len(block.words) < 8 for block in blocks) == 7
    block_word_counts = Counter(word for block in blocks for word in block.words)
    sampled_counts = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert sampled_counts == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )
    sampled_df = mixture.documents()
    assert sampled_df.columns == mixture.docs.columns
    rows = sampled_df.collect()
    original_texts = {doc_id: text for doc_id, text, _ in make_corpus_rows()}
    assert (
        Counter(word for row in rows for word in words(row.text)) == block_word_counts
    )
    assert all(
        row.text == original_texts[row.doc_id] for row in rows if row.source != "Z"
    )
    assert all(row.n_chars == len(row.text) for row in rows)

    blocks_per_shard = Counter(
        block.shard for block in blocks if block.source == "Z" and block.shard < 5
    )
    assert len(set(blocks_per_shard.values())) > 1
    assert all(75 <= count <= 125 for count in blocks_per_shard.values())


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}, {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(weights.values())
        )
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def swap_or_not_shuffle(items, key):
    """Permute the items by applying the swap-or-not shuffle to all indices at once."""
    indices = range(len(items))
    for step in range(1, 49 if items else 0):
        pairs = [(i, (spark_hash("qi", key, step) - i) % len(items)) for i in indices]
        indices = [pair[spark_hash("qiq", key, step, max(pair)) < 0] for pair in pairs]
    return [items[i] for i in indices]


def test_query_matches_word_level_reference(spark, tables_root):
    data_dir = str(tables_root / "sf0.01")
    rows = select_with_key(load_documents(spark, data_dir), "text", "source").collect()
    streams = {row.source: [] for row in rows}
    sampled_counts = Counter()
    for row in sorted(rows, key=lambda row: spark_hash("qii", row.id, row.version, 0)):
        streams[row.source] += [row.id] * len(words(row.text))
    sizes = {source: len(doc_ids) for source, doc_ids in streams.items()}
    targets = compute_redistributed_targets(sizes)
    for source, doc_ids in streams.items():
        *blocks, remainder = (
            doc_ids[offset : offset + 1_024]
            for offset in range(0, len(doc_ids) + 1, 1_024)
        )
        source_hash = spark_hash("si", source, source is None)
        sampled_ids = []
        for epoch in range(3):
            sampled_ids += (
                sum(
                    swap_or_not_shuffle(
                        blocks, spark_hash("qqi", source_hash, epoch, 0)
                    ),
                    [],
                )
                + remainder
            )
        sampled_counts.update(sampled_ids[: int(targets[source] + Fraction(1, 2))])

    expected = [
        (
            doc_id,
            len(words(text)),
            sizes[source],
            float(targets[source]),
            sampled_counts[doc_id],
            source,
        )
        for doc_id, _, text, source in rows
    ]
    assert_same_rows(queries.source_mix(spark, data_dir), expected)
    assert compute_redistributed_targets(SOURCE_SIZES) == TARGETS


def test_result_is_independent_of_partitioning(spark, mixture):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        docs = documents(spark, reversed(make_corpus_rows()), partitions=2)
        repartitioned = mix_sources(
            docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE
        )
    assert sort_rows(repartitioned.pieces.collect()) == sort_rows(
        mixture.pieces.collect()
    )


def test_handles_edge_case_rows_and_unweighted_source(spark):
    rows = [
        *((n, text, None) for n, text in make_edge_case_rows()),
        (7, "not weighed", ""),
    ]
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("absent", 9.0)], "source string, weight double"
    )
    result = mix_sources(
        documents(spark, rows), weights_df, MixtureConfig(share=5, max_epochs=2)
    )
    expected = [
        (n, len(words(t)), 2 * len(words(t)) * (source is None))
        for n, t, source in rows
    ]
    assert sort_rows(
        result.usage().select("doc_id", "size", "taken").collect()
    ) == sort_rows(expected)
    expected_docs = [(n, text) for n, text in make_edge_case_rows() if words(text)] * 2
    assert sort_rows(
        result.documents().select("doc_id", "text").collect()
    ) == sort_rows(expected_docs)


def test_permute_is_a_keyed_bijection_for_any_size(spark):
    sizes_df = spark.createDataFrame([(1,), (2,), (97,), (256,)], "size bigint")
    indices_df = sizes_df.withColumn(
        "index", explode(sequence(lit(0), col("size") - 1))
    )
    rows = indices_df.select(
        "*", *(permute("index", "size", lit(key)) for key in (1, 2))
    ).collect()
    assert sort_rows((r[0], r[2]) for r in rows) == sort_rows(r[:2] for r in rows)
    assert sum(row[2] in (row[1], row[3]) for row in rows) < 20


def test_empty_input(spark):
    docs = documents(spark, [])
    result = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert result.usage().collect() == result.blocks().collect() == []
