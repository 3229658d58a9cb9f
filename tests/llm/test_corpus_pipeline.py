"""End-to-end tests of the corpus pipeline on a corpus with known data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from cadre.llm import bpe
from cadre.llm.documents import DOCUMENT_COLUMNS, LABELS_SCHEMA
from cadre.llm.execution import stage
from cadre.llm.queries import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    documents,
    replace_random_words,
    generate_text,
    words,
)

PASSAGE = generate_text(-1_000, 70)
SOURCES = ("a", "a", "a", "b", None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the test documents and labels, and return their directory.

    Ids 0-59 are clean, 60 is an exact duplicate, 61 is a near duplicate, 62 and 63 share a
    passage, and 64 onwards are low quality.
    """
    texts = [generate_text(seed, 200) for seed in range(60)]
    texts += [
        texts[0],
        replace_random_words(texts[1], 2, 0),
        *(f"{generate_text(seed, 200)} {PASSAGE}" for seed in (62, 63)),
    ]
    texts += [
        generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(64, 80)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, SOURCES[doc_id % 5]) for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(doc_id, int(doc_id < 64), 0) for doc_id in range(0, 80, 2)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, tables))
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        outputs.append(docs.collect())
    filtered, near_deduped, substring_deduped = (
        {row.doc_id: row.text for row in rows} for rows in outputs[:3]
    )
    assert set(filtered) == set(range(64))
    assert near_deduped == {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (60, 61)
    }
    assert substring_deduped == {**near_deduped, 63: f"{generate_text(63, 200)} "}

    words_per_source = Counter()
    for row in outputs[3]:
        words_per_source[row.source] += len(words(row.text))
    assert words_per_source == {"a": 2_078, "b": 4_157, None: 6_235}

    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    paths_before = set(scratch.iterdir())
    decoded = corpus_pipeline.run(spark, tables).select(
        "doc_id", bpe.decode("token_ids", codec)
    )
    assert sort_rows(decoded.collect()) == sort_rows(row[:2] for row in outputs[3])
    assert len(set(scratch.iterdir()) - paths_before) == 1


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tables, name, apply):
    rows = apply(spark, documents(spark, make_edge_case_rows()), tables).collect()
    id_counts = Counter(row.doc_id for row in rows)
    expected_blank_count, allowed_duplicate_counts = {
        "quality_classifier": (0, (0, 2)),
        "minhash_near_dedup": (3, (1,)),
        "substring_dedup": (3, (2,)),
        "source_mixing": (0, (2,)),
        "bpe_encoding": (3, (2,)),
    }[name]
    assert (
        id_counts[0] + id_counts[1] + id_counts[2] == expected_blank_count
        and id_counts[100] in allowed_duplicate_counts
        and id_counts[99] == 1
    )
    assert apply(spark, documents(spark, []), tables).collect() == []
