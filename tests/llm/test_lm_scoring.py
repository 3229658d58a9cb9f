"""Check losses against dictionary-based reference implementations of both bigram models."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cadre.llm import lm_scoring
from cadre.llm.documents import load_documents, load_labels
from cadre.llm.lm_scoring import BigramConfig, score_documents
from cadre.session import settings
from tests.llm.support import make_edge_case_rows, documents, generate_text, words


def brute_force_scores(rows, target_ids, config):
    word_counts = Counter(
        word for n, text in rows if n in target_ids for word in words(text)
    )
    vocab = {word for word, count in word_counts.items() if count >= config.min_count}
    sentences = [
        [w if w in vocab else 0 for w in words(text)] + [None] for _, text in rows
    ]
    ngrams = [[*tokens, *zip([None, *tokens], tokens)] for tokens in sentences]

    def compute_loss(tokens, train_indices, scale):
        ngram_counts = Counter(ngram for i in train_indices for ngram in ngrams[i])
        discounted_mass = Counter()
        for ngram, count in ngram_counts.items():
            if isinstance(ngram, tuple):
                discounted_mass[ngram[0]] += min(scale * count, config.discount)
        total = scale * sum(len(sentences[i]) for i in train_indices) + len(vocab) + 2

        def bigram_prob(prev_word, word):
            backoff_mass = (
                (discounted_mass[prev_word] + 1)
                * (scale * ngram_counts[word] + 1)
                / total
            )
            discounted_count = max(
                scale * ngram_counts[prev_word, word] - config.discount, 0
            )
            return (discounted_count + backoff_mass) / (
                scale * ngram_counts[prev_word] + 1
            )

        assert sum(
            bigram_prob(tokens[0], word) for word in (*vocab, 0, None)
        ) == pytest.approx(1)
        return -sum(map(math.log2, map(bigram_prob, [None, *tokens], tokens))) / len(
            tokens
        )

    target_indices = [i for i, (doc_id, _) in enumerate(rows) if doc_id in target_ids]
    target_fraction = sum(len(sentences[i]) for i in target_indices) / sum(
        map(len, sentences)
    )
    for doc_index, ((doc_id, _), tokens) in enumerate(zip(rows, sentences)):
        target_loss = compute_loss(tokens, set(target_indices) - {doc_index}, 1)
        background_loss = compute_loss(
            tokens, set(range(len(rows))) - {doc_index}, target_fraction
        )
        yield doc_id, len(
            tokens
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("target_ids", [(0, 99, 100, 200, 201, 999), ()])
def test_against_dictionaries(spark, monkeypatch, target_ids):
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_BUCKET", 500)
    rows = [
        *make_edge_case_rows(),
        *((200 + n, generate_text(n, 300)) for n in range(6)),
    ]
    target_df = spark.createDataFrame([(n,) for n in target_ids * 2], "doc_id bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = score_documents(documents(spark, rows), target_df).collect()
    expected = brute_force_scores(rows, target_ids, BigramConfig())
    sorted_results = (
        sorted(result, key=lambda row: repr(row[:2])) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-6)


@pytest.mark.parametrize("common_words, filter_cells", [(0, 1), (20, 16)])
def test_rare_and_common_words_are_scored_consistently(
    spark, monkeypatch, common_words, filter_cells
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_ROWS", common_words)
    # A filter this small produces false positives, which then miss in the lookup.
    monkeypatch.setattr(lm_scoring, "_FILTER_CELLS", filter_cells)
    test_against_dictionaries(spark, monkeypatch, (0, 99, 100, 200, 201, 999))


def test_vocabulary_over_a_million_words_has_no_collisions(spark):
    vocab_size, words_per_doc = 1_050_000, 50_000
    starts = range(0, vocab_size, words_per_doc)
    texts = [
        " ".join(f"{n:x}" for n in range(start, start + words_per_doc))
        for start in starts
    ]
    docs = documents(spark, enumerate(texts * 2))
    actual = score_documents(docs, docs).collect()

    # When a document is left out, its duplicate still contributes each word and bigram once.
    num_other_docs = 2 * len(texts) - 1
    discount = BigramConfig().discount
    total = num_other_docs * (words_per_doc + 1) + vocab_size + 2
    first_prob = (1 - discount + (1 + len(texts) * discount) * 2 / total) / (
        num_other_docs + 1
    )
    inner_prob = (1 - discount + (1 + discount) * 2 / total) / 2
    end_prob = (1 - discount + (1 + discount) * (num_other_docs + 1) / total) / 2
    expected_loss = -(
        math.log2(first_prob * end_prob) + (words_per_doc - 1) * math.log2(inner_prob)
    ) / (words_per_doc + 1)
    losses = [(row.target_loss, row.background_loss) for row in actual]
    assert losses == [pytest.approx((expected_loss, expected_loss), abs=1e-6)] * (
        num_other_docs + 1
    )


def test_held_out_good_documents_score_lower_than_bad_ones(spark, tables_root):
    tables_path = str(tables_root / "sf0.01")
    docs = load_documents(spark, tables_path)
    labels = load_labels(spark, tables_path)
    is_train = (col("doc_id") % 3 > 0) & (col("quality") == 1)
    scores = score_documents(docs, labels.filter(is_train))
    rows = scores.join(labels.filter(~is_train), "doc_id").collect()
    good_scores, bad_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.9 * len(
        good_scores
    ) * len(bad_scores)


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert score_documents(docs, docs).collect() == []


def test_duplicate_of_target_document_ranks_first(spark):
    docs = documents(
        spark,
        [*((n, generate_text(n, 300)) for n in range(40)), (40, generate_text(0, 300))],
    )
    best = score_documents(docs, docs.filter("doc_id < 10")).orderBy("score").first()
    assert best.doc_id == 40
