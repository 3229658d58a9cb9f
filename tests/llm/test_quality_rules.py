"""Tests that text counts match a reference and that compression bands filter out non-prose."""

import base64
import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import zstandard

from cadre.llm.documents import load_documents, load_labels
from cadre.llm.quality_rules import QualityRules, fit_bands, evaluate_quality
from cadre.llm.queries import quality_rules
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    documents,
    replace_random_words,
    generate_text,
    words,
)


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def reference_compression_result(text, bands):
    """Return (ratio, n_chunks, n_repetitive_chunks, n_incompressible_chunks, kept) for a text."""

    def compression_ratio(data):
        return len(
            zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
        ) / len(data)

    def compare_to_band(data):
        shorter, longer = next(
            pair for pair in pairwise(bands) if pair[1][0] >= len(data)
        )
        fraction = math.log(len(data) / shorter[0]) / math.log(longer[0] / shorter[0])
        low, high = (
            shorter[bound] + fraction * (longer[bound] - shorter[bound])
            for bound in (1, 2)
        )
        return (compression_ratio(data) > high) - (compression_ratio(data) < low)

    data = text.encode()
    chunk_signs = [
        compare_to_band(data[: start + 1_024][-1_024:])
        for start in range(0, len(data), 1_024)
    ]
    within_bands = not compare_to_band(data) and sum(
        map(abs, chunk_signs)
    ) <= 0.34 * len(chunk_signs)
    is_kept = within_bands and not base_counts(text)[-1]
    return (
        compression_ratio(data),
        len(chunk_signs),
        chunk_signs.count(-1),
        chunk_signs.count(1),
        is_kept,
    )


def generate_incompressible_text(n_bytes):
    return " ".join(
        textwrap.wrap(
            base64.b64encode(random.Random(0).randbytes(n_bytes)).decode(), 60
        )
    )


def get_rejection_reasons(spark, texts, rules=QualityRules()):
    rows = (
        evaluate_quality(documents(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept == (row.reason is None) for row in rows)
    return [row.reason for row in rows]


def test_counts_match_reference_on_edge_case_rows(spark):
    texts = [
        "a b\n \n\n \na b\r\na b\na b",
        "#1 <é> a|b $%&*",
        "a b c a b c a b",
        "a b c",
        "a b c",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=200)]
    actual = evaluate_quality(documents(spark, rows)).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (n, *base_counts(text)) for n, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert {row.ratio for row in actual if row.doc_id in (0, 1)} == {None}


def test_keeps_prose_at_or_above_minimum_length(spark):
    lengths = (50, 120, 600, 5_000, 20_000)
    assert (
        get_rejection_reasons(spark, [generate_text(n, n) for n in (49, *lengths)])
        == ["too short"] + [None] * 5
    )


def test_rejects_repetitive_and_incompressible_texts(spark):
    template = " ".join(f"catalogue-entry-number-{number}" for number in range(200))
    texts = [
        template,
        generate_incompressible_text(6_000),
        f"{generate_text(1, 900)} {template}",
        "buy it now " * 30,
    ]
    expected = ["repetitive", "incompressible", "bad chunks", "repeated phrases"]
    assert get_rejection_reasons(spark, texts) == expected


def test_ratio_limits_depend_on_length():
    min_ratios, max_ratios = QualityRules().limits(np.array([0, 1_024, 2_048, 10**9]))
    assert np.allclose(min_ratios, [0.45, 0.30, 0.27, 0.17])
    assert np.allclose(max_ratios, [1.25, 0.80, 0.75, 0.62])


def test_last_chunk_is_aligned_to_end_of_text(spark):
    text = generate_text(1, 900)[:1_500] + "a" * 1_024
    (row,) = evaluate_quality(documents(spark, [(1, text)])).collect()
    assert (row.n_chunks, row.n_repetitive_chunks) == (3, 2)


def test_fitted_bands_reject_low_quality_documents_that_pass_base_rules(
    spark, tables_root
):
    data_dir = str(tables_root / "sf0.01")
    base_passed_df = quality_rules(spark, data_dir).filter("not base_failed")
    rows = base_passed_df.join(load_labels(spark, data_dir), "doc_id").collect()
    good_keep_rate, bad_keep_rate = (
        np.mean([row.kept for row in rows if row.quality == label]) for label in (1, 0)
    )
    assert good_keep_rate > 0.99 and bad_keep_rate < 0.5


def test_query_matches_reference_compression_results(spark, tables_root):
    data_dir = str(tables_root / "sf0.01")
    docs = load_documents(spark, data_dir)
    bands = fit_bands(docs).bands
    chunk_columns = "n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"
    actual = (
        quality_rules(spark, data_dir)
        .select("doc_id", "ratio", *chunk_columns, "kept")
        .collect()
    )
    expected = [
        (row.doc_id, *reference_compression_result(row.text, bands))
        for row in docs.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_fitted_bands_are_smooth_and_unaffected_by_duplicates(spark, tables_root):
    docs = load_documents(spark, str(tables_root / "sf0.1")).select("doc_id", "text")
    explode_expr = (
        "explode(sequence(1, if(length(text) > 40000, 20, 1 + doc_id % 2))) as copy"
    )
    duplicated_df = docs.selectExpr("*", explode_expr).selectExpr(
        "100 * doc_id + copy as doc_id", "text"
    )
    rules = fit_bands(docs)
    assert fit_bands(duplicated_df) == rules
    min_ratios, _ = rules.limits(2 ** np.arange(10, 20, 0.5))
    assert min_ratios[1:] == pytest.approx(min_ratios[:-1], abs=0.03) and all(
        np.diff(min_ratios) <= 0
    )


def test_large_near_duplicate_cluster_does_not_skew_fitted_bands(spark):
    prose_texts = [generate_text(n, 100 + 2 * n) for n in range(600)]
    padded_text = generate_text(0, 200).replace(" ", "!!!!! ")
    texts = [
        *prose_texts,
        *(replace_random_words(padded_text, 2, n) for n in range(400)),
    ]
    assert get_rejection_reasons(spark, [padded_text]) == [None]
    rules = fit_bands(documents(spark, enumerate(texts)))
    reasons = get_rejection_reasons(spark, texts, rules)
    assert reasons[:600].count(None) > 594 and set(reasons[600:]) == {"repetitive"}


def test_fitting_on_few_edge_case_rows_gives_same_results_as_defaults(spark):
    docs = documents(spark, make_edge_case_rows())
    default_df, fitted_df = (
        evaluate_quality(docs, rules) for rules in (QualityRules(), fit_bands(docs))
    )
    results = (
        sort_rows(df.select("doc_id", "reason").collect())
        for df in (default_df, fitted_df)
    )
    assert next(results) == next(results)


def test_empty_input(spark):
    assert fit_bands(documents(spark, [])) == QualityRules()
    assert evaluate_quality(documents(spark, [])).collect() == []
