"""Test the FM-index and substring deduplication against brute-force reference implementations."""

import random
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadre import session
from cadre.llm import substring_dedup as operator
from cadre.llm.arrays import sizes_to_offsets
from cadre.llm.documents import NULL_ID
from cadre.llm.fm_index import FmIndex
from cadre.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from cadre.llm.substring_dedup import deduplicate_passages, drop_repeated_passages
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    documents,
    replace_random_words,
    generate_text,
    words,
)

PASSAGE = st.tuples(st.integers(0, 5), st.text("abc", min_size=1))
PASSAGES = st.lists(PASSAGE, min_size=1, max_size=30)


def brute_force_substring_dedup(rows, window):
    tokenized = [(NULL_ID if n is None else n, n, words(text)) for n, text in rows]
    min_rank_by_ngram = {}
    for rank, _, tokens in sorted(tokenized, key=lambda row: row[0]):
        for start in range(len(tokens) - window + 1):
            min_rank_by_ngram.setdefault(tuple(tokens[start : start + window]), rank)
    for rank, doc_id, tokens in tokenized:
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if min_rank_by_ngram[tuple(tokens[start : start + window])] < rank:
                removed[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(tokens), sum(removed), spans, [
            t for t, is_removed in zip(tokens, removed) if not is_removed
        ]


def collect_dedup_results(df):
    rows = df.collect()
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.spans], words(row.text)) for row in rows
    )


@settings(database=None, deadline=None)
@given(PASSAGES)
def test_matching_statistics_at_every_position(passages):
    doc_ids, texts = zip(*passages)
    sizes = [len(text) for text in texts]
    symbols = np.array([ord(letter) - ord("a") for letter in "".join(texts)])
    index = FmIndex(symbols, sizes_to_offsets(sizes), np.array(doc_ids))
    starts = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    ends = np.arange(len(symbols)) + 1

    def longest_match_length(doc_id, prefix):
        earlier_text = " ".join(
            text for other_id, text in passages if other_id < doc_id
        )
        return max(
            len(prefix) - i
            for i in range(len(prefix) + 1)
            if prefix[i:] in earlier_text
        )

    expected = [
        longest_match_length(n, text[: end + 1])
        for n, text in passages
        for end in range(len(text))
    ]
    actual = index.matching_statistics(symbols, starts, ends, np.repeat(doc_ids, sizes))
    assert actual.tolist() == expected


@pytest.mark.parametrize("window, crowd", [(1, 10), (7, 3), (13, 2_000), (50, 5)])
def test_dedup_matches_brute_force(spark, window, crowd):
    rng = random.Random(window)
    passage = generate_text(7, 60)
    rows = [
        *make_edge_case_rows(),
        (200, "la " * 500),
        (201, generate_text(103, 60)),
        (
            202,
            replace_random_words(generate_text(99, 30_000), 900, 0).replace(" ", "\n "),
        ),
        *(
            (300 + n, f"{generate_text(n, n)} {passage} {generate_text(-n - 50, 5)}")
            for n in range(30)
        ),
        *(
            (400 + n, " ".join(rng.choices("aA", k=rng.randrange(120))))
            for n in range(60)
        ),
    ]
    rng.shuffle(rows)
    # Small Arrow batches force many shards per task and routes that span batch boundaries.
    with session.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        result_df = deduplicate_passages(documents(spark, rows), window, crowd)
    assert collect_dedup_results(result_df) == sort_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_handles_heavily_duplicated_long_text_and_duplicate_ids(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        *((n, long_text) for n in range(4)),
        *(
            (None, f"{generate_text(n, 20)} {long_text[n : n + 200]}")
            for n in range(2, 200)
        ),
        *[(9, generate_text(2, 20))] * 200,
    ]
    result_df = deduplicate_passages(documents(spark, rows), window=13, crowd=3)
    assert collect_dedup_results(result_df) == sort_rows(
        brute_force_substring_dedup(rows, 13)
    )


def test_exact_duplicates_do_not_increase_passage_count(spark, monkeypatch):
    passage_counts = []
    original_shared_passages = operator._shared_passages

    def count_passages(*args):
        passages_df = original_shared_passages(*args)
        passage_counts.append(passages_df.count())
        return passages_df

    monkeypatch.setattr(operator, "_shared_passages", count_passages)
    text = generate_text(1, 300)
    for copies in (3, 300):
        rows = [
            (5, text[:500]),
            (11, text),
            (None, text),
            *((10 + n, text) for n in range(copies)),
        ]
        rows += [
            (n, short_text) for n in range(10, 14) for short_text in (None, "too short")
        ]
        result_df = deduplicate_passages(documents(spark, rows), window=13)
        assert collect_dedup_results(result_df) == sort_rows(
            brute_force_substring_dedup(rows, 13)
        )
    count_with_few_copies, count_with_many_copies = passage_counts
    assert count_with_few_copies == count_with_many_copies > 0


def test_drop_repeated_passages_preserves_columns_and_whitespace(spark):
    rows = enumerate(
        ["a b c", " x\ta  b\nc\ny \n", "a b c", None, " ", "z a b c"], start=1
    )
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_passages(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(
        deduped_df.select("doc_id", "text", "n_chars", "cut").collect()
    ) == [
        (1, "a b c", 5, "other"),
        (2, " x\ty \n", 6, "other"),
        (4, None, None, "other"),
        (5, " ", 1, "other"),
        (6, "z ", 2, "other"),
    ]


def test_query_matches_reference_sql(spark, tables_root):
    connection = duckdb.connect()
    connection.read_parquet(str(tables_root / "sf0.001/documents.parquet")).create_view(
        "documents"
    )
    actual = substring_dedup(spark, str(tables_root / "sf0.001")).collect()
    assert sort_rows(actual) == sort_rows(
        connection.sql(SUBSTRING_DEDUP_SQL).fetchall()
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []
