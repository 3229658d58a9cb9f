"""Tests of the source divergence audit against Python and SQL references, using synthetic text."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from cadre.llm import queries
from cadre.llm.divergence import (
    AuditConfig,
    audit_sources,
    compute_skyband,
    term_bucket_count,
)
from cadre.session import settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
)
from tests.support import make_df, values

CANDIDATE_TERMS_SCHEMA = "lang string, source string, term string, count bigint, lang_count bigint, value bigint"


def make_corpus_df(spark, rows):
    df = make_df(spark, rows, "lang string, source string, text string").repartition(3)
    return df.selectExpr(
        "*",
        *(f"'other' as `{name}`" for name in [*CONFLICTING_COLUMNS, "item", "rank"]),
    )


def reference_divergence(rows, config):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        q = compute_distribution(sum(source_counts.values(), Counter()), vocabulary)
        distributions = {
            source: compute_distribution(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in distributions.items():
            other_sources = distributions.keys() - {source}
            distances = {
                other: sum(abs(p[t] - distributions[other][t]) for t in vocabulary)
                for other in other_sources
            }
            terms = {
                t: p[t] - q[t]
                for t in vocabulary
                if source_counts[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                for rank, item in enumerate(ranked, 1):
                    yield lang, source, part, item, scores[item], rank


def test_audit_matches_worked_example(spark):
    rows = [("en", "a", "X x,x y rare"), ("en", "b", "x1y"), ("en", "c", None)]
    assert values(
        audit_sources(make_corpus_df(spark, rows), AuditConfig(min_documents=2))
    ) == [
        ("en", "a", "pair", "b", 142_857_143, 1),
        ("en", "a", "pair", "c", 142_857_143, 2),
        ("en", "a", "term", "x", 8_928_571, 1),
        ("en", "b", "pair", "a", 142_857_143, 1),
        ("en", "b", "pair", "c", 0, 2),
        ("en", "b", "term", "y", 62_500_000, 1),
        ("en", "c", "pair", "a", 142_857_143, 1),
        ("en", "c", "pair", "b", 0, 2),
    ]


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(min_documents=3),
        AuditConfig(min_documents=2, top_terms=4, tile_terms=90, tile_sources=2),
    ],
    ids=["one block of sources", "many blocks"],
)
def test_audit_handles_edge_cases_and_skewed_source(spark, audit):
    rng = random.Random(2)
    sources = ["hot"] * 5 + [None, "", "é", "\uffff", "🙂", "Z"]
    languages = ["en", "pt", None]
    rows = [
        (rng.choice(languages), rng.choice(sources), generate_text(seed, 90))
        for seed in range(150)
    ]
    rows += [
        ("en", source, text)
        for source in ("hot", "hot", "odd")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [("en", "Z", "\uffff 🙂 a_b A[z`{@")] * 3 + [
        ("en", "hot", generate_text(0, 60_000))
    ]
    rows += [
        ("en", "silent", "123"),
        ("xx", "a", "once"),
        ("xx", "b", None),
        ("yy", "alone", "a"),
    ]
    actual = audit_sources(make_corpus_df(spark, rows), audit)
    assert sort_rows(actual.collect()) == sort_rows(reference_divergence(rows, audit))


@pytest.mark.parametrize(
    "rows", [[], [("en", "a", None), ("en", "b", "")]], ids=["empty", "blank"]
)
def test_audit_handles_input_without_terms(spark, rows):
    assert sort_rows(audit_sources(make_corpus_df(spark, rows)).collect()) == sort_rows(
        reference_divergence(rows, AuditConfig())
    )


def test_skyband_keeps_exactly_terms_with_fewer_than_k_dominators(spark):
    rng = random.Random(3)
    rows = [
        ("en", source, f"t{i}", rng.randrange(12), rng.randrange(12), 1)
        for source in "ab"
        for i in range(700)
    ]

    def dominates(other, row):
        return (
            other[1] == row[1]
            and other[2] < row[2]
            and other[3] >= row[3]
            and other[4] <= row[4]
        )

    expected = [row for row in rows if sum(dominates(other, row) for other in rows) < 3]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        actual = compute_skyband(
            make_df(spark, rows, CANDIDATE_TERMS_SCHEMA).repartition(1), k=3
        ).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert len(actual) < len(rows) / 5


@pytest.mark.parametrize(
    ("vocabulary", "sources", "buckets"),
    [
        (0, 2, 1),
        (4_000, 2, 200),
        (4_000, 50, 20),
        (4_000, 10**6, 7),
        (4_096_000, 50, 1_000),
    ],
)
def test_term_bucket_count_depends_on_vocabulary_and_source_pairs(
    spark, vocabulary, sources, buckets
):
    language_stats = make_df(
        spark, [(vocabulary, sources)], "vocabulary bigint, sources bigint"
    )
    assert (
        language_stats.select(term_bucket_count(AuditConfig(), tasks=200)).first()[0]
        == buckets
    )


def test_query_matches_reference_sql(spark, tables_root):
    connection = duckdb.connect()
    connection.read_parquet(str(tables_root / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    expected = connection.execute(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    actual = queries.source_divergence(spark, str(tables_root / "sf0.01"))
    assert sort_rows(actual.collect()) == sort_rows(expected) != []
    assert [dtype for _, dtype in actual.dtypes[-2:]] == ["bigint", "int"]
