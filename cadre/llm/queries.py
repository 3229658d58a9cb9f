"""Queries that run each operator with its standard settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2

from cadre.llm import bpe
from cadre.llm.divergence import audit_sources
from cadre.llm.documents import (
    DOCUMENTS_SCHEMA,
    KEY_COLUMNS,
    load_documents,
    load_labels,
    split_words,
)
from cadre.llm.execution import stage
from cadre.llm.fingerprints import fingerprint_documents
from cadre.llm.hard_negatives import load_embeddings, mine_hard_negatives
from cadre.llm.importance import classify_quality
from cadre.llm.lm_scoring import score_documents
from cadre.llm.minhash import MinHash
from cadre.llm.mixing import assign_cyclic_weights, mix_sources
from cadre.llm.near_dedup import group_near_duplicates
from cadre.llm.quality_rules import evaluate_with_fitted_bands
from cadre.llm.sharding import describe_shards, write_shards
from cadre.llm.substring_dedup import deduplicate_passages
from cadre.llm.token_counts import WordPieces, count_tokens
from cadre.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_rules,
    load_pages,
)
from cadre.sources.scratch import new_scratch_path, work_folder

SOURCE_WEIGHTS = (1, 2, 3)
SHARD_BYTES = 2**24
BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_PIECES_FILE = "piece_bpe_32k.model"
ANCHOR_SPACING = 50
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB reference implementations of some of the queries, used by the tests to verify results.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next_words AS passage
    FROM placed
    WINDOW next_words AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    )
    QUALIFY count(*) OVER next_words = 13
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counted AS (
    SELECT lang, source, term, count(doc)::HUGEINT + 5 AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang, source) AS p FROM counted
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n - 5) + 5 AS n FROM counted GROUP BY ALL)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT lang, a.source, b.source AS item
    FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT
    FROM shares JOIN lang_shares USING (lang, term) WHERE n > 5 AND p > q
)
SELECT *,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized source mixture."""
    docs = load_documents(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by 13-gram deduplication and hash the rest."""
    deduplicated = deduplicate_passages(load_documents(spark, data_dir), window=13)
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    docs = load_documents(spark, data_dir)
    return bpe.encode_documents(docs, codec, outputs=["packed_ids", "decoded"]).select(
        "doc_id",
        expr(f"length(packed_ids) div {bpe.PACKED_ID_DTYPE.itemsize}").alias(
            "n_tokens"
        ),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    minhash = MinHash(shingle_words=3, min_percent=85)
    return group_near_duplicates(load_documents(spark, data_dir), minhash).drop(
        *KEY_COLUMNS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of up to 16 MiB of text to shared storage and return each document's shard."""
    path = new_scratch_path(spark, "shards")
    write_shards(load_documents(spark, data_dir), path, SHARD_BYTES)
    sharded_docs = spark.read.schema(f"{DOCUMENTS_SCHEMA}, shard string").parquet(path)
    return describe_shards(sharded_docs, SHARD_BYTES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document."""
    return fingerprint_documents(load_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy word-piece tokenization."""
    word_pieces = WordPieces.from_sentencepiece(
        resolve_tokenizer_path(WORD_PIECES_FILE)
    )
    return count_tokens(load_documents(spark, data_dir), word_pieces)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance weight towards those labelled good, and whether it is drawn."""
    docs = load_documents(spark, data_dir)
    labels = load_labels(spark, data_dir)
    return classify_quality(docs, labels).drop(*KEY_COLUMNS)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's loss under a model of those labelled good, less that under one of all."""
    positive_labels = load_labels(spark, data_dir).filter("quality = 1")
    return score_documents(load_documents(spark, data_dir), positive_labels)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against corpus-fitted bands."""
    return evaluate_with_fitted_bands(load_documents(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of five positives, using every 50th ID as an anchor."""
    is_anchor = col("vec_id") % ANCHOR_SPACING == 0
    return mine_hard_negatives(load_embeddings(spark, data_dir), is_anchor)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule, falling back to a tree model trained on rule-labelled pages."""
    pages = load_pages(spark, data_dir)
    with work_folder(spark) as work_dir:
        model = fit_url_model(label_by_rules(pages, URL_RULES), folder=work_dir)
        return stage(classify_urls(pages, URL_RULES, model))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its most distinctive terms."""
    return audit_sources(load_documents(spark, data_dir))
