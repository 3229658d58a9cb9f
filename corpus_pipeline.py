"""Convert raw documents to training tokens: filter, deduplicate (two passes), mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. All but the last return exactly the columns of ``documents``. Every stage returns empty
output for empty input and processes long texts in full. Documents are never dropped because of
nulls in ``doc_id``, ``lang``, ``source`` or ``n_chars``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cadre.llm import bpe
from cadre.llm.documents import DOCUMENT_COLUMNS, load_documents, load_labels
from cadre.llm.execution import stage
from cadre.llm.importance import classify_quality, filter_sampled_documents
from cadre.llm.minhash import MinHash
from cadre.llm.mixing import assign_cyclic_weights, mix_sources
from cadre.llm.near_dedup import drop_near_duplicates
from cadre.llm.queries import BYTE_BPE_FILE, SOURCE_WEIGHTS, resolve_tokenizer_path
from cadre.llm.substring_dedup import drop_repeated_passages
from cadre.session import create_session
from cadre.sources.scratch import staging_in, work_folder
from cadre.sources.tables import write_table


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, share: float | None = None
) -> DataFrame:
    """Filter documents by importance resampling towards the high-quality examples in ``labels``.

    ``share`` is the sampling fraction and defaults to the fraction of positive labels. Texts with
    no words are dropped. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_sampled_documents(
        docs, classify_quality(docs, load_labels(spark, sf_dir), share=share)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles.

    Texts with no words are kept. Duplicate rows are collapsed into one.
    """
    minhash = MinHash(shingle_words=5, min_percent=80)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), minhash)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id.

    A document is dropped if all its words are removed. Null texts, empty texts and duplicate rows
    are kept.
    """
    return drop_repeated_passages(docs.select(*DOCUMENT_COLUMNS), window=50)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, with source weights cycling through 1, 2 and 3.

    A document appears once each time it is sampled, with its original id and only the sampled
    words. Texts with no words are dropped. Duplicate rows are sampled independently.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null and empty texts produce no tokens.
    """
    encoded = bpe.encode_documents(
        docs, bpe.BytePairCodec(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, share: float | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    ``share`` is passed to the quality filter. Intermediate tables are deleted afterwards.
    """
    (_, quality_filter), *remaining_stages = STAGES
    with work_folder(spark) as work_dir:
        with staging_in(work_dir):
            docs = quality_filter(spark, load_documents(spark, sf_dir), sf_dir, share)
            for _, transform in remaining_stages:
                docs = transform(spark, stage(docs), sf_dir)
        return stage(docs)


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets the table tokens"
    )
    parser.add_argument(
        "--share", type=float, help="how much the quality stage keeps, from 0 to 1"
    )
    args = parser.parse_args()
    tokens = run(create_session("corpus-pipeline"), args.data_dir, args.share)
    write_table(tokens, args.output, "tokens")


if __name__ == "__main__":
    main()
