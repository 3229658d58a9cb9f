"""Schemas and loaders for the document and label tables, plus shared column expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from cadre.functions.expressions import ColumnOrName
from cadre.llm.execution import broadcast_if_small
from cadre.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for matching results back to documents: a non-null id and a text hash. The hash only
# needs to distinguish rows with the same id.
KEY_COLUMNS = ["id", "version"]
NULL_ID = 2**63 - 1


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``labels`` table, where ``quality`` is 1 for good documents and 0 for bad ones."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace, in order and without normalization."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName = "text") -> Column:
    """Return the number of words in a text."""
    return size(split_words(text)).cast("long")


def select_with_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select each document's ``KEY_COLUMNS``, followed by ``columns``."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id"),
        F.hash(text_or_empty()).alias("version"),
        *columns,
    )


def row_as_struct() -> Column:
    """Pack all input columns into a ``doc`` struct to avoid column name collisions."""
    return struct("*").alias("doc")


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``doc`` struct with its text replaced, and recompute ``n_chars`` if present."""
    docs = df.select(col("doc").withField("text", text).alias("doc")).select("doc.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def mark_target(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and an ``in_target`` flag that is true for ids in ``target_ids``."""
    target_flags = broadcast_if_small(
        target_ids.select("doc_id", lit(True).alias("mark")).distinct()
    )
    joined = docs.select("doc_id", "text").join(target_flags, "doc_id", "left")
    return joined.select("doc_id", "text", col("mark").isNotNull().alias("in_target"))
