"""Pair each document with the next one by id, shuffling the texts only once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, rank, row_number, struct

from cadre.llm.documents import KEY_COLUMNS, NULL_ID, select_with_key, text_or_empty
from cadre.llm.execution import broadcast_if_small, stage
from cadre.operators.ranking import with_distributed_rank

# A block groups ids that differ only in their five low bits. Rows with a null id may be numerous,
# so they are further partitioned by version.
_BLOCK_KEY_SQL = (
    f"struct(shiftright(id, 5), if(id = {NULL_ID}, shiftright(version, 16), -32768))"
)


def with_next_document(docs: DataFrame, work_dir: str) -> DataFrame:
    """Return one row per distinct key, with ``doc_id``, ``text``, ``copies`` and ``next``.

    ``copies`` is the key's row count. ``next`` holds the following document's ``KEY_COLUMNS`` and
    text, wrapping around from last to first. Null ids sort last, ties on id are broken by version,
    and null texts become empty strings. Intermediate tables are staged in ``work_dir``.

    Each block gets a copy of the next block's first document, so the window can be partitioned by
    block. Only the block keys need a global sort.
    """
    texts = select_with_key(docs, "doc_id", text_or_empty().alias("text"))
    block_docs = texts.withColumns(
        {"block": expr(_BLOCK_KEY_SQL), "borrowed": lit(False)}
    )
    first_keys = block_docs.groupBy("block").agg(
        F.min(struct(*KEY_COLUMNS)).alias("first")
    )
    ranked_blocks = with_distributed_rank(first_keys, ["block"])
    next_block_ranks = ranked_blocks.select(
        "block", (col("place") % max(ranked_blocks.count(), 1) + 1).alias("place")
    )
    boundary_keys = stage(
        ranked_blocks.select("place", "first.*")
        .join(next_block_ranks, "place")
        .drop("place"),
        work_dir,
    )
    boundary_docs = texts.join(
        broadcast_if_small(boundary_keys), KEY_COLUMNS
    ).withColumn("borrowed", lit(True))

    window = Window.partitionBy("block").orderBy("borrowed", *KEY_COLUMNS)
    sort_key = struct("borrowed", *KEY_COLUMNS)
    window_cols = {
        "copies": row_number().over(window) - rank().over(window) + 1,
        "next": lead(struct(*KEY_COLUMNS, "text")).over(window),
        "is_last_copy": lead(sort_key).over(window) != sort_key,
    }
    paired = block_docs.unionByName(boundary_docs).withColumns(window_cols)
    return paired.filter("is_last_copy and not borrowed").select(
        *texts.columns, "copies", "next"
    )
