"""Partition documents into size-bounded shards using extendible hashing, entirely in Spark SQL.

A shard is a hash bucket: all rows whose hashes share the same leading ``depth`` bits, its
``prefix``. Only buckets over the size limit are split, on the next bit, so the other shards remain
stable as the corpus grows. See Fagin, Nievergelt, Pippenger and Strong (1979).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    expr,
    length,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from cadre.llm.documents import text_or_empty, row_as_struct
from cadre.llm.execution import BROADCAST_ROWS, broadcast_if_small, stage
from cadre.session import get_shuffle_partitions
from cadre.sources.scratch import work_folder

_HASH_BITS = 63
# Number of additional prefix bits whose splits are resolved in each pass over the hashes.
_BITS_PER_PASS = 9


def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Build the shard directory, with one row per shard.

    The columns are ``depth``, ``prefix``, ``shard_rows``, ``shard_bytes`` and ``oversized``.

    A row's size is the UTF-8 byte length of its text, or zero if null. The hash covers both ID and
    text, so duplicate texts and null or duplicate IDs do not cause skew. A bucket that cannot be
    split (one long text, or a row and its exact duplicates) becomes its own shard, flagged
    ``oversized`` if it exceeds the limit. Empty buckets are omitted. Other input columns are ignored.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    with work_folder(docs.sparkSession) as work_dir:
        rows = stage(docs.select(_row_hash(), _text_byte_length()), work_dir)
        pending_prefixes = docs.sparkSession.range(1).select(
            col("id").alias("ancestor")
        )
        leaf_buckets = []
        for depth in range(0, _HASH_BITS, _BITS_PER_PASS):
            buckets = stage(
                _expand_buckets(rows, pending_prefixes, depth, max_bytes), work_dir
            )
            leaf_buckets.append(_select_leaf_buckets(buckets))
            buckets_to_split = buckets.filter(
                col("splits") & (col("depth") == depth + _BITS_PER_PASS)
            )
            pending_prefixes = buckets_to_split.select(col("prefix").alias("ancestor"))
            if pending_prefixes.isEmpty():
                break
        directory = reduce(DataFrame.union, leaf_buckets)
        return stage(directory.withColumn("oversized", col("shard_bytes") > max_bytes))


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``shard`` and that shard's directory columns.

    A shard is named ``s`` followed by its prefix in binary. Duplicate rows are preserved.
    """
    assigned = _with_shard(
        docs.select("doc_id", _row_hash(), _text_byte_length()),
        build_directory(docs, max_bytes),
    )
    return assigned.select("doc_id", "n_bytes", "shard", "bucket.*")


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Write one Parquet file per shard, with all input columns, to a new output folder.

    The output is partitioned as ``shard=<name>``. An existing ``shard`` column is overwritten.
    """
    assigned = _with_shard(
        docs.select(row_as_struct(), _row_hash()), build_directory(docs, max_bytes)
    )
    # Directory entries hold similar amounts of data, so round-robin assignment balances the tasks.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    repartitioned = assigned.repartitionById(
        n_partitions, (col("entry") % n_partitions).cast("int")
    )
    sorted_rows = repartitioned.sortWithinPartitions("shard", "hash")
    rows = sorted_rows.select(col("doc").withField("shard", col("shard")).alias("doc"))
    rows.select("doc.*").write.partitionBy("shard").parquet(path)


def describe_shards(sharded_docs: DataFrame, max_bytes: int) -> DataFrame:
    """Reconstruct the output of ``assign_shards`` from a table written by ``write_shards``."""
    rows = stage(sharded_docs.select("doc_id", _text_byte_length(), "shard"))
    directory = (
        rows.groupBy("shard")
        .agg(count("*").alias("shard_rows"), F.sum("n_bytes").alias("shard_bytes"))
        .select(
            "shard",
            (length("shard") - 1).alias("depth"),
            conv(translate("shard", "s", "0"), 2, 10).cast("long").alias("prefix"),
            "shard_rows",
            "shard_bytes",
            (col("shard_bytes") > max_bytes).alias("oversized"),
        )
    )
    with_shard_stats = rows.join(broadcast_if_small(directory), "shard")
    return with_shard_stats.select("doc_id", "n_bytes", *directory.columns)


def _row_hash() -> Column:
    full_hash = xxhash64(col("doc_id").cast("long"), text_or_empty())
    return shiftrightunsigned(full_hash, 64 - _HASH_BITS).alias("hash")


def _text_byte_length() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def _hash_prefix(hash_col: str, depth: Column | int) -> Column:
    return call_function("shiftright", col(hash_col), _HASH_BITS - lit(depth))


def _expand_buckets(
    rows: DataFrame, pending_prefixes: DataFrame, depth: int, max_bytes: int
) -> DataFrame:
    """Compute the sizes of the pending buckets at ``depth`` and their descendants in this pass."""
    max_depth = depth + _BITS_PER_PASS
    return (
        rows.groupBy(_hash_prefix("hash", max_depth))
        .agg(
            count("*").alias("rows"),
            F.sum("n_bytes").alias("bytes"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        .join(
            pending_prefixes, _hash_prefix("low", depth) == col("ancestor"), "left_semi"
        )
        .withColumn("depth", explode(sequence(lit(depth), lit(max_depth))))
        .groupBy("depth", _hash_prefix("low", col("depth")).alias("prefix"))
        .agg(
            F.sum("rows").alias("shard_rows"),
            F.sum("bytes").alias("shard_bytes"),
            ((F.sum("bytes") > max_bytes) & (F.min("low") != F.max("high"))).alias(
                "splits"
            ),
        )
    )


def _select_leaf_buckets(buckets: DataFrame) -> DataFrame:
    """Return the unsplit buckets that are either the root or a child of a split bucket."""
    unsplit = buckets.filter("not splits").drop("splits")
    children = buckets.filter("splits").selectExpr(
        "depth + 1 as depth", "explode(array(2 * prefix, 2 * prefix + 1)) as prefix"
    )
    return unsplit.join(children, ["depth", "prefix"], "left_semi").union(
        unsplit.filter("depth = 0")
    )


def _with_shard(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's ``bucket`` and ``shard``.

    The join key is the hash prefix at the minimum shard depth, and each directory entry lists the
    few shards under that prefix. Indexing at the maximum depth would double the directory's size
    whenever a single split added a level.
    """
    n_shards, min_depth = directory.agg(
        count("*"), coalesce(F.min("depth"), lit(0))
    ).first()
    entries = directory.groupBy(
        expr(f"shiftright(prefix, depth - {min_depth})").alias("entry")
    ).agg(collect_list(struct(*directory.columns)).alias("buckets"))
    matching_buckets = F.filter(
        "buckets",
        lambda bucket: _hash_prefix("hash", bucket["depth"]) == bucket["prefix"],
    )
    prefix_bits = lpad(F.bin("bucket.prefix"), col("bucket.depth"), "0")
    return (
        rows.withColumn("entry", _hash_prefix("hash", min_depth))
        .join(broadcast(entries) if n_shards <= BROADCAST_ROWS else entries, "entry")
        .withColumn("bucket", matching_buckets[0])
        .withColumn("shard", concat(lit("s"), prefix_bits))
    )
