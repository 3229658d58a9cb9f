"""Mix sources to target weights in fixed-size word blocks, using only Spark SQL.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. Give each source one ticket per block needed to reach its target, then permute all tickets into
   the slots of the output shards. Per-shard source counts are therefore a multinomial sample
   conditioned on the totals. Independent sampling could miss a small source's target by a lot.
3. Map each source's slots, in order, through a per-epoch permutation of its blocks, so that blocks
   are sampled without replacement within an epoch.
4. Join slots to block contents on source and block index.

Only sizes and indices are shuffled. Text is joined in at the end, and only when needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nvl2,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cadre.functions.expressions import ColumnOrName, as_column
from cadre.llm.documents import (
    KEY_COLUMNS,
    select_with_key,
    row_as_struct,
    replace_text,
    word_count,
    split_words,
)
from cadre.llm.execution import broadcast_if_small, stage
from cadre.operators.ranking import with_distributed_rank
from cadre.session import get_shuffle_partitions
from cadre.sources.scratch import work_folder

_SHUFFLE_ROUNDS = 48
_TICKETS_PER_ROW = 1_024


@dataclass(frozen=True)
class MixtureConfig:
    """Size and output layout of a mixture.

    Attributes:
        share: Word count of the mixture, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a word can be sampled. A source's shortfall is
            redistributed to the other sources.
        block_words: Number of words per block.
        shard_blocks: Number of block slots per output shard.
        seed: Random seed for all ordering and sampling.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. In its DataFrames, ``stream`` is a hash that identifies the source.

    Attributes:
        docs: The input documents.
        placed: Each document's ``size`` and its word ``offset`` within its source.
        sources: Each source's ``source_size`` and ``target``.
        pieces: The word spans in each ``slot`` of a ``shard``: ``length`` words starting at word
            ``start`` of the document at ``offset``, in the source's ``epoch``.
    """

    docs: DataFrame
    placed: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words sampled from the row, including repeats.
        """
        sampled_counts = self.pieces.groupBy("stream", "offset", "size").agg(
            F.sum("length").alias("taken")
        )
        return (
            self.placed.join(sampled_counts, ["stream", "offset", "size"], "left")
            .join(broadcast_if_small(self.sources), "stream")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
        spans = self.pieces.groupBy(*KEY_COLUMNS, "stream", "offset").agg(
            collect_list(struct("shard", "slot", "start", "length")).alias("runs")
        )
        return (
            self._with_documents(spans)
            .withColumn("words", split_words("doc.text"))
            .select("doc.source", "doc.doc_id", "offset", "words", inline("runs"))
            .withColumn("words", F.slice("words", col("start") + 1, col("length")))
            .groupBy("shard", "slot", "source")
            .agg(
                array_sort(collect_list(struct("offset", "doc_id", "words"))).alias(
                    "parts"
                )
            )
            .withColumns(
                {"doc_ids": col("parts.doc_id"), "words": flatten("parts.words")}
            )
            .drop("parts")
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document and epoch.

        Fully sampled documents are unchanged. Partially sampled documents contain only the sampled
        words, joined by spaces.
        """
        epoch_spans = self.pieces.groupBy(
            *KEY_COLUMNS, "stream", "offset", "size", "epoch"
        ).agg(
            array_sort(collect_list(struct("start", "length"))).alias("runs"),
            F.sum("length").alias("taken"),
        )
        is_partial = col("taken") < col("size")
        sampled_docs = self._with_documents(epoch_spans).withColumn(
            "words", when(is_partial, split_words("doc.text"))
        )
        parts = transform(
            "runs", lambda span: F.slice("words", span["start"] + 1, span["length"])
        )
        text = nvl2("words", array_join(flatten(parts), " "), "doc.text")
        return replace_text(sampled_docs, text)

    def _with_documents(self, df: DataFrame) -> DataFrame:
        join_keys = [*KEY_COLUMNS, "stream"]
        return df.join(
            select_with_key(self.docs, _source_hash(), row_as_struct()).dropDuplicates(
                join_keys
            ),
            join_keys,
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_distributed_rank(sources, [col("source").asc_nulls_last()])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Sample words from each ``source`` of ``docs`` in proportion to its ``weight`` in ``weights``.

    Each source contributes its target, rounded to a whole word. Its last sampled block may
    therefore be partial, as may the block at the end of its documents. The result depends on the
    seed but not on partitioning or task retries.

    A null source is treated like any other, and sources without a weight are not sampled. Texts
    without words have size 0 and are never sampled. Long texts span multiple blocks. Duplicate
    rows are counted and sampled separately. Other columns are ignored or passed through.
    """
    spark = docs.sparkSession
    with work_folder(spark) as work_dir:
        word_counts = select_with_key(
            docs, "doc_id", "source", _source_hash(), word_count().alias("size")
        )
        sizes = stage(word_counts, work_dir)
        sources = stage(
            _compute_word_targets(
                stage(_join_weights(sizes, weights), work_dir), config
            )
        )
        shuffled = _with_hash_slice(sizes, xxhash64(*KEY_COLUMNS, lit(config.seed)))
        doc_offsets = stage(
            _with_prefix_sum(
                shuffled, "offset", "size", ["stream"], ["draw", *KEY_COLUMNS]
            )
        )
        slots = _assign_blocks(
            stage(_allocate_slots(sources, config), work_dir), config
        )
        return Mixture(
            docs,
            doc_offsets,
            sources,
            stage(_join_slots_to_documents(slots, doc_offsets, config.block_words)),
        )


def permute(index: ColumnOrName, size: ColumnOrName, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` defined by ``key``.

    Implements the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any
    size and needs neither a sort nor a lookup table.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        pivot = pmod(xxhash64(key, round_num), size)
        partner = pmod(pivot - position, size)
        should_swap = xxhash64(key, round_num, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, as_column(index).cast("long"), swap_or_not)


def _source_hash() -> Column:
    return xxhash64("source", isnull("source")).alias("stream")


def _join_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.groupBy(_source_hash()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    weighted_sources = sources.join(source_weights, "stream", "left")
    return weighted_sources.withColumn("weight", greatest("weight", lit(0.0)))


def _compute_word_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until uncapped sources cover the shortfall of capped ones.
    """
    max_words = config.max_epochs * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = max_words <= scale * weight
        remaining_words = config.share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return sources.select(
        "stream", "source_size", least(max_words, scale * weight).alias("target")
    )


def _with_hash_slice(df: DataFrame, hash_col: Column) -> DataFrame:
    """Add the hash as ``draw`` and its leading bits as ``slice``, with a few slices per partition."""
    bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    return df.withColumns({"draw": hash_col, "slice": shiftright(hash_col, 64 - bits)})


def _with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per group, ordered by ``slice`` and ``order_cols``.

    Slices are summed in parallel, so only a group's slice totals go through a single task.
    """

    def sum_preceding(
        amount: ColumnOrName, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_total = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - as_column(amount)

    slice_keys = [*group_cols, "slice"]
    slice_totals = df.groupBy(*slice_keys).agg(F.sum(value).alias("total"))
    slice_offsets = slice_totals.select(
        *slice_keys, sum_preceding("total", group_cols, ["slice"]).alias(output_col)
    )
    return df.join(slice_offsets, slice_keys).withColumn(
        output_col, col(output_col) + sum_preceding(value, slice_keys, order_cols)
    )


def _allocate_slots(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per ``slot`` of each ``shard``, with the source assigned to it."""
    size = config.block_words
    quotas = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .filter("quota > 0")
        .withColumn("blocks", expr(f"(source_size + {size - 1}) div {size}"))
        .withColumn("rest", expr(f"(quota % source_size + {size - 1}) div {size}"))
        .withColumn("tickets", expr("quota div source_size * blocks + rest"))
    )
    (total_slots,) = quotas.agg(coalesce(F.sum("tickets"), lit(1))).first()
    sliced = _with_hash_slice(quotas, col("stream"))
    ticket_ranges = _with_prefix_sum(sliced, "first", "tickets", [], ["draw"])
    last_ticket = col("first") + col("tickets") - 1
    batch_end = least(col("batch") + _TICKETS_PER_ROW - 1, last_ticket)
    return (
        ticket_ranges.withColumn(
            "batch", explode(sequence("first", last_ticket, lit(_TICKETS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "batch")
        .withColumn("ticket", explode(sequence("batch", batch_end)))
        .withColumn("slot", permute("ticket", lit(total_slots), lit(config.seed)))
        .withColumn("shard", expr(f"slot div {config.shard_blocks}"))
        .select("shard", "slot", "stream", "source_size", "quota", "blocks")
    )


def _assign_blocks(slots: DataFrame, config: MixtureConfig) -> DataFrame:
    """Assign each slot an ``epoch``, a ``block`` of its source and a word count (``words``).

    A source's slot counts in earlier shards determine its starting ``turn`` in each shard.
    """
    size = config.block_words
    (last_shard,) = slots.agg(coalesce(F.max("shard"), lit(0))).first()
    shards_per_slice = 1 + last_shard // (
        4 * get_shuffle_partitions(slots.sparkSession)
    )
    sliced = slots.withColumn("slice", expr(f"shard div {shards_per_slice}"))
    # Slot rows are small but expensive to permute, so stop Spark from coalescing them into few tasks.
    sliced = sliced.repartition(
        get_shuffle_partitions(slots.sparkSession), "stream", "slice"
    )
    index = col("index")
    full_blocks = col("full_blocks")
    # Keep a partial block last in its epoch, so the preceding word count can be derived from `turn`.
    block = when(
        index < full_blocks, permute(index, full_blocks, col("key"))
    ).otherwise(index)
    epoch_words = least("source_size", expr("quota - epoch * source_size"))
    n_words = least(lit(size), epoch_words - index * size)
    return (
        _with_prefix_sum(sliced, "turn", lit(1), ["stream"], ["slot"])
        .withColumns({"epoch": expr("turn div blocks"), "index": expr("turn % blocks")})
        .withColumn("full_blocks", expr(f"source_size div {size}"))
        .withColumn("key", xxhash64("stream", "epoch", lit(config.seed)))
        .select(
            "shard",
            "slot",
            "stream",
            "epoch",
            block.alias("block"),
            n_words.alias("words"),
        )
    )


def _join_slots_to_documents(
    slots: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot with the documents that its block overlaps."""
    block_range = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    doc_blocks = doc_offsets.filter("size > 0").withColumn(
        "block", explode(block_range)
    )
    block_start = col("block") * block_words - col("offset")
    start = greatest(block_start, lit(0))
    end = least(block_start + col("words"), "size")
    return (
        slots.join(doc_blocks, ["stream", "block"])
        .withColumns({"start": start, "length": end - start})
        .filter("length > 0")
        .select(
            "shard",
            "slot",
            "stream",
            "epoch",
            *KEY_COLUMNS,
            "offset",
            "size",
            "start",
            "length",
        )
    )
