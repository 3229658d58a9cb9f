"""Join and aggregation helpers for large tables and skewed groups."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cadre.session import get_shuffle_partitions

BROADCAST_ROWS = 500_000

_FILTER_WORDS = 2**20
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 3


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def build_bloom_filter(rows: DataFrame, name: str) -> Column:
    """Build a Bloom filter predicate on column ``name`` from its values in ``rows``.

    The filter takes at most 8 MB and is meant for pre-filtering a table before an exact join. It
    has no false negatives. The false positive rate is about 1%, and rises beyond four million
    distinct values. ``rows`` is scanned twice, so it should be materialised.
    """
    (distinct_count,) = rows.agg(approx_count_distinct(name)).first()
    num_words = min(distinct_count // _VALUES_PER_WORD + 1, _FILTER_WORDS)
    word_index = pmod(xxhash64(name), lit(num_words)).cast("int")
    offsets = (
        pmod(F.hash(name, lit(seed)), lit(64)) for seed in range(_BITS_PER_VALUE)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = (
        rows.select(word_index.alias("word"), mask.alias("bits"))
        # Zero-fill unused words so that each word's index matches its position in the array.
        .union(rows.sparkSession.range(num_words).select("id", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return get(bitset, word_index).bitwiseAND(mask) == mask


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    spread_by: str,
) -> DataFrame:
    """Add column ``name`` holding ``agg_func`` of ``value`` over each row's group.

    A window would send a whole group to one task, as would a join with the aggregate, which
    adaptive query execution cannot split. Instead, each group is salted with a hash of
    ``spread_by``. Only a group's partial aggregates, at most one per shuffle partition, are
    combined, and the result is joined back on the keys and salt. No rows are replicated, so small
    groups add no overhead.

    ``agg_func`` must be able to merge its own partial results, like ``min``, ``max`` and ``sum``.
    ``keys`` must not be null.
    """
    num_buckets = lit(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_slice", pmod(xxhash64(spread_by), num_buckets))
    aggregates = (
        salted.groupBy(*keys, "_slice")
        .agg(agg_func(value).alias(name))
        .withColumn(name, agg_func(name).over(Window.partitionBy(*keys)))
    )
    return salted.join(aggregates, [*keys, "_slice"]).drop("_slice")
