"""Compute ranks and percentages of total within report tables.

``by`` lists the non-null columns that partition the rows into separate reports, such as the month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    spark_partition_id,
)

from cadre.functions.numbers import percent
from cadre.sources.scratch import stage

SortKeys = Sequence[Column | str]


def report_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window with one partition per report.

    A single task processes each partition, so use this only for counts by low-cardinality keys,
    such as year, month, grade or level, whose number does not grow with headcount.
    """
    return Window.partitionBy(*by)


def with_dense_rank(
    counts: DataFrame, sort_keys: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based dense rank, to a small table of counts. Ties share a rank."""
    return counts.withColumn(
        "place", dense_rank().over(report_window(by).orderBy(*sort_keys))
    )


def with_share(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``, each row's ``n`` as a percentage of its partition's total."""
    return counts.withColumn(
        "pct", percent(col("n"), F.sum("n").over(report_window(by)))
    )


def filter_top_k(
    df: DataFrame, k: int, sort_keys: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with a dense rank of at most ``k``. Suitable for tables of any size.

    Spark applies the rank limit before the shuffle, so each task shuffles only its local top rows.
    """
    return with_dense_rank(df, sort_keys, by).filter(col("place") <= k)


def with_distributed_rank(
    df: DataFrame, sort_keys: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based rank, to a table that grows with the data, such as all agencies.

    Rows are range-partitioned, sorted and numbered in parallel; only the partition sizes go to a
    single task. ``sort_keys`` must have no ties. Range boundaries are sampled and would change on
    recomputation, so the sorted rows are staged.
    """
    partitioned = stage(
        df.repartitionByRange(*by, *sort_keys)
        .sortWithinPartitions(*by, *sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("size").over(report_window(by).orderBy("_range")) - col("size")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .select(*by, "_range", (rows_before - col("first") + 1).alias("_offset"))
    )
    rank = (col("_serial") + col("_offset")).cast("int")
    return partitioned.join(offsets, [*by, "_range"]).select(
        *df.columns, rank.alias("place")
    )
