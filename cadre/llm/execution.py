"""Helpers that bound memory, disk usage and broadcast size when rows contain full documents."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cadre.llm.arrays import slice_by_bytes
from cadre.session import settings
from cadre.sources import scratch

BATCH_BYTES = 2**22
BROADCAST_ROWS = 500_000

# Upstream shuffle files are no longer needed once a table has been written.
_STAGING_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly materialize a DataFrame in the shared folder and clean up its shuffle files."""
    with settings(rows.sparkSession, _STAGING_CONF):
        return scratch.stage(rows, folder, compression="zstd")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``BROADCAST_ROWS`` rows.

    Triggers a count and assumes narrow rows. Larger inputs use a shuffle join, where Spark splits
    skewed keys if the input is a materialized table.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES`` instead of the default 64 MB.

    DataFrames are lazy and Spark reads the setting at execution time, so it must remain set.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., Columns],
    fields: Mapping[str, pa.DataType],
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct of ``fields``.

    ``compute`` receives its arguments as Arrow arrays, about a megabyte of text at a time, and
    returns one array per field.
    """
    limit_arrow_batch_size(spark)
    schema = pa.schema(fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            compute(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call into filters on its result.
    return arrow_udf(
        process_batch, from_arrow_type(pa.struct(schema))
    ).asNondeterministic()


def map_batches(
    rows: DataFrame, compute: Callable, fields: Mapping[str, pa.DataType]
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches. It must yield field-to-array mappings."""
    limit_arrow_batch_size(rows.sparkSession)
    schema = pa.schema(fields)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(result, schema) for result in compute(batches)
        ),
        from_arrow_schema(schema),
    )
