"""Parquet I/O for declared input tables and for unpartitioned or snapshot-partitioned outputs."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cadre.errors import NoInputError
from cadre.schemas import TABLE_SCHEMAS
from cadre.sources import filesystem


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(
    spark: SparkSession, path: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the input ``table``.

    ``extra_columns`` are DDL definitions of additional columns, null if missing from the files.

    Raises:
        NoInputError: ``path`` does not exist.
    """
    try:
        return spark.read.schema(
            ", ".join([TABLE_SCHEMAS[table], *extra_columns])
        ).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise NoInputError(f"There is no {table} table at {path}.") from error
        raise


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_input(spark, table_path(data_dir, table), table)


def stream_input(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Read an input table's Parquet files as a stream.

    ``options``, such as ``maxFilesPerTrigger``, are passed through to Spark's file source.
    """
    # The file source rejects a path to a single file, but accepts a glob pattern matching it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}" if filesystem.is_file(spark, path) else path
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(pattern)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an output table in schema column order, or return an empty one if it does not exist."""
    empty_df = empty_table(spark, schema)
    if not filesystem.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in a job's output directory and read it back.

    Only the table's subdirectory is replaced, never the caller-supplied directory itself.
    """
    path = f"{output_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_overwrite_writer(df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
    """Return a writer that overwrites only the snapshot partitions present in ``df``.

    Rebalancing writes a small partition as one file and spreads a large one across many tasks.
    Disable it to skip the shuffle when the data is already clustered by snapshot.
    """
    output_df = df.hint("rebalance", "snapshot") if rebalance else df
    writer = output_df.write.partitionBy("snapshot")
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_snapshots(df: DataFrame, path: str, rebalance: bool = True) -> DataFrame:
    """Overwrite the snapshot partitions present in ``df`` and return the whole table."""
    snapshot_overwrite_writer(df, rebalance).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
