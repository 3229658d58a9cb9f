"""Ingest raw monthly dumps into a single table from which any career's roster can be built."""

from pyspark.sql import DataFrame, SparkSession

from cadre.operators.timeline import Timeline
from cadre.schemas import DUMP_FIELDS, build_string_schema
from cadre.sources.dumps import find_dumps, read_dumps, read_record_counts
from cadre.sources.scratch import work_folder
from cadre.sources.tables import read_output, snapshot_overwrite_writer, write_table

_RECORDS_SCHEMA = f"snapshot string, record_no bigint, person_key string, {build_string_schema(DUMP_FIELDS)}"


def ingest_dumps(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Overwrite each dump's monthly partition in ``output/records`` and return the full table.

    Every record is kept, with a 1-based ``record_no`` per file. Values are preserved, including
    line breaks, except that missing-value markers become null. ``person_key`` is the id, or the
    name in a dump without ids. Other partitions are unchanged, and a header-only dump empties its
    own. No records are shuffled, and all dumps are validated before any partition is overwritten.

    Raises:
        NoInputError: The input directory contains no dumps.
        MalformedFileError: A dump has no header, an unclosed quote or a record that is too long.
        MissingColumnsError: A dump lacks one of the ten required headers.
    """
    dumps = find_dumps(spark, input_dir)
    table_path = _table(output)
    with work_folder(spark) as work_dir:
        records = read_dumps(spark, dumps, work_dir).withColumnRenamed(
            "row_ord", "record_no"
        )
        snapshot_overwrite_writer(records, rebalance=False).parquet(table_path)
        non_empty = Timeline.of(
            read_record_counts(spark, dumps, work_dir).filter("records > 0")
        )
        for month in dumps.keys() - non_empty.snapshots:
            write_table(
                records.drop("snapshot").limit(0), table_path, f"snapshot={month}"
            )
    return read_output(spark, table_path, _RECORDS_SCHEMA)


def read_ingested_registry(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingested records as a registry in which ``person_key`` identifies a person."""
    return read_output(spark, _table(output), _RECORDS_SCHEMA).withColumnRenamed(
        "record_no", "row_ord"
    )


def _table(output: str) -> str:
    return f"{output.rstrip('/')}/records"
