"""Running totals maintained as streaming aggregations.

The state has one row per load day and snapshot month, or per year. It stays small without a
watermark, so late rows are always counted and each batch can overwrite the totals in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import utc_day
from cadre.operators import flows
from cadre.operators.links import is_base_row, with_grade
from cadre.operators.reports import count_entries_by_year
from cadre.session import SHUFFLE_PARTITIONS_KEY
from cadre.sources.tables import write_table
from cadre.sources.versioned import VersionedTable
from cadre.streaming.job import StreamingJob

_LOAD_METRICS_SCHEMA = (
    "load_day date, snapshot string, n bigint, base_rows bigint, null_keys bigint, "
    "suspect_grades bigint"
)
_BALANCE_SCHEMA = "flow_year string, entries bigint, departures bigint, net bigint, running_net bigint"


class _RunningTotals(StreamingJob):
    output_mode = "complete"
    # Every state partition writes files on every batch, so the thousands of shuffle partitions
    # used on a cluster would add too much overhead for such a small state.
    stream_settings = {SHUFFLE_PARTITIONS_KEY: "4"}


class LoadMonitor(_RunningTotals):
    """Tracks registry row counts and data quality metrics per UTC load day and snapshot month."""

    def __init__(
        self, spark: SparkSession, folder: str, career: Career = IT_ANALYSTS
    ) -> None:
        super().__init__(folder)
        self._career = career
        self._loads = VersionedTable(
            spark, f"{self.folder}/loads", _LOAD_METRICS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_grade(stream, self._career)
            .groupBy(utc_day("loaded_at").alias("load_day"), "snapshot")
            .agg(
                count("*").alias("n"),
                count_if(is_base_row(self._career)).alias("base_rows"),
                count_if(col("person_id").isNull()).alias("null_keys"),
                count_if("suspect").alias("suspect_grades"),
            )
        )

    def apply(self, batch: DataFrame) -> None:
        self._loads.replace(batch)

    def result(self) -> DataFrame:
        return self._loads.read()


class LiveFlowBalance(_RunningTotals):
    """Maintains the yearly flow balance from a static enriched roster and streamed departures."""

    def __init__(
        self, roster: DataFrame, folder: str, since: int = flows.FIRST_YEAR
    ) -> None:
        super().__init__(folder)
        self._since = since
        entries = count_entries_by_year(roster).select("entry_year", "n")
        self._entries = write_table(entries, self.folder, "entries")
        self._balance = VersionedTable(
            roster.sparkSession, f"{self.folder}/balance", _BALANCE_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flows.sum_departures_by_year(flows.filter_valid_departure_lines(stream))

    def apply(self, batch: DataFrame) -> None:
        balance = flows.flow_balance(self._entries, batch, self._since)
        self._balance.replace(flows.with_running_net(balance))

    def result(self) -> DataFrame:
        return self._balance.read()
