"""Streaming job that republishes a month's roster when a new archive arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cadre.career import IT_ANALYSTS, Career
from cadre.operators.inbox import STATUS_OK, filter_rejected_uploads, upload_verdicts
from cadre.operators.links import may_be_link
from cadre.plans.intake import (
    publish_roster_files,
    record_inbox_folders,
    build_upload_rosters,
)
from cadre.schemas import ROSTER_SCHEMA
from cadre.sources.named_files import replace_table_parts
from cadre.sources.scratch import stage, work_folder
from cadre.sources.tables import read_output
from cadre.sources.uploads import (
    INBOX_MONTH_KEYS,
    is_archive,
    locate_dumps,
    unpack_uploads,
    filter_new_uploads,
)
from cadre.streaming.job import StreamingJob

_LEDGER_SCHEMA = (
    "file_id bigint, inbox_id bigint, snapshot string, file_name string, arrived_at timestamp, "
    "status string, reason string, records bigint, cohort_people bigint, has_id boolean, "
    "has_link_type boolean"
)
_PUBLISHED_SCHEMA = (
    "inbox_id bigint, snapshot string, person_key string, file_id bigint, snapshot_label string, "
    f"{ROSTER_SCHEMA}"
)


class RosterRefresh(StreamingJob):
    """Publishes the roster from the latest valid archive for each inbox and month.

    The folder contains the same ``rosters`` files that the monthly job publishes, their rows in
    the ``published`` table, and a ``ledger`` with one validation result per archive. Each batch
    writes them in that order, so the ledger is only updated once publishing has finished, and a
    failed batch is reprocessed in full.

    No other data is retained. Each batch attempt stages its parsed records in its own temporary
    folder, which is deleted on success or failure. Each month is a single file in ``published``,
    overwritten by the next selected archive. Rosters of archives never selected are not stored.

    Uploads are treated as read-only. To move or delete processed files, set the ``cleanSource``
    option of Spark's file source on the input stream.
    """

    def __init__(
        self, spark: SparkSession, folder: str, career: Career = IT_ANALYSTS
    ) -> None:
        super().__init__(folder)
        self._spark = spark
        self._career = career

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to archives and drop unneeded payloads, as Spark reads all columns of a batch."""
        archives = stream.filter(is_archive())
        return archives.drop("payload") if "path" in stream.columns else archives

    def apply(self, batch: DataFrame) -> None:
        """Validate new archives and publish those that supersede the current rosters."""
        ledger = self.ledger()
        archives = locate_dumps(filter_new_uploads(batch.filter(is_archive()), ledger))
        with work_folder(self._spark) as work_dir:
            unpacked = unpack_uploads(archives, work_dir, may_be_link(self._career))
            if unpacked.inspected.isEmpty():
                return
            record_inbox_folders(unpacked.inspected, self.folder)
            rosters = stage(build_upload_rosters(unpacked, self._career), work_dir)
            validation_results = stage(
                upload_verdicts(unpacked.inspected, rosters), work_dir
            )
            latest_uploads = _get_latest_valid_uploads(
                ledger.unionByName(validation_results)
            )
            selected_uploads = stage(
                validation_results.join(latest_uploads, "file_id", "left_semi"),
                work_dir,
            )
            publish_roster_files(rosters, selected_uploads, self.folder)
            selected_rosters = rosters.join(selected_uploads, "file_id", "left_semi")
            replace_table_parts(
                selected_rosters, f"{self.folder}/published", INBOX_MONTH_KEYS
            )
            validation_results.write.mode("append").parquet(f"{self.folder}/ledger")

    def result(self) -> DataFrame:
        return read_output(self._spark, f"{self.folder}/published", _PUBLISHED_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the validation result of every archive processed so far."""
        return read_output(self._spark, f"{self.folder}/ledger", _LEDGER_SCHEMA)

    def winners(self) -> DataFrame:
        """Return the published ``file_id`` for each inbox and month, according to the ledger."""
        return _get_latest_valid_uploads(self.ledger())

    def rejected(self) -> DataFrame:
        """Return the archives that failed validation, with the rejection reason."""
        return filter_rejected_uploads(self.ledger())


def _get_latest_valid_uploads(validation_results: DataFrame) -> DataFrame:
    latest_file_id = F.max(struct("arrived_at", "file_id"))["file_id"].alias("file_id")
    return (
        validation_results.filter(col("status") == STATUS_OK)
        .groupBy(*INBOX_MONTH_KEYS)
        .agg(latest_file_id)
    )
