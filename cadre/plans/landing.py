"""Publish uploads from a landing folder, delete processed files and record each upload's outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, when

from cadre.career import IT_ANALYSTS, Career
from cadre.operators.inbox import STATUS_OK
from cadre.plans.intake import record_inbox_folders, site_folder
from cadre.session import get_shuffle_partitions
from cadre.sources import filesystem
from cadre.sources.landing import RECEIPTS_SCHEMA, LandingFolder
from cadre.sources.scratch import stage, work_folder
from cadre.sources.sites import METADATA_FILE, ROSTER_FILE
from cadre.sources.tables import read_output, write_table
from cadre.sources.task_files import file_size
from cadre.sources.uploads import INBOX_MONTH_KEYS, is_archive, filter_new_uploads
from cadre.streaming.refresh import RosterRefresh


class LandingRun:
    """Copies uploads to its own landing folder, publishes the archives and deletes processed copies.

    ``output`` contains the state of :class:`~cadre.streaming.refresh.RosterRefresh`, the copies
    under ``landing``, a ``receipts`` table that tracks them, and the ``outcomes`` table. Each step
    is persisted before the next begins, so :meth:`process` can resume after an interruption.

    A run deletes only the copies it created. A new run over the same output publishes and records
    files left by an interrupted run, but does not delete them: ``outcomes`` lists them with their
    ``path`` and ``bytes_kept``.
    """

    def __init__(
        self, spark: SparkSession, output: str, career: Career = IT_ANALYSTS
    ) -> None:
        self._spark = spark
        self._output = output.rstrip("/")
        self._landing = LandingFolder(spark, f"{self._output}/landing")
        self.refresh = RosterRefresh(spark, output, career)

    def process(self, uploads: DataFrame) -> DataFrame:
        """Ingest uploads not yet in ``receipts`` and return ``outcomes`` for all uploads to date.

        An upload's ``outcome`` is "ignored" if it lacks an archive file name, "rejected" with a
        ``reason`` if it is invalid, "published" if it is selected for its ``snapshot``, and
        "superseded" otherwise. Only published and superseded copies are deleted, and only after
        their month's roster and metadata files are verified. ``roster_rows`` is the published row
        count, ``bytes_kept`` the copy's size measured after cleanup, and ``bytes_freed`` the rest.
        """
        self._land(filter_new_uploads(uploads, self._receipts()))
        landed = self._receipts().repartition(get_shuffle_partitions(self._spark))
        self.refresh.apply(landed)
        with work_folder(self._spark) as work_dir:
            row_counts = (
                self.refresh.result()
                .groupBy("file_id")
                .agg(count("*").alias("roster_rows"))
            )
            published = stage(
                self.refresh.winners().join(row_counts, "file_id"), work_dir
            )
            self._landing.free(self._processed(published))
            return write_table(
                self._outcomes(landed, published), self._output, "outcomes"
            )

    def _receipts(self) -> DataFrame:
        return read_output(self._spark, f"{self._output}/receipts", RECEIPTS_SCHEMA)

    def _land(self, uploads: DataFrame) -> None:
        if not uploads.isEmpty():
            record_inbox_folders(uploads, self._output)
            self._landing.receive(uploads).write.mode("append").parquet(
                f"{self._output}/receipts"
            )

    def _processed(self, published: DataFrame) -> DataFrame:
        """Return valid archives for months with published rows and non-empty roster and metadata files."""
        root = lit(filesystem.qualify_path(self._spark, f"{self._output}/rosters"))
        roster_size, metadata_size = (
            file_size(concat_ws("/", root, site_folder(), lit(name)))
            for name in (ROSTER_FILE, METADATA_FILE)
        )
        months = published.repartition(get_shuffle_partitions(self._spark))
        verified_months = months.filter((roster_size > 0) & (metadata_size > 0))
        valid_archives = self.refresh.ledger().filter(col("status") == STATUS_OK)
        return valid_archives.join(verified_months, list(INBOX_MONTH_KEYS), "left_semi")

    def _outcomes(self, landed: DataFrame, published: DataFrame) -> DataFrame:
        validation_results = self.refresh.ledger().select(
            "file_id", "snapshot", "status", "reason"
        )
        is_valid = col("status") == STATUS_OK
        outcome = (
            when(~is_archive(), "ignored")
            .when(~is_valid, "rejected")
            .when(col("roster_rows") > 0, "published")
            .otherwise("superseded")
        )
        return (
            landed.withColumn("bytes_kept", file_size(col("path")))
            .join(validation_results, "file_id", "left")
            .join(published.select("file_id", "roster_rows"), "file_id", "left")
            .fillna(0, ["roster_rows", "bytes_kept"])
            .select(
                "file_id",
                "inbox_id",
                outcome.alias("outcome"),
                when(is_valid, col("snapshot")).alias("snapshot"),
                "roster_rows",
                "bytes_kept",
                (col("bytes") - col("bytes_kept")).alias("bytes_freed"),
                "file_name",
                "reason",
                "path",
            )
        )
