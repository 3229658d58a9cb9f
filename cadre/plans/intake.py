"""ETL jobs that turn uploaded registry dumps into published roster files.

Parsed records are staged in a temporary directory that is deleted when the job finishes or
fails. All persistent results are written to the job's output directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, format_string

from cadre.career import IT_ANALYSTS, Career
from cadre.errors import NoInputError
from cadre.functions.dates import snapshot_label
from cadre.operators.corrections import (
    diff_corrected_rosters,
    summarize_corrections,
    find_corrections,
)
from cadre.operators.inbox import (
    STATUS_OK,
    get_cohort_members,
    build_dump_rosters,
    header_drift,
    filter_rejected_uploads,
    upload_verdicts,
)
from cadre.operators.links import is_base_row, may_be_link
from cadre.sources.published import write_site_folders
from cadre.sources.scratch import stage, work_folder
from cadre.sources.tables import read_output, write_table
from cadre.sources.uploads import (
    INBOX_MONTH_KEYS,
    UnpackResult,
    select_preferred_uploads,
    find_conflicting_archives,
    read_dump_headers,
    join_uploads,
    locate_dumps,
    unpack_uploads,
)


def run_monthly_etl(
    uploads: DataFrame, output: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Publish a roster for each inbox and uploaded month, and return ``output/last_run``.

    The returned table contains the rows published by this run. Exactly one dump is selected and
    unpacked per inbox and month. If it fails validation, it is listed in ``output/rejected`` and
    the month's existing files are kept; there is no fallback to another upload. Unreadable
    archives, whose month cannot be determined, are also listed there.

    Raises:
        NoInputError: No upload contains a dump.
    """
    with work_folder(uploads.sparkSession) as work_dir:
        selected = stage(select_preferred_uploads(uploads), work_dir)
        file_count, dump_count = selected.agg(count("*"), count("dump_name")).first()
        if not dump_count:
            raise NoInputError("None of the uploads holds a registry dump.")
        unpacked = unpack_uploads(
            join_uploads(uploads, selected, file_count), work_dir, may_be_link(career)
        )
        rosters = write_table(
            build_upload_rosters(unpacked, career), output, "last_run"
        )
        validation_results = stage(
            upload_verdicts(unpacked.inspected, rosters), work_dir
        )
        write_table(filter_rejected_uploads(validation_results), output, "rejected")
        record_inbox_folders(uploads, output)
        publish_roster_files(
            rosters, validation_results.filter(col("status") == STATUS_OK), output
        )
    return rosters


def build_upload_rosters(unpacked: UnpackResult, career: Career) -> DataFrame:
    """Build a roster for each unpacked dump that has no defects. Files are never merged."""
    rosters = build_dump_rosters(unpacked.parsed, career)
    return unpacked.without_defects(rosters).select(*rosters.columns)


def record_inbox_folders(uploads: DataFrame, output: str) -> None:
    """Append new inbox IDs and paths to ``output/inboxes`` if the uploads have a source folder."""
    if "folder" in uploads.columns:
        incoming = uploads.select("inbox_id", "folder")
        existing = read_output(
            uploads.sparkSession, f"{output}/inboxes", incoming.schema
        )
        incoming.subtract(existing).write.mode("append").parquet(f"{output}/inboxes")


def publish_roster_files(rosters: DataFrame, approved: DataFrame, output: str) -> None:
    """Replace ``roster.csv`` and ``metadata.json`` of each approved upload's inbox and month.

    They lie in ``output/rosters/inbox_id=<id>/snapshot=<month>``, ready to serve as a dashboard's
    data folder. A roster comes from a single upload, which bounds the size of its file.
    """
    sites = approved.select(
        "file_id",
        site_folder().alias("folder"),
        snapshot_label("snapshot").alias("snapshot_label"),
    )
    site_rosters = rosters.join(sites.select("file_id", "folder"), "file_id")
    write_site_folders(site_rosters, sites, f"{output}/rosters")


def site_folder() -> Column:
    """Return the partition path for an inbox and month, relative to ``rosters``."""
    return format_string("inbox_id=%s/snapshot=%s", *INBOX_MONTH_KEYS)


def stage_dump_records(uploads: DataFrame, output: str) -> DataFrame:
    """Parse every dump into the table ``output/records`` and return it.

    Unusable dumps are skipped entirely and listed in ``output/skipped`` with the reason.
    """
    with work_folder(uploads.sparkSession) as work_dir:
        unpacked = unpack_uploads(locate_dumps(uploads), work_dir)
        record_inbox_folders(uploads, output)
        invalid_dumps = unpacked.inspected.filter("defect != 'not_registry'")
        skipped = invalid_dumps.select(
            "file_id", "inbox_id", "file_name", "defect", "reason"
        )
        write_table(skipped, output, "skipped")
        records = unpacked.without_defects(unpacked.parsed.drop(*INBOX_MONTH_KEYS))
        return write_table(records, output, "records")


def validate_uploads(
    uploads: DataFrame, output: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Validate uploads, write and return ``output/verdicts``, and list rejects in ``quarantine``."""
    with work_folder(uploads.sparkSession) as work_dir:
        unpacked = unpack_uploads(locate_dumps(uploads), work_dir, is_base_row(career))
        members = get_cohort_members(unpacked.parsed, career)
        validation_results = write_table(
            upload_verdicts(unpacked.inspected, members), output, "verdicts"
        )
    record_inbox_folders(uploads, output)
    write_table(filter_rejected_uploads(validation_results), output, "quarantine")
    return validation_results


def audit_corrections(
    uploads: DataFrame, output: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Write and return ``output/corrections``: what a month's later archives did to its roster.

    A valid archive replaces the month whole, so one that holds only part of the staff silently
    drops the rest. Each is compared with the valid one before it, and ``output/corrected_people``
    lists who was added, removed or changed. A month with a single archive is not unpacked.
    """
    with work_folder(uploads.sparkSession) as work_dir:
        conflicting = stage(find_conflicting_archives(uploads), work_dir)
        archives = join_uploads(uploads, conflicting, conflicting.count())
        unpacked = unpack_uploads(archives, work_dir, may_be_link(career))
        rosters = stage(build_upload_rosters(unpacked, career), work_dir)
        corrections = stage(
            find_corrections(upload_verdicts(unpacked.inspected, rosters)), work_dir
        )
        roster_diff = write_table(
            diff_corrected_rosters(rosters, corrections), output, "corrected_people"
        )
        record_inbox_folders(uploads, output)
        return write_table(
            summarize_corrections(corrections, roster_diff), output, "corrections"
        )


def report_header_drift(uploads: DataFrame, output: str) -> DataFrame:
    """Write and return ``output/header_drift``, a report of schema drift across dump headers."""
    with work_folder(uploads.sparkSession) as work_dir:
        return write_table(
            header_drift(stage(read_dump_headers(uploads), work_dir)),
            output,
            "header_drift",
        )
