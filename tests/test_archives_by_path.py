"""Test archive selection by ZIP central directory and byte-range reads, using synthetic data."""

import struct
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cadre.operators import skew
from cadre.plans import intake
from cadre.session import settings
from cadre.sources import task_files, uploads
from cadre.sources.folders import read_upload_folders
from cadre.streaming.refresh import RosterRefresh
from tests.support import (
    make_zip_bytes,
    make_dump_bytes,
    make_df,
    post,
    role,
    make_upload,
    values,
    make_zipped_upload,
)

CONFLICTING_UPLOADS = [
    make_zipped_upload(1, "202503", [post("superseded")], hour=1),
    make_zipped_upload(
        2,
        "202503",
        [post("a"), role("a"), post("other career", title="Auditor")],
        hour=2,
    ),
    make_upload(3, "202503_Cadastro.csv", make_dump_bytes([post("loose")]), hour=3),
    make_upload(4, "leiame.txt", b"text"),
]


def write_sparse_archive(path, members, gap_bytes):
    """Write a sparse ZIP file with ``gap_bytes`` between its members and its central directory."""
    content = make_zip_bytes(members)
    (directory_offset,) = struct.unpack("<I", content[-6:-2])
    with open(path, "wb") as file:
        file.write(content[:directory_offset])
        file.seek(directory_offset + gap_bytes)
        file.write(
            content[directory_offset:-6]
            + struct.pack("<I", directory_offset + gap_bytes)
            + content[-2:]
        )


@pytest.mark.parametrize("broadcast_rows", [0, skew.BROADCAST_ROWS])
def test_etl_parses_only_selected_dump_and_cleans_up_staged_records(
    spark, folder, scratch, monkeypatch, broadcast_rows
):
    parsed_file_ids = []
    staged_person_ids = []
    original_csv_rows = uploads.csv_rows
    original_stage = uploads.stage

    def spy_csv_rows(files_df, *args):
        parsed_file_ids.extend(values(files_df, "file_id"))
        return original_csv_rows(files_df, *args)

    def spy_stage(df, work_dir):
        staged_df = original_stage(df, work_dir)
        if "record_no" in staged_df.columns:
            staged_person_ids.extend(
                values(staged_df.filter("record_no > 0"), "person_id")
            )
        return staged_df

    monkeypatch.setattr(uploads, "csv_rows", spy_csv_rows)
    monkeypatch.setattr(uploads, "stage", spy_stage)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)

    rosters_df = intake.run_monthly_etl(
        make_df(spark, CONFLICTING_UPLOADS, "inbox_files"), folder
    )

    assert values(rosters_df, "file_id", "person_key", "has_role") == [(2, "a", "Sim")]
    assert (parsed_file_ids, staged_person_ids) == ([2], ["a", "a"])
    assert {path.name for path in Path(folder).iterdir()} == {
        "last_run",
        "rejected",
        "rosters",
    }
    assert not list(scratch.iterdir())


@pytest.mark.parametrize(
    "job",
    [intake.validate_uploads, intake.stage_dump_records, intake.report_header_drift],
)
def test_other_intake_jobs_clean_up_scratch_dir(spark, folder, scratch, job):
    assert job(make_df(spark, CONFLICTING_UPLOADS, "inbox_files"), folder).count() > 0
    assert not list(scratch.iterdir())


def test_etl_publishes_three_gigabyte_archive(spark, tmp_path, folder):
    inbox = tmp_path / "in" / "north 100%"
    inbox.mkdir(parents=True)
    write_sparse_archive(
        inbox / "a#b.zip",
        {"202503_Cadastro.csv": make_dump_bytes([post("1")])},
        3 * 2**30,
    )
    (inbox / "202504_Cadastro.csv").write_bytes(make_dump_bytes([post("2")] * 50))
    (inbox / "cut.zip").write_bytes(b"PK")
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        rosters_df = intake.run_monthly_etl(
            read_upload_folders(spark, f"{tmp_path}/in"), folder
        )
    assert values(rosters_df, "snapshot", "person_key") == [
        ("202503", "1"),
        ("202504", "2"),
    ]
    assert values(spark.read.parquet(f"{folder}/rejected"), "reason") == [
        "not a readable archive"
    ]


def test_fetches_only_central_directory_and_requested_member(tmp_path, monkeypatch):
    members = {
        "before": bytes(2**23),
        "202503_Cadastro.csv": b"wanted",
        "after": bytes(2**23),
    }
    (tmp_path / "a.zip").write_bytes(make_zip_bytes(members, zipfile.ZIP_STORED))
    read_sizes = []
    original_readinto = task_files._RangeReader.readinto

    def spy_readinto(reader, buffer):
        read_sizes.append(original_readinto(reader, buffer))
        return read_sizes[-1]

    monkeypatch.setattr(task_files._RangeReader, "readinto", spy_readinto)
    archive = zipfile.ZipFile(task_files.open_content(f"file:{tmp_path}/a.zip"))
    assert archive.namelist() == list(members) and sum(read_sizes) < 1_000
    assert archive.read("202503_Cadastro.csv") == b"wanted" and sum(read_sizes) < 2**21


def test_storage_error_fails_batch_without_rejecting_file(spark, tmp_path, folder):
    files_df = make_df(spark, [make_upload(1, "a.zip", None)], "inbox_files")
    batch_df = files_df.selectExpr("*", f"'file:{tmp_path}/a' as path")
    job = RosterRefresh(spark, folder)
    with pytest.raises(PythonException, match="StorageError"):
        job.apply(batch_df)
    (tmp_path / "a").write_bytes(CONFLICTING_UPLOADS[1]["payload"])
    job.apply(batch_df)
    assert values(job.ledger(), "file_id", "status") == [(1, "ok")]


@pytest.mark.parametrize("broadcast_rows", [0, skew.BROADCAST_ROWS])
def test_archive_recorded_in_ledger_is_not_reopened(
    spark, tmp_path, folder, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    batch_df = make_df(spark, CONFLICTING_UPLOADS, "inbox_files")
    job = RosterRefresh(spark, folder)
    job.apply(batch_df)
    job.apply(batch_df.selectExpr("*", f"'file:{tmp_path}/gone' as path"))
    assert values(job.ledger(), "file_id") == [1, 2]


def test_failed_write_preserves_original_and_leaves_no_temp_file(tmp_path):
    (tmp_path / "roster.csv").write_text("old")
    with pytest.raises(RuntimeError), task_files.replacing(
        f"file:{tmp_path}/roster.csv"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("power cut")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["old"]
