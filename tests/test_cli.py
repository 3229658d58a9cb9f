"""End-to-end CLI tests, from ingesting uploads to publishing a dashboard."""

import time

import pytest

from cadre.cli import main
from cadre.sources.editions import get_current_edition_path
from tests.support import (
    make_zip_bytes,
    make_dump_bytes,
    post,
    role,
    read_text_files,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inboxes(tmp_path):
    inbox = tmp_path / "inboxes" / "7"
    inbox.mkdir(parents=True)
    members = {
        "202602_Cadastro.csv": make_dump_bytes([post("1"), role("1"), post("2")])
    }
    (inbox / "Pessoal.zip").write_bytes(make_zip_bytes(members))
    return inbox.parent


def run(command):
    return main(command.split())


def test_etl_dashboard_and_export_end_to_end(spark, tmp_path, inboxes):
    partition_dir = tmp_path / "published/rosters/inbox_id=7/snapshot=202602"
    departures_path = tmp_path / "departures.csv"
    departures_path.write_text(
        "Ano,Cargo,Quantidade de Desligamentos\n2010,x,1\n", encoding="utf-8-sig"
    )

    assert (
        run(f"etl --plain-files --uploads {inboxes} --output {tmp_path}/published") == 0
    )
    input_args = f"--plain-files --roster {partition_dir}/roster.csv"
    assert (
        run(
            f"dashboard {input_args} --departures {departures_path} --output {tmp_path}/site"
        )
        == 0
    )
    export_args = f"--metadata {partition_dir}/metadata.json --output {tmp_path}/export"
    assert run(f"export {input_args} --has-role Sim {export_args}") == 0

    edition_path = get_current_edition_path(spark, f"{tmp_path}/site")
    kpis_df = spark.read.parquet(f"{edition_path}/panels").filter("panel = 'kpi'")
    assert values(kpis_df, "category", "n") == [
        ("agencies", 2),
        ("total", 2),
        ("with_role", 1),
    ]
    assert values(spark.read.parquet(f"{edition_path}/attrition_summary")) == [
        (2, 1, 1, 50.0)
    ]
    exports = read_text_files(tmp_path / "export", "part-*")
    assert exports["roster_Fevereiro_de_2026"].count("PESSOA") == 1


def test_check_sites_search_and_role_costs_preserve_input_files(spark, tmp_path):
    site_dir = tmp_path / "4"
    site_dir.mkdir()
    files = {
        "roster.csv": "Nome,Órgão de Exercício,Função,Tem Função?\nANA,X,FCE 1.13,Sim\nBIA,X,,Não",
        "pay.tsv": "Cargo/Função\tValor\tCCE Unitário\nFCE 1 13\tR$ 10,00\t1,00\n",
    }
    for name, text in files.items():
        (site_dir / name).write_text(text, encoding="utf-8")

    assert run(f"check-sites --plain-files --sites {site_dir} --output {tmp_path}") == 0
    common_args = f"--plain-files --roster {site_dir}/roster.csv --output {site_dir}"
    assert run(f"search {common_args} --pattern ^b") == 0
    assert run(f"role-costs {common_args} --pay-rates {site_dir}/pay.tsv") == 0

    assert values(spark.read.parquet(f"{tmp_path}/readiness"), "status") == [
        "no_balance"
    ]
    assert values(spark.read.parquet(f"{site_dir}/found"), "person_name") == ["BIA"]
    assert values(spark.read.parquet(f"{site_dir}/role_costs")) == [("X", 1, 0, 10, 1)]
    assert all((site_dir / name).exists() for name in files)


def test_follow_uploads_keeps_source_files(folder, inboxes):
    assert (
        run(f"follow-uploads --plain-files --uploads {inboxes} --output {folder}") == 0
    )
    assert list(read_text_files(f"{folder}/rosters", "roster.csv")) == [
        "inbox_id=7/snapshot=202602"
    ]
    assert (inboxes / "7" / "Pessoal.zip").exists()


def test_clean_source_deletes_processed_uploads_on_next_batch(folder, inboxes):
    command = f"follow-uploads --plain-files --uploads {inboxes} --output {folder}"
    first_upload = inboxes / "7" / "Pessoal.zip"
    second_upload = inboxes / "7" / "Março.zip"
    assert run(f"{command} --source-option cleanSource delete") == 0
    second_upload.write_bytes(
        make_zip_bytes({"202603_Cadastro.csv": make_dump_bytes([post("1")])})
    )
    assert run(f"{command} --source-option cleanSource delete") == 0

    # Spark deletes source files in a background thread, so poll until the file is gone.
    deadline = time.monotonic() + 20
    while first_upload.exists() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not first_upload.exists()
    assert len(read_text_files(f"{folder}/rosters", "roster.csv")) == 2


def test_dashboard_defaults_to_latest_roster_snapshot(spark, tables_root, tmp_path):
    tables_dir = tables_root / "sf0.001"
    assert (
        run(
            f"roster --registry {tables_dir}/registry.parquet --output {tmp_path}/roster"
        )
        == 0
    )
    input_args = (
        f"--roster {tmp_path}/roster --departures {tables_dir}/departures.parquet"
    )
    assert run(f"dashboard {input_args} --output {tmp_path}/site") == 0
    assert (
        run(f"dashboard {input_args} --snapshot 202508 --output {tmp_path}/site") == 1
    )

    edition_path = get_current_edition_path(spark, f"{tmp_path}/site")
    totals_df = spark.read.parquet(f"{edition_path}/panels").filter(
        "category = 'total'"
    )
    assert values(totals_df, "n") == [52]
    assert "Fevereiro de 2026" in read_text_files(edition_path, "*.json")["metadata"]


def test_land_uploads_deletes_landed_copies_and_keeps_originals(spark, folder, inboxes):
    assert run(f"land-uploads --plain-files --uploads {inboxes} --output {folder}") == 0
    archive_size = (inboxes / "7/Pessoal.zip").stat().st_size
    outcomes_df = spark.read.parquet(f"{folder}/outcomes")
    assert values(outcomes_df, "outcome", "roster_rows", "bytes_freed") == [
        ("published", 2, archive_size)
    ]


def test_builds_roster_for_custom_title_from_ingested_csv_dumps(
    spark, tmp_path, folder
):
    (tmp_path / "202602_Cadastro.csv").write_bytes(
        make_dump_bytes([post("1"), post("2", title="Auditor")])
    )
    assert run(f"ingest-dumps --dumps {tmp_path} --output {tmp_path}/stored") == 0
    options = f"--ingested {tmp_path}/stored --title AUDITOR"
    assert run(f"roster-from-ingested {options} --output {folder}") == 0
    assert values(spark.read.parquet(folder), "person_key") == ["2"]


def test_attrition_writes_all_output_tables(spark, tables_root, folder):
    tables_dir = tables_root / "sf0.001"
    input_args = f"--registry {tables_dir}/registry_archive.parquet"
    input_args += f" --notices {tables_dir}/departure_notices.parquet"
    assert run(f"attrition {input_args} --window-months 6 --output {folder}") == 0
    for name in ("exits", "reconciliation", "life_table"):
        assert not spark.read.parquet(f"{folder}/{name}").isEmpty()


def test_runs_query_by_name(spark, data_dir, folder):
    assert (
        run(f"query --name top_agencies --data-dir {data_dir} --output {folder}") == 0
    )
    assert spark.read.parquet(f"{folder}/top_agencies").count() == 20


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, folder, capsys):
    assert run(f"etl --plain-files --uploads {tmp_path}/missing --output {folder}") == 1
    assert "registry dump" in capsys.readouterr().err
    assert run(f"roster --registry {tmp_path}/missing --output {folder}") == 1
    assert "no registry table" in capsys.readouterr().err
