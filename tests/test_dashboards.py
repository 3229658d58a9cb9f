"""Tests for dashboard jobs, filters, search, and dashboard file inputs and exports."""

from datetime import date
from pathlib import Path

import pytest

from cadre.errors import EmptyRosterError, NoInputError
from cadre.operators import facets, flows, pay, views
from cadre.operators.enrich import enrich_roster
from cadre.plans import dashboards
from cadre.plans.departures import validate_departures
from cadre.plans.rosters import publish_roster_csv
from cadre.plans.sites import load_site_rosters, check_site_readiness
from cadre.schemas import ROSTER_FIELDS
from cadre.sources import published
from cadre.sources.editions import get_current_edition_path
from cadre.sources.folders import read_site_folders
from tests.support import (
    make_df,
    make_monthly_roster,
    make_roster_row,
    post,
    registry,
    read_text_files,
    values,
)

PEOPLE = [
    make_roster_row(person_name="JOÃO", grade="B-II", role_label="FCE 1.13 - CHEFE"),
    make_roster_row(person_name="Ana", agency="Água", service_entry="1/1/2012"),
    make_roster_row(person_name=None, agency="Zeta", grade=None, service_entry=None),
]
EDGE_CASE_TEXTS = [
    " a ",
    'a "b", c',
    '"',
    '""',
    "a\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "Łucja 😀",
    "\t",
]


@pytest.fixture
def roster(spark):
    return make_df(spark, PEOPLE, "published_roster")


@pytest.fixture
def nobody_selected(spark):
    return make_df(spark, [(1, "ORGAO X", "Todos", "Todas", "Todos")], "selections")


@pytest.fixture
def departures(spark):
    rows = [(1, "2012", None, "3"), (1, "2012", None, None), (1, "Total", None, "n/d")]
    return make_df(spark, rows, "departures")


def test_facet_values_and_flow_balance_ignore_selections(
    spark, folder, roster, departures, nobody_selected
):
    panels_df = dashboards.publish_dashboard(
        roster, departures, nobody_selected, folder
    )

    assert values(panels_df, "category") == ["-", "agencies", "total", "with_role"]
    assert values(panels_df, "n") == [0] * 4
    edition_path = get_current_edition_path(spark, folder)
    agencies_df = spark.read.parquet(f"{edition_path}/facet_values").filter(
        "facet = 'agency'"
    )
    assert values(agencies_df, "place", "choice") == [
        (1, "ORGAO A"),
        (2, "Zeta"),
        (3, "Água"),
    ]
    balance_df = spark.read.parquet(f"{edition_path}/flow_balance")
    assert values(balance_df, "flow_year", "net") == [("2010", 1), ("2012", -2)]
    assert values(spark.read.parquet(f"{edition_path}/attrition_summary")) == [
        (2, 3, -1, 150.0)
    ]


def test_partially_failed_rerun_preserves_previous_dashboard(
    spark, folder, roster, departures, nobody_selected, scratch, monkeypatch
):
    def publish(roster_df, label):
        dashboards.publish_dashboard(
            roster_df, departures, nobody_selected, folder, label=label
        )

    def read_label_and_total_entries():
        edition_path = get_current_edition_path(spark, folder)
        (label,) = published.read_metadata(spark, f"{edition_path}/metadata").first()
        return label, sum(
            values(spark.read.parquet(f"{edition_path}/flow_balance"), "entries")
        )

    def simulate_failure(_balance_df):
        raise RuntimeError("power cut")

    with pytest.raises(NoInputError):
        read_label_and_total_entries()
    publish(roster, "Maio de 2025")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(flows, "attrition_summary", simulate_failure)
        publish(roster.union(roster), "Junho de 2025")
    assert read_label_and_total_entries() == ("Maio de 2025", 2)
    publish(roster.union(roster), "Junho de 2025")
    assert read_label_and_total_entries() == ("Junho de 2025", 4)
    assert not list(scratch.iterdir())


def test_current_and_legacy_dashboards_reject_empty_roster(
    folder, roster, departures, nobody_selected
):
    with pytest.raises(EmptyRosterError):
        dashboards.publish_dashboard(
            roster.limit(0), departures, nobody_selected, folder
        )
    with pytest.raises(EmptyRosterError):
        dashboards.publish_legacy_dashboard(
            roster.limit(0), nobody_selected, folder, date.max
        )
    assert not Path(folder).exists()


def test_monthly_dashboards_overwrite_only_rebuilt_months(spark, folder):
    february_rows = [post(key, snapshot="202502") for key in "123"]
    dashboards.publish_monthly_dashboards(
        registry(spark, post("1"), *february_rows), folder
    )
    panels_df = dashboards.publish_monthly_dashboards(
        registry(spark, *february_rows[:2]), folder
    )
    totals_df = panels_df.filter("category = 'total'")
    assert values(totals_df, "snapshot", "n") == [("202501", 1), ("202502", 2)]


def test_rows_with_year_but_no_count_are_quarantined(spark, folder, departures):
    assert values(
        validate_departures(departures, folder), "flow_year", "departures"
    ) == [("2012", 3)]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert values(quarantine_df, "year_text", "quantity_text") == [("2012", None)]


@pytest.mark.parametrize(
    ("pattern", "agencies"),
    [
        ("joão", ["ORGAO A"]),
        ("joao", []),
        ("^água$", ["Água"]),
        ("", ["ORGAO A", "Zeta", "Água"]),
    ],
)
def test_search(roster, pattern, agencies):
    matches_df = views.search_roster(enrich_roster(roster), pattern)
    expected = [(agency, len(agencies), 3) for agency in agencies]
    assert values(matches_df, "agency", "matched", "total") == expected


def test_search_counts_are_scoped_to_selection(roster):
    matches_df = views.search_roster(
        enrich_roster(roster), "zeta", facets.Selection(has_role="Não")
    )
    assert values(matches_df, "matched", "total") == [(1, 2)]


def test_current_month_defaults_to_latest_and_rerun_replaces_label(spark, folder):
    roster_df = make_monthly_roster(
        spark, ("202502", "1", {}), ("202502", "2", {}), ("202503", "1", {})
    )
    select_all_df = make_df(
        spark, [(7, "Todos", "Todos", "Todas", "Todos")], "selections"
    )
    inputs = (
        roster_df,
        make_df(spark, [(1, "2010", "", "1")], "departures"),
        select_all_df,
        folder,
    )

    cases = {
        None: ("202503", "Março de 2025", 1),
        "202502": ("202502", "Fevereiro de 2025", 2),
    }
    for snapshot, expected in cases.items():
        totals_df = dashboards.publish_current_month(*inputs, snapshot).filter(
            "category = 'total'"
        )
        with pytest.raises(EmptyRosterError):
            dashboards.publish_current_month(*inputs, "202504")
        assert values(totals_df, "snapshot", "snapshot_label", "n") == [expected]
        edition_path = get_current_edition_path(spark, folder)
        assert values(published.read_metadata(spark, f"{edition_path}/metadata")) == [
            expected[1:2]
        ]
        assert values(
            spark.read.parquet(f"{edition_path}/flow_balance"), "entries"
        ) == [expected[2]]


def test_export_preserves_values_and_overwrites_previous_export(spark, folder):
    names = [*EDGE_CASE_TEXTS, "NA", "NAN", "nan", 'a\0"b', '"\0\0']
    rows = [
        make_roster_row(person_name=name, role_entry=name)
        for name in [*names, "", None]
    ]
    roster_df = make_df(spark, rows, "published_roster")
    for _ in range(2):
        export_df = dashboards.export_roster(roster_df, folder, "Maio de 2025")
    expected = [(name, name) for name in [None, None, *sorted(names)]]
    assert values(export_df, "person_name", "role_entry") == expected
    csv_text = read_text_files(folder, "part-*")["roster_Maio_de_2025"]
    assert (
        csv_text.startswith("Nome,Órgão de Exercício,")
        and ",A,2010-03-15,2010," in csv_text
    )


def test_export_is_empty_when_selection_matches_no_rows(folder, roster):
    unmatched_selection = facets.Selection(agency="ORGAO X")
    assert dashboards.export_roster(
        roster, folder, "Maio de 2025", unmatched_selection
    ).isEmpty()


def test_export_rejects_path_traversal_in_label(folder, roster):
    with pytest.raises(ValueError):
        dashboards.export_roster(roster, folder, "/../elsewhere")


def test_roster_csv_round_trip(spark, folder):
    roster_df = make_monthly_roster(
        spark, *[("202503", "1", {"role_entry": text}) for text in EDGE_CASE_TEXTS]
    )
    published.write_roster_csv(roster_df, folder)
    assert values(published.read_roster_csv(spark, folder)) == values(
        roster_df, *ROSTER_FIELDS
    )


def test_monthly_rosters_are_written_as_csv_with_labels(spark, folder):
    publish_roster_csv(
        make_monthly_roster(spark, ("202502", "1", {}), ("202503", "1", {})), folder
    )
    publish_roster_csv(
        make_monthly_roster(spark, ("202503", "2", {"grade": "B-I"})), folder
    )
    assert values(published.read_roster_csv(spark, f"{folder}/rosters"), "grade") == [
        "A-I",
        "B-I",
    ]
    march_metadata_df = published.read_metadata(
        spark, f"{folder}/metadata/snapshot=202503"
    )
    assert values(march_metadata_df) == [("Março de 2025",)]


def test_site_folders_round_trip(spark, tmp_path):
    root = tmp_path / "painéis 100%"
    roster_df = make_monthly_roster(
        spark, *[("202503", "1", {"role_entry": text}) for text in EDGE_CASE_TEXTS]
    )
    sites_df = make_df(
        spark, [("3", "Março de 2025")], "folder string, snapshot_label string"
    )
    published.write_site_folders(
        roster_df.selectExpr("*", "'3' as folder"), sites_df, str(root)
    )

    assert sorted(path.name for path in (root / "3").iterdir()) == [
        "metadata.json",
        "roster.csv",
    ]
    files_df = read_site_folders(spark, str(root))
    assert values(load_site_rosters(files_df), "role_entry") == sorted(EDGE_CASE_TEXTS)
    assert values(check_site_readiness(files_df), "site_id", "snapshot_label") == [
        (3, "Março de 2025")
    ]


def test_roster_csv_without_role_labels_has_unknown_roles(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text(
        "Tem Função?,Nome,Órgão de Exercício\r\nSim,nan,NAN\r\n", encoding="utf-8-sig"
    )
    enriched_df = enrich_roster(published.read_roster_csv(spark, str(path)))
    actual = values(
        enriched_df, "person_name", "agency", "has_role", "role_type", "level_order"
    )
    assert actual == [(None, "NAN", "Sim", "Desconhecida", -1)]


def test_departures_csv_bom_and_footer_are_dropped(spark, tmp_path):
    path = tmp_path / "departures.csv"
    path.write_text(
        "Ano,Cargo,Quantidade de Desligamentos\n2020,x,2\n,,\nFiltro:,,\n", "utf-8-sig"
    )
    valid_df = flows.filter_valid_departure_lines(
        published.read_departures_csv(spark, str(path))
    )
    assert values(valid_df, "flow_year", "departures") == [("2020", 2)]


def test_missing_files_return_empty_dataframes_and_pending_label(spark, folder):
    roster_df = published.read_roster_csv(spark, folder)
    assert roster_df.isEmpty() and roster_df.columns == list(ROSTER_FIELDS)
    assert published.read_departures_csv(spark, folder).isEmpty()
    assert values(published.read_metadata(spark, folder)) == [("Atualização Pendente",)]


def test_metadata_round_trips_and_missing_key_defaults_to_unknown(
    spark, tmp_path, folder
):
    published.write_metadata(
        make_df(spark, [("202503",)] * 2, "snapshot string"), folder
    )
    (tmp_path / "other.json").write_text('{"mes": "Maio"}')
    assert values(published.read_metadata(spark, folder)) == [("Março de 2025",)]
    assert values(published.read_metadata(spark, f"{tmp_path}/other.json")) == [
        ("Desconhecida",)
    ]


def test_parses_pay_table_from_tsv(spark, tmp_path):
    path = tmp_path / "pay.tsv"
    path.write_text(
        "Cargo/Função\tValor\tCCE Unitário\nFCE 2 05\tR$ 1.000,50\t0,25\n", "utf-8"
    )
    pay_df = pay.parse_pay_table(published.read_pay_rates_tsv(spark, str(path)))
    assert values(pay_df) == [("FCE 2 05", 2, 5, 1000.5, 0.25)]
