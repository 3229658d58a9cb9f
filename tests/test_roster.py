"""Tests for building a roster and its reports from registry rows, with hand-computed results."""

import random
from datetime import date

import pytest

from cadre import Career
from cadre.operators import flows, links, reports
from cadre.operators.enrich import enrich_roster
from cadre.operators.merges import upsert
from cadre.operators.roster import (
    build_all_careers_roster,
    build_roster,
    build_roster_from_links,
)
from cadre.sources.scratch import stage
from tests.support import (
    TITLE,
    assert_same_rows,
    make_df,
    make_registry_rows,
    post,
    registry,
    role,
    values,
)

LINKS = [
    post("101", person_name=" PESSOA 101 ", step="001", agency="orgao a"),
    role("102", activity="Coordenador-Geral"),
    post("102", cls="especial", step="3", service_entry="02/01/2012"),
    post("103", title=TITLE.lower(), step="6", service_entry="-1"),
    role(
        "103",
        role_code="-1",
        role_level="-1",
        activity="Sem informação",
        agency="ORGAO C",
    ),
    role(
        "103",
        role_code="FCPE-X",
        role_level="1014",
        activity="CHEFE DE INFORMATICA",
        agency="-1",
    )
    | {"role_entry": "0"},
    role("103", role_level="0115", activity="DIRETOR", agency="ORGAO C"),
    post("104", cls=None, step=None, agency="ORGAO C", service_entry="31/02/2015"),
    role("104", title="-1"),
    post("105", cls="B", step="02", service_entry="1/2/2009"),
    post("105", cls="C", agency="ORGAO C"),
    role("105", role_code="-1", activity="Assessor", agency="ORGAO A"),
    role("106", title="ANALISTA DE SISTEMAS"),
    post(None),
    post("99", cls="S", step="IV", agency="ORGAO B", service_entry="20/07/2012"),
    role("99", role_level="0205", activity=None, agency="Sem informação"),
]
CHIEF = "FCE 1.13 - COORDENADOR-GERAL"
UNDATED = "Não informada"
ROSTER = [
    ("101", "ORGAO A", "A-I", "Sem Função", "Não", "15/03/2010", "-"),
    ("102", "ORGAO B", "Especial-III", CHIEF, "Sim", "02/01/2012", "01/06/2023"),
    ("103", "ORGAO A", "A-VI(?)", "FCPE 101.4", "Sim", UNDATED, UNDATED),
    ("104", "ORGAO C", "---", "Sem Função", "Não", "31/02/2015", "-"),
    ("105", "ORGAO A", "B-II", "ASSESSOR", "Sim", "1/2/2009", "01/06/2023"),
    ("99", "ORGAO B", "S-IV", "FCE 2.05", "Sim", "20/07/2012", "01/06/2023"),
]
EXPECTED = [("202501", key, f"PESSOA {key}", *fields) for key, *fields in ROSTER]


@pytest.fixture(scope="module")
def enriched(spark):
    enriched_df = enrich_roster(build_roster(registry(spark, *LINKS)))
    return spark.createDataFrame(enriched_df.toArrow())


def test_build_roster_returns_expected_rows(spark):
    assert_same_rows(build_roster(registry(spark, *LINKS)), EXPECTED)


def test_roster_is_unaffected_by_physical_row_order_and_duplicates(spark):
    rows = make_registry_rows(LINKS + LINKS)
    random.Random(1).shuffle(rows)
    assert_same_rows(
        build_roster(make_df(spark, rows, "registry").repartition(5)), EXPECTED
    )


def test_incremental_link_merge_matches_full_build(spark):
    registry_df = registry(spark, *LINKS)
    odd_df, even_df = (
        stage(links.get_first_links(registry_df.filter(f"row_ord % 2 = {parity}")))
        for parity in (1, 0)
    )
    for existing_df, incoming_df in [(odd_df, even_df), (even_df, odd_df)]:
        merged_df = upsert(existing_df, links.merge_links(existing_df, incoming_df))
        assert_same_rows(build_roster_from_links(merged_df), EXPECTED)


def test_roster_takes_all_values_from_first_row_including_nulls(spark):
    first_post = post("1", person_name=None, agency=None, service_entry=None)
    roster_df = build_roster(registry(spark, first_post, post("1")))
    assert values(roster_df, "person_name", "agency", "service_entry") == [
        (None, "NAN", UNDATED)
    ]


def test_blank_role_agency_overrides_post_agency_but_placeholder_does_not(spark):
    registry_df = registry(
        spark, post("1"), role("1", agency=" "), post("2"), role("2", agency="nan")
    )
    assert values(build_roster(registry_df), "person_key", "agency") == [
        ("1", None),
        ("2", "ORGAO A"),
    ]


def test_links_match_on_exact_id_and_snapshot(spark):
    registry_df = registry(
        spark, post("7"), post("07"), role(" 7"), role("7", snapshot="202502")
    )
    assert values(build_roster(registry_df), "person_key", "has_role") == [
        ("07", "Não"),
        ("7", "Não"),
    ]


def test_rows_with_same_name_merge_when_keyed_by_name(spark):
    registry_df = registry(
        spark, post(None, person_name="ANA"), role("2", person_name="ANA")
    )
    roster_df = build_roster(registry_df, key="person_name")
    assert values(roster_df, "person_key", "has_role") == [("ANA", "Sim")]


def test_custom_career_uses_its_own_title_and_classes(spark):
    auditor_career = Career(title="auditor", class_steps=(("A", 1),))
    registry_df = registry(
        spark, post("1"), post("2", title="Auditor Fiscal", step="2")
    )
    assert values(build_roster(registry_df, auditor_career), "person_key", "grade") == [
        ("2", "A-II(?)")
    ]


def test_person_in_two_careers_has_same_role_in_both(spark):
    registry_df = registry(
        spark, post("1"), post("1", title=" professor", link_type=None), role("1")
    )
    careers = values(build_all_careers_roster(registry_df), "career", "has_role")
    assert careers == [(TITLE, "Sim"), ("PROFESSOR", "Sim")]


def test_kpis_break_year_ties_lexicographically(enriched):
    assert_same_rows(reports.compute_kpis(enriched), [(6, 4, 400 / 6, 3, "2012", 2)])


def test_kpis_and_mean_tenure_handle_empty_roster(enriched):
    empty_df = enriched.filter("agency = 'ORGAO X'")
    assert_same_rows(reports.compute_kpis(empty_df), [(0, 0, 0.0, 0, "-", 0)])
    assert_same_rows(
        reports.mean_tenure(empty_df, date(2026, 2, 28)), [(0, None, None)]
    )


def test_unknown_classes_sort_after_career_classes(enriched):
    classes = values(reports.class_distribution(enriched), "place", "grade_class", "n")
    assert classes == [
        (1, "A", 2),
        (2, "B", 1),
        (3, "ESPECIAL", 1),
        (4, "", 1),
        (5, "S", 1),
    ]


def test_role_reports(enriched):
    expected_types = [("FCE", 2, 50.0, 1), ("Outras Funções", 2, 50.0, 2)]
    assert values(reports.compute_role_type_distribution(enriched)) == expected_types
    expected_levels = [(5, "Nível 05", 1, 1), (13, "Nível 13", 1, 2)]
    assert values(reports.compute_level_histogram(enriched)) == expected_levels
    assert values(reports.mean_level_by_class(enriched)) == [
        ("ESPECIAL", 13, 1, 1),
        ("S", 5, 1, 2),
    ]
    assert values(reports.top_agencies_by_rate(enriched)) == [
        ("ORGAO A", 3, 2, 66.7, 1)
    ]


def make_departure_lines(spark, *yearly_counts):
    report_df = make_df(
        spark, [(1, year, None, count) for year, count in yearly_counts], "departures"
    )
    return flows.filter_valid_departure_lines(report_df)


def test_flow_balance_and_attrition_summary(spark, enriched):
    departures_df = make_departure_lines(
        spark, ("2012", "1"), ("2011", "3"), ("2009", "5"), ("Total", "9")
    )
    balance_df = flows.flow_balance(
        reports.count_entries_by_year(enriched), departures_df
    )
    assert values(balance_df) == [
        ("2010", 1, 0, 1, True, 1),
        ("2011", 0, 3, -3, False, 2),
        ("2012", 2, 1, 1, True, 3),
    ]
    assert_same_rows(flows.attrition_summary(balance_df), [(3, 4, -1, 400 / 3)])


def test_flow_balance_requires_a_valid_departure_in_any_year(spark, enriched):
    entries_df = reports.count_entries_by_year(enriched)
    early_balance_df = flows.flow_balance(
        entries_df, make_departure_lines(spark, ("2009", "5")), since=2011
    )
    empty_balance_df = flows.flow_balance(
        entries_df, make_departure_lines(spark, ("2012", "n/d"))
    )
    assert values(early_balance_df, "flow_year") == ["2012"]
    assert values(flows.attrition_summary(empty_balance_df)) == [(0, 0, 0, 0.0)]
