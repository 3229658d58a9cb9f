"""Report tests on small datasets with hand-computed expected results."""

from datetime import date

import pytest

from cadre.models.outlook import forecast_departures
from cadre.operators import audits, facets, flows, movement, reports, trends, views
from cadre.operators.enrich import compare_entry_year_rules, enrich_roster
from cadre.operators.links import get_cohort_keys, get_first_links
from cadre.operators.roster import build_all_careers_roster
from cadre.operators.timeline import Timeline
from cadre.plans.dashboards import publish_legacy_dashboard
from tests.support import (
    TITLE,
    assert_same_rows,
    make_df,
    make_monthly_roster,
    make_roster_row,
    post,
    registry,
    role,
    values,
)

JAN = "202501"
FEB = "202502"
APR = "202504"
MAY = "202505"
CHIEF, ADVISER = "FCE 1.13 - CHEFE", "FCE 2.05"
UNFILTERED_SELECTION = ("Todos", "Todos", "Todas", "Todos")


@pytest.fixture(scope="module")
def months(spark):
    """Return a roster and timeline with no March snapshot.

    Ana transfers and is appointed across the gap, Bia is absent in April, and Caio leaves.
    """
    roster_df = make_monthly_roster(
        spark,
        (JAN, "ana", {"agency": "X", "grade": "A-IV"}),
        (FEB, "ana", {"agency": "X", "grade": "A-V"}),
        (APR, "ana", {"agency": "Y", "grade": "B-I", "role_label": ADVISER}),
        (MAY, "ana", {"agency": "Y", "grade": "B-III", "role_label": CHIEF}),
        (JAN, "bia", {"agency": "Y", "role_label": CHIEF}),
        (FEB, "bia", {"agency": "Y", "role_label": CHIEF}),
        (MAY, "bia", {"agency": "X", "grade": "C-I"}),
        (FEB, "caio", {"agency": None, "grade": "A-II", "role_label": "CCE 1"}),
        (APR, "caio", {"agency": None, "service_entry": "1/1/2009"}),
    )
    return roster_df, Timeline([JAN, FEB, APR, MAY])


def people(spark, *rows):
    return enrich_roster(make_df(spark, rows, "published_roster"))


def test_absence_after_missing_snapshot_counts_as_leaver_and_joiner(months):
    # Count columns: opening headcount, joiners, leavers, transfers in and out, closing headcount.
    assert values(movement.joiners_and_leavers(*months)) == [
        (FEB, "NAN", 0, 1, 0, 0, 0, 1),
        (FEB, "X", 1, 0, 0, 0, 0, 1),
        (FEB, "Y", 1, 0, 0, 0, 0, 1),
        (APR, "NAN", 1, 0, 0, 0, 0, 1),
        (APR, "X", 1, 0, 0, 0, 1, 0),
        (APR, "Y", 1, 0, 1, 1, 0, 1),
        (MAY, "NAN", 1, 0, 1, 0, 0, 0),
        (MAY, "X", 0, 1, 0, 0, 0, 1),
        (MAY, "Y", 1, 0, 0, 0, 0, 1),
    ]


def test_changes_are_detected_across_missing_snapshot_but_not_across_absence(months):
    assert values(movement.count_agency_transfers(*months)) == [("X", "Y", 1, 1, 1)]
    assert values(movement.classify_grade_changes(*months)) == [
        (FEB, "ana", "A-IV", "A-V", 1, "progression", False),
        (APR, "ana", "A-V", "B-I", 1, "promotion", False),
        (APR, "caio", "A-II", "A-I", -1, "regression", True),
        (MAY, "ana", "B-I", "B-III", 2, "jump", True),
    ]
    assert values(movement.roster_changes(*months).filter(f"snapshot != '{APR}'")) == [
        (FEB, "ana", "grade", "A-IV", "A-V"),
        (MAY, "ana", "grade", "B-I", "B-III"),
        (MAY, "ana", "role_label", ADVISER, CHIEF),
    ]


def test_role_spells_are_classified_as_ongoing_left_or_ended(months):
    assert values(movement.role_spells(*months)) == [
        ("ana", APR, MAY, 2, 2, 13, "ongoing"),
        ("bia", JAN, FEB, 2, 1, 13, "left"),
        ("caio", FEB, FEB, 1, 1, 0, "ended"),
    ]


def test_cohort_retention_recovers_after_absence_and_can_reach_zero(months):
    assert values(movement.retention_by_intake(*months)) == [
        (JAN, JAN, 0, 2, 2, 100),
        (JAN, FEB, 1, 2, 2, 100),
        (JAN, APR, 2, 2, 1, 50),
        (JAN, MAY, 3, 2, 2, 100),
        (FEB, FEB, 0, 1, 1, 100),
        (FEB, APR, 1, 1, 1, 100),
        (FEB, MAY, 2, 1, 0, 0),
    ]


def test_monthly_kpis_and_agency_ranks_break_ties_lexicographically(months):
    assert_same_rows(
        trends.monthly_kpi_trend(enrich_roster(months[0])),
        [
            (JAN, 2, 1, 50, 2, "2010", None, None),
            (FEB, 3, 2, 200 / 3, 2, "2010", 1, 1),
            (APR, 2, 1, 50, 1, "2009", -1, -1),
            (MAY, 2, 1, 50, 2, "2010", 0, 0),
        ],
    )
    assert values(trends.get_top_agencies_by_month(*months, k=1)) == [
        (JAN, "X", 1, 1, 0, None),
        (FEB, "X", 1, 1, 0, 1),
        (APR, "Y", 1, 1, 1, 2),
        (MAY, "X", 1, 1, 0, None),
    ]


def test_time_in_grade_ignores_suspect_grades_and_flags_unknown_start(spark):
    grades_by_person = {
        "suspect": ["A-I", "A-II", "A--(?)", "A-II"],
        "unknown": ["A-II"] * 4,
        "long enough": ["A-II"] * 4,
        "recent": ["A-I", "A-I", "A-II", "A-II"],
        "at the top": ["Especial-III"] * 4,
    }
    snapshots = ["202412", "202501", "202601", "202602"]
    roles_by_person = {
        "suspect": {"role_label": CHIEF},
        "long enough": {"role_label": CHIEF},
    }
    rows = [
        (snapshot, person_key, {"grade": grade, **roles_by_person.get(person_key, {})})
        for person_key, grade_history in grades_by_person.items()
        for snapshot, grade in zip(snapshots, grade_history)
    ]
    result_df = movement.compute_time_in_grade(
        make_monthly_roster(spark, *rows), Timeline(snapshots)
    )
    assert values(result_df.drop("grade", "has_role")) == [
        ("long enough", "202412", 14, True, True),
        ("recent", "202601", 1, False, False),
        ("suspect", "202501", 13, False, True),
        ("unknown", "202412", 14, True, None),
    ]


def test_career_comparison_and_secondment_flows(spark):
    registry_df = registry(
        spark,
        *[post("1"), post("1", title=" auditor"), role("1")],
        *[post("2"), role("2", role_level="0205")],
        *[post("3"), role("3", agency="orgao a", role_code="CCE")],
        post("4", title="AUDITOR"),
    )
    secondments_df = trends.compute_secondment_flows(get_first_links(registry_df))
    assert values(secondments_df) == [(JAN, "ORGAO A", "ORGAO B", 2, 2, 1)]
    assert values(trends.compare_careers(build_all_careers_roster(registry_df))) == [
        (JAN, TITLE, 3, 3, 100, 2, 9, 1),
        (JAN, "AUDITOR", 2, 1, 50, 2, 13, 2),
    ]


def test_registry_audits(spark):
    registry_df = registry(
        spark,
        *[
            post("1", step="6"),
            post("1", step="6"),
            role("1"),
            role("1", activity="Outra"),
        ],
        *[role("1", title="-1"), role("1", link_type="3")],
        post(None, step=" "),
        post("2", title="AUDITOR", person_name="PESSOA 1", step=" -1\t"),
        post("1", snapshot=FEB),
    )
    january_df = audits.registry_reconciliation(registry_df).filter(
        f"snapshot = '{JAN}'"
    )
    assert values(january_df.drop("snapshot")) == [
        ("base_extra", 1, 1),
        ("base_used", 1, 0),
        ("no_key", 1, 0),
        ("other_link", 1, 0),
        ("outside_cohort", 1, 0),
        ("role_extra", 1, 0),
        ("role_rejected", 1, 0),
        ("role_used", 1, 0),
    ]
    # Metric columns: rows, nulls, blanks, padded values, placeholders, distinct values, max length.
    assert values(
        audits.registry_field_profile(registry_df).filter("field_name = 'step'")
    ) == [
        (JAN, "step", 8, 4, 1, 1, 1, 3, 4),
        (FEB, "step", 1, 0, 0, 0, 0, 1, 1),
    ]
    assert values(audits.find_name_collisions(registry_df)) == [(JAN, "PESSOA 1", 2, 1)]
    assert values(audits.audit_suspect_grades(registry_df)) == [
        ("1", "A-VI(?)", JAN, JAN, 1, 1, False)
    ]


def test_top_agencies_break_cutoff_ties_by_code_point_and_count_null_flags_in_total(
    spark,
):
    tied_rows = [make_roster_row(agency=name) for name in ["Água", "a", *"BCDEFGHIZ"]]
    roster_df = people(
        spark,
        *tied_rows,
        make_roster_row(agency="z"),
        make_roster_row(agency="z", has_role=None),
    )
    assert values(reports.top_agencies_by_role(roster_df)) == [
        *((name, "Não", 1, 1, rank) for rank, name in enumerate("BCDEFGHIZ", 2)),
        ("z", "Não", 1, 2, 1),
    ]


def test_grade_and_class_reports_handle_null_and_nonstandard_role_flags(spark):
    pairs = [
        *[("B-I", "Sim")] * 3,
        ("B-I", "SIM"),
        ("B-I", None),
        ("---", "Não"),
        (None, "Sim"),
    ]
    roster_df = people(
        spark, *(make_roster_row(grade=grade, has_role=flag) for grade, flag in pairs)
    )
    assert values(reports.count_by_grade_and_role(roster_df)) == [
        ("---", "Não", 1, 100, 1),
        ("B-I", "SIM", 1, 25, 2),
        ("B-I", "Sim", 3, 75, 2),
    ]
    assert values(reports.build_class_role_matrix(roster_df)) == [
        ("", 0, 1, 2),
        ("B", 3, 0, 1),
    ]
    detail_df = views.build_detail_view(
        roster_df, facets.Selection(has_role="Sim", entry_year="2010")
    )
    assert detail_df.columns[7:] == ["grade_class", "entry_year", "role_summary"]
    assert values(detail_df, "grade_class") == ["B", "B", "B", "Desconhecida"]


def test_selection_kpis_include_selections_with_no_matches(spark):
    roster_df = people(
        spark,
        make_roster_row(role_label=CHIEF),
        make_roster_row(agency="Todos", service_entry="-"),
        *[make_roster_row(agency=None, has_role=None, service_entry="1/1/2012")] * 2,
    )
    filters = [
        UNFILTERED_SELECTION,
        ("Todos", "Não", "A", "Todos"),
        ("ORGAO A", "Todos", "Todas", "2012"),
    ]
    selections_df = make_df(
        spark, [(i, *selection) for i, selection in enumerate(filters)], "selections"
    )
    assert values(facets.selection_kpis(roster_df, selections_df)) == [
        (0, 4, 1, 25, 2, "2012"),
        (1, 1, 0, 0, 1, "Desconhecido"),
        (2, 0, 0, 0, 0, "-"),
    ]


def test_legacy_dashboard_matches_invalid_date_by_year_suffix(spark, folder):
    rows = [
        make_roster_row(service_entry=date_str, role_label=CHIEF)
        for date_str in ("31/02/2015", "2015-02-01")
    ]
    selections = [
        (1, *UNFILTERED_SELECTION[:3], "2015"),
        (2, *UNFILTERED_SELECTION[:3], "1999"),
    ]
    inputs = make_df(spark, rows, "published_roster"), make_df(
        spark, selections, "selections"
    )
    assert values(publish_legacy_dashboard(*inputs, folder, date(2026, 1, 1))) == [
        (1, "class_distribution", "A", 100, 1),
        (1, "mean_level_by_class", "A", 13, 1),
        (1, "mean_tenure", "Todos", None, 1),
        (1, "top_agencies", "ORGAO A", 1, 1),
        (2, "mean_tenure", "Todos", None, 1),
    ]


def test_years_to_role(spark):
    role_dates = [
        "15/03/2010",
        "15/03/2014",
        "15/03/2018",
        "15/03/2030",
        "14/03/2010",
        "31/02/2020",
    ]
    roster_df = people(
        spark,
        *(
            make_roster_row(role_label=CHIEF, role_entry=date_str)
            for date_str in role_dates
        ),
    )
    assert_same_rows(reports.compute_years_to_role(roster_df), [(13, 4, 8, 6)])


def test_departure_forecasts_are_linear_and_clamped_at_zero(spark):
    counts = [(1, "2020", "1"), (1, "2020", "1"), (1, "2022", "6"), (1, "2009", "99")]
    counts += [(2, "2015", "9"), (2, "2016", "4"), (3, "2012", "7"), (3, "2021", "n/d")]
    departures_df = make_df(
        spark, [(unit, year, TITLE, n) for unit, year, n in counts], "departures"
    )
    assert_same_rows(
        forecast_departures(flows.filter_valid_departure_lines(departures_df)),
        [(1, 2, 2, 2023, 8), (2, 2, -5, 2023, 0), (3, 1, 0, 2023, 7)],
    )


def test_unpivot_flows_keeps_zero_entry_and_departure_counts(spark):
    entry_counts = [("2009", 7), ("2010", 3), ("2011", 2)]
    entries_df = make_df(spark, entry_counts, "entry_year string, n bigint")
    departures = [
        (1, "2011", None, "1"),
        (2, "2011", None, "4"),
        (1, "2013", None, "6"),
    ]
    balance_df = flows.flow_balance(
        entries_df,
        flows.filter_valid_departure_lines(make_df(spark, departures, "departures")),
    )
    assert values(flows.unpivot_flows(balance_df), "flow_year", "movement", "n") == [
        ("2010", "Desligamentos", 0),
        ("2010", "Ingressos", 3),
        ("2011", "Desligamentos", 5),
        ("2011", "Ingressos", 2),
        ("2013", "Desligamentos", 6),
        ("2013", "Ingressos", 0),
    ]
    assert flows.unpivot_flows(balance_df.limit(0)).collect() == []


def test_cohort_keys_are_distinct_ids_with_matching_title_per_snapshot(spark):
    links = [
        *[post("1"), post("1"), post("1", cls="B"), post("1", snapshot=FEB)],
        *[
            post("01"),
            post("1 ", link_type="1"),
            post("2", title=f"x {TITLE.lower()} sênior"),
        ],
        *[
            post(None),
            role("3"),
            post("4", title=None),
            post("2", snapshot=FEB, title="Auditor"),
        ],
    ]
    assert values(
        get_cohort_keys(registry(spark, *links)), "snapshot", "person_id"
    ) == [
        (JAN, "01"),
        (JAN, "1"),
        (JAN, "1 "),
        (JAN, "2"),
        (FEB, "1"),
    ]


def test_facet_cube_counts_unknown_values_only_when_dimension_is_unfiltered(spark):
    rows = [
        make_roster_row(grade=None, service_entry=None, role_label=CHIEF),
        make_roster_row(grade=None, service_entry=None, has_role="SIM"),
        *[make_roster_row(agency=None, has_role=None)] * 2,
        make_roster_row(agency="Todos", grade=None, service_entry=None, has_role=None),
    ]
    cube_df = facets.build_facet_cube(
        enrich_roster(make_df(spark, rows, "published_roster"))
    )
    expected = [
        (*UNFILTERED_SELECTION, 5, 1, 20.0, 2, "Desconhecido"),
        ("ORGAO A", "Todos", "Todas", "Todos", 2, 1, 50.0, 1, "Desconhecido"),
        ("ORGAO A", "Sim", "Todas", "Todos", 1, 1, 100.0, 1, "Desconhecido"),
        ("Todos", "Sim", "Todas", "Todos", 1, 1, 100.0, 1, "Desconhecido"),
        ("Todos", "Todos", "A", "Todos", 2, 0, 0.0, 0, "2010"),
        ("Todos", "Todos", "A", "2010", 2, 0, 0.0, 0, "2010"),
        ("Todos", "Todos", "Todas", "2010", 2, 0, 0.0, 0, "2010"),
    ]
    assert_same_rows(cube_df, expected)


def test_entry_year_rules_differ_on_invalid_dates_and_short_years(spark):
    dates = [
        "15/03/2015",
        "15/03/2015",
        "31/02/2015",
        "01/02/15",
        "1/1/0999",
        "2015-03-15",
        None,
    ]
    roster_df = make_df(
        spark,
        [make_roster_row(service_entry=date_str) for date_str in dates],
        "published_roster",
    )
    comparison_df = compare_entry_year_rules(roster_df)
    assert values(comparison_df, "entry_year", "earlier_n", "current_n", "both_n") == [
        ("0999", 1, 0, 0),
        ("2/15", 1, 0, 0),
        ("2015", 3, 2, 2),
        ("999", 0, 1, 0),
        ("Desconhecido", 2, 4, 2),
    ]
