"""Tests for departure reports and order-dependent values, with hand-computed expected rows."""

from pathlib import Path

from cadre.operators.conflicts import find_order_dependent_values
from cadre.operators.flows import filter_valid_departure_lines
from cadre.plans.departures import compile_departure_reports
from cadre.sources.published import read_departures_csv
from tests.support import make_df, post, registry, role, read_text_files, values

HEADER = "Ano,Cargo,Quantidade de Desligamentos\n"


def notices(spark, *rows):
    notice_rows = [
        (n, person_id, title, f"ORGAO {n}", date_str)
        for n, (person_id, title, date_str) in enumerate(rows)
    ]
    return make_df(spark, notice_rows, "departure_notices")


def test_counts_leaver_once_per_career_in_year_of_latest_notice(spark, folder):
    notices_df = notices(
        spark,
        ("1", "Auditor", "31/12/2023"),
        ("1", " AUDITOR\xa0", "\t2/1/2024 "),
        ("1", "auditor", "2/1/2024"),
        ("1 ", "Auditor", "05/05/2024"),
        ("-9", "Auditor", "05/05/0999"),
        ("1", 'Técnico, "A"/..', "01/01/2020"),
        ("1", "Auditor", "31/02/2025"),
        (None, "Auditor", "01/01/2024"),
        ("2", " sem informação", "01/01/2024"),
        ("2", None, "01/01/2024"),
    )
    assert values(compile_departure_reports(notices_df, folder)) == [
        ("AUDITOR", "2024", 2, 4),
        ("AUDITOR", "999", 1, 1),
        ('TÉCNICO, "A"/..', "2020", 1, 1),
    ]
    assert list(read_text_files(f"{folder}/reports", "part-*").values()) == [
        f"{HEADER}999,AUDITOR,1\n2024,AUDITOR,2\n",
        f'{HEADER}2020,"TÉCNICO, ""A""/..",1\n',
    ]
    assert values(
        spark.read.parquet(f"{folder}/quarantine"), "notice_id", "reason"
    ) == [
        (6, "no valid date"),
        (7, "no person id"),
        (8, "no career"),
        (9, "no career"),
    ]
    (auditor_report_dir,) = Path(folder).glob("reports/report=auditor-*")
    departures_df = filter_valid_departure_lines(
        read_departures_csv(spark, str(auditor_report_dir))
    )
    assert values(departures_df, "flow_year", "departures") == [("2024", 2), ("999", 1)]


def test_rerun_overwrites_all_reports_and_similar_titles_do_not_collide(spark, folder):
    compile_departure_reports(notices(spark, ("1", "Auditor", "1/1/2020")), folder)
    titles = ["X" * 300 + "É", "X" * 300 + "Ê"]
    compile_departure_reports(
        notices(spark, *(("1", title, "1/1/2021") for title in titles)), folder
    )
    reports = read_text_files(f"{folder}/reports", "part-*").values()
    assert sorted(reports) == [f"{HEADER}2021,{title},1\n" for title in titles]
    assert compile_departure_reports(notices(spark), folder).isEmpty()
    assert not read_text_files(f"{folder}/reports", "part-*")


def test_values_conflict_only_if_different_after_cleaning_and_overrides(spark):
    links = [
        *[
            post("same"),
            post("same", step="I", agency=" orgao a"),
            role("same"),
            role("same"),
        ],
        *[post("posts", person_name=" "), post("posts", cls="B", agency="ORGAO C")],
        *[post("masked"), post("masked", agency="ORGAO C"), role("masked")],
        *[
            role("open", agency="-1"),
            role("open", role_level="0114"),
            role("open", agency=""),
        ],
        *[post("open", agency="ORGAO B"), post("open")],
        *[
            post("agrees", agency="ORGAO B"),
            role("agrees"),
            role("agrees", agency=None),
        ],
        *[role("outsider"), role("outsider", agency="ORGAO C", role_entry=None)],
        *[post(None), post(None, cls="B"), post("same", snapshot="202502", cls="C")],
    ]
    assert values(
        find_order_dependent_values(registry(spark, *links)).drop("snapshot")
    ) == [
        ("open", "agency", "ORGAO B", 3),
        ("open", "role_label", "FCE 1.13 - CHEFE", 2),
        ("posts", "agency", "ORGAO A", 2),
        ("posts", "grade", "A-I", 2),
        ("posts", "person_name", None, 2),
    ]


def test_handles_skewed_id_with_100_million_post_role_pairs(spark):
    posts = (post("-9", person_name="SIGILOSO", agency=f"O{n}") for n in range(10_000))
    roles = (role("-9", agency=f"O{n}") for n in range(5_000, 15_000))
    conflicts_df = find_order_dependent_values(
        registry(spark, *posts, *roles, role("-9", agency="0"))
    )
    assert values(conflicts_df) == [("202501", "-9", "agency", "O5000", 15_000)]


def test_conflict_detection_handles_duplicate_rows_and_null_snapshots(spark):
    links = [
        *[
            post("undated", snapshot=None),
            post("undated", snapshot=None, cls="B"),
            post("undated"),
        ],
        *[post("blank", snapshot=""), post("blank", snapshot=None, cls="B")],
        *[post("", person_name=None), post("")],
        *[post("twice", row_ord=90), post("twice", row_ord=90)],
        *[
            post("unplaced", row_ord=None),
            role("unplaced"),
            role("unplaced", agency="ORGAO C"),
        ],
        *[post("left"), role("left"), role("left", agency="ORGAO C")],
        *[
            role("left", snapshot="202502"),
            role("left", snapshot="202502", agency="ORGAO C"),
        ],
    ]
    assert values(find_order_dependent_values(registry(spark, *links))) == [
        (None, "undated", "grade", "A-I", 2),
        ("202501", "", "person_name", None, 2),
        ("202501", "left", "agency", "ORGAO B", 2),
    ]
    assert find_order_dependent_values(registry(spark, post("1"), role("1"))).isEmpty()
    assert find_order_dependent_values(registry(spark)).isEmpty()
