"""Test column functions against hand-computed expected values."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from cadre import Career
from cadre.functions import dates, grades, numbers, roles, text
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a function's result for each argument or argument tuple."""

    def check_cases(function, cases, data_type="string"):
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        column_names = [f"argument_{position}" for position in range(len(rows[0]))]
        df = make_df(
            spark, rows, ", ".join(f"{name} {data_type}" for name in column_names)
        )
        results = df.select(
            function(*column_names), function(*map(col, column_names))
        ).collect()
        assert {args: row[0] for args, row in zip(cases, results)} == cases
        assert all(by_name == by_column for by_name, by_column in results)

    return check_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    padded = "\t\xa0a b\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\n"
    check(text.strip, {padded: "a b", " ": "", None: None, zero_width: zero_width})


def test_snapshot_label_formats_month_from_file_name(check):
    cases = {
        "202602_Cadastro.csv": "Fevereiro de 2026",
        "v2_20260331_Cadastro.csv": "Março de 2026",
        "202613_Cadastro.csv": "Mês Indefinido de 2026",
        "202600_Cadastro.csv": "Mês Indefinido de 2026",
        "20261_Cadastro.csv": "Data não identificada",
    }
    check(lambda file_name: dates.snapshot_label(dates.snapshot_of(file_name)), cases)


def test_snapshot_end(check):
    check(
        dates.snapshot_end,
        {"202402": date(2024, 2, 29), "202613": None, "undated": None},
    )


def test_roman_step(check):
    unchanged = {step: step for step in ("0001", "7", "iii", "", "00", "0011")}
    check(
        grades.roman_step, {"1": "I", "04": "IV", "006": "VI", None: "-", **unchanged}
    )


def test_is_suspect_step_flags_steps_outside_class_range(check):
    valid = [
        ("A", "V"),
        ("B", "VI"),
        ("C", "VI"),
        ("ESPECIAL", "III"),
        ("S", "9"),
        (None, "-"),
    ]
    suspect = [("A", "VI"), ("B", "7"), ("C", "iii"), ("ESPECIAL", "IV"), ("A", "-")]
    check(
        grades.is_suspect_step,
        dict.fromkeys(valid, False) | dict.fromkeys(suspect, True),
    )


def test_grade_label(check):
    cases = {
        ("ESPECIAL", "III"): "Especial-III",
        ("SEM CLASSE", "I"): "Sem classe-I",
        ("A", "-"): "A--(?)",
        (None, "-"): "---",
        ("", ""): "-",
    }
    check(
        lambda cls, step: grades.grade_label(
            cls, step, grades.is_suspect_step(cls, step)
        ),
        cases,
    )


def test_grade_class(check):
    cases = {
        "Especial-III": "ESPECIAL",
        " b -iv": "B",
        "S": "S",
        "---": "",
        None: "Desconhecida",
    }
    check(grades.grade_class, cases)


def test_date_placeholders_are_case_sensitive(check):
    missing = dict.fromkeys(
        ["-1", "0", "", "nan", "SEM INFORMAÇÃO", None], "Não informada"
    )
    unchanged = {
        date_text: date_text for date_text in ("Sem informação", "NAN", "31/02/2015")
    }
    check(dates.date_or_default, missing | unchanged)


def test_parse_date_requires_valid_date_in_strict_format(check):
    invalid = [
        "31/02/2015",
        "29/02/1500",
        "01/02/15",
        "2015-02-01",
        " 1/2/2009",
        "1/2/2009\n",
    ]
    valid = {
        "15/03/2010": date(2010, 3, 15),
        "1/2/2009": date(2009, 2, 1),
        "1/1/0001": date.min,
    }
    check(dates.parse_date, valid | dict.fromkeys([*invalid, "01/01/0000", None]))


def test_current_and_legacy_year_labels(check):
    current_cases = {
        "15/03/2010": "2010",
        "1/1/0099": "99",
        "31/02/2015": "Desconhecido",
    }
    legacy_cases = {"31/02/2015": "2015", "01/02/15": "2/15"}
    legacy_cases |= dict.fromkeys(["2015", None], "Desconhecido")
    check(
        lambda date_text: dates.year_label(dates.parse_date(date_text)), current_cases
    )
    check(dates.legacy_year_label, legacy_cases)


def test_tenure_years(check):
    cases = {"1/1/2020": 4.0, "1/1/2028": -4.0, None: None}
    check(
        lambda start: dates.tenure_years(dates.parse_date(start), date(2024, 1, 1)),
        cases,
    )


def test_utc_day_ignores_session_time_zone(check):
    datetime_parts = [(2025, 3, 1), (1969, 12, 31, 23)]
    timestamps = [datetime(*parts, tzinfo=timezone.utc) for parts in datetime_parts]
    check(
        dates.utc_day,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_role_activity_maps_placeholders_to_null(check):
    placeholders = ["-1", "0A", "", "SEM INFORMAÇÃO", "CHEFE DE INFORMATICA", None]
    check(roles.role_activity, {"CHEFE": "CHEFE"} | dict.fromkeys(placeholders))


def test_placeholder_marker_is_configurable(check):
    career = Career(placeholder_marker="SEM INFORMA")
    cases = {"CHEFE DE INFORMATICA": "CHEFE DE INFORMATICA", "SEM INFORMAÇÃO": None}
    check(lambda activity: roles.role_activity(activity, career), cases)


def test_role_code(check):
    code_cases = {"FEX": "FCE", "FEX-1": "FCE", "CCE\xa01": "CCE", "FEXA": "FEXA"}
    check(roles.role_code, code_cases | dict.fromkeys(["-1", None]))


def test_role_level(check):
    level_cases = {
        "0113": "1.13",
        "1014": "101.4",
        "05": "5",
        "12345": "12345",
        "1A3": "1A3",
        "0-1": "-1",
    }
    check(roles.role_level, level_cases | dict.fromkeys(["000", "0", "-1", "", None]))


def test_role_label(check):
    cases = {
        ("FCE", "1.13", "CHEFE"): "FCE 1.13 - CHEFE",
        ("FCE", None, None): "FCE",
        (None, "1.13", "CHEFE"): "CHEFE",
        (None, "1.13", None): None,
    }
    check(roles.role_label, cases)


def test_level_order(check):
    fce_levels = {
        "FCE 1.13 - CHEFE": 13,
        " fce 2.05": 5,
        "FCE 1 17": 17,
        "FCE - SETOR 10": 10,
    }
    fce_levels |= {"FCE\n13": 13, "FCE - SETOR\n12": 12}
    other_roles = [
        "FCE 1.18 - SETOR 10",
        "FCE 101.4",
        "FCE 5",
        "FCE13",
        "CCE 1.13",
        "ÉFCE 13",
    ]
    other_roles += ["FCE\n 13", "FCE\n\n13", "FCE\n1.13"]
    no_role = [None, " ", "nan", "Sem Função"]
    check(
        roles.level_order,
        fce_levels | dict.fromkeys(other_roles, 0) | dict.fromkeys(no_role, -1),
    )


def test_role_classes(check):
    cases = {
        -1: ["Sem Função"] * 3,
        0: ["Outras Funções", "Outras Funções", "Outras"],
        5: ["FCE Nível 05", "FCE", "Nível 05"],
    }
    check(lambda level: array(*roles.role_classes(level).values()), cases, "int")


def test_pay_code(check):
    valid = {"FCE 1.13 - CHEFE": "FCE 1 13", " fce 2.05\xa0": "FCE 2 05"}
    check(
        roles.pay_code,
        valid | dict.fromkeys(["FCE 1.13A", "FCE 1 13", "CCE 1.13", None]),
    )


def test_percent(check):
    check(numbers.percent, {(1, 8): 12.5, (3, 2): 150.0, (4, 0): 0.0}, "bigint")


def test_one_decimal_rounds_half_to_even(check):
    check(numbers.one_decimal, {6.25: 6.2, 18.75: 18.8, 66.66: 66.7}, "double")


def test_parses_brazilian_number_formats(check):
    amount = Decimal("1234.56")
    malformed = [
        "1.23,45",
        "1,5",
        "1234",
        "-1,00",
        "1234567890,00",
        "1.234.567.890,00",
        "",
    ]
    check(
        numbers.parse_money,
        dict.fromkeys(["R$ 1.234,56", "R$1234,56", " 1.234,56\xa0"], amount),
    )
    check(
        numbers.parse_decimal,
        {"1.234,56": amount} | dict.fromkeys([*malformed, "R$ 1,00"]),
    )


@pytest.mark.parametrize("rules", [{"title": " "}, {"class_steps": (("A", 7),)}])
def test_career_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        Career(**rules)
