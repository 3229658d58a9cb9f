"""Tests for reading standalone CSV dumps in parallel splits, using edge-case and malformed files."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest

from cadre.errors import MalformedFileError, MissingColumnsError, NoInputError
from cadre.operators.roster import build_roster
from cadre.operators.timeline import Timeline
from cadre.plans.ingest import ingest_dumps, read_ingested_registry
from cadre.plans.rosters import publish_roster_from_dumps
from cadre.schemas import DUMP_FIELDS, DUMP_HEADERS, MISSING_MARKERS
from cadre.session import settings
from cadre.sources import splits
from cadre.sources.dumps import DUMP_DIALECT, conform_registry
from tests.support import (
    assert_same_rows,
    make_dump_bytes,
    post,
    registry,
    role,
    split_records,
    values,
)

# Includes a value that looks like a full record and values that end at a possible field boundary.
MULTILINE_VALUES = [
    "a\nb",
    "a\r\nb",
    "\r",
    "\n\n",
    'x"\n"y',
    "a;\n",
    "\\\n",
    f"\n{';' * 11}\n",
]
RAW_FIELDS = [
    *[
        "",
        "x",
        " é ",
        "NA",
        '"NA"',
        '""',
        '""""',
        'x"y',
        ' "x"',
        '"x"y"',
        "\\",
        "\0",
        "\x85",
    ],
    *[
        '"a;b"',
        '"a;"',
        '"a\nb"',
        '"\r\n\n"',
        '"\r"',
        '"a""\n""b"',
        '"\n1;2;3\n"',
        '";""\n"',
    ],
]


def override_split_size(spark, size_bytes):
    conf = {
        "spark.sql.files.maxPartitionBytes": size_bytes,
        "spark.sql.files.openCostInBytes": size_bytes,
    }
    return settings(spark, {key: str(value) for key, value in conf.items()})


@pytest.fixture
def scans(monkeypatch):
    """Record which task read each split, as one mapping per scan of the input files."""
    recorded_scans, original_stage = [], splits.stage

    def record_scan(df, work_dir):
        staged_df = original_stage(df, work_dir)
        if "report" in staged_df.columns:
            reports_df = staged_df.filter("report is not null").selectExpr(
                "split", "input_file_name()"
            )
            recorded_scans.append(dict(reports_df.collect()))
        return staged_df

    monkeypatch.setattr(splits, "stage", record_scan)
    return recorded_scans


def test_quote_states_match_sequential_parser():
    rng = random.Random(1)
    for _ in range(5_000):
        text = "".join(rng.choices('a;"""\n\r', k=rng.randrange(14)))
        expected = tuple(split_records(prefix + text, ";")[1] for prefix in ("", '"\n'))
        assert splits.ends_inside_quotes(text, DUMP_DIALECT) == expected, repr(text)


@pytest.mark.parametrize(("size", "length"), [(1, 2), (7, 12), (150, 200)])
def test_parsed_records_are_independent_of_split_boundaries(
    spark, tmp_path, folder, monkeypatch, size, length
):
    monkeypatch.setattr(splits, "_split_size", lambda spark, files: size)
    rng, files, expected = random.Random(size), [], []
    for file_index in range(2):
        rows = (
            ";".join(rng.choices(RAW_FIELDS, k=rng.choice([1, 3, 3])))
            for _ in range(length)
        )
        line_endings = rng.choices(["\n", "\r\n", "\r", "\n\n"], k=length)
        text = '\nA;"B\n";C' + "".join(
            ending + row for ending, row in zip(line_endings, rows)
        )
        (tmp_path / f"{file_index} %41.csv").write_bytes(text.encode("latin-1"))
        files.append(
            splits.CsvFile(f"file:{tmp_path}/{file_index} %41.csv", len(text), "ABC")
        )
        for record_no, record in enumerate(split_records(text, ";")[0][1:], 1):
            a, _, c, *_ = [
                None if v in MISSING_MARKERS else v for v in [*record, "", ""]
            ]
            expected.append((file_index, record_no, c, a))
    actual_df = splits.read_csv_splits(
        spark, files, {"c": "C", "a": "A"}, DUMP_DIALECT, folder
    )
    assert_same_rows(actual_df, expected)


def test_multiline_values_produce_correct_roster_across_tasks(
    spark, tmp_path, folder, scans, scratch
):
    rng = random.Random(3)
    links = [
        make_link(
            str(rng.randrange(150)),
            agency=f"ORGAO {i}",
            activity=rng.choice(MULTILINE_VALUES),
        )
        for i, make_link in enumerate(rng.choices([post, role], k=1_000))
    ]
    links[500:500] = [
        post("long"),
        role("long", activity="wider than three splits\n" * 800),
    ]
    (tmp_path / "202501_Cadastro.csv").write_bytes(make_dump_bytes(links))
    with override_split_size(spark, 5_000):
        roster_df = publish_roster_from_dumps(spark, str(tmp_path), folder)

    assert_same_rows(roster_df, build_roster(registry(spark, *links)).collect())
    first_scan, second_scan = scans
    assert 3 < len(second_scan) < len(first_scan)
    assert (
        set(Counter(first_scan.values()).values())
        == set(Counter(second_scan.values()).values())
        == {1}
    )
    assert not list(scratch.iterdir())


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_dump_without_multiline_values_is_scanned_once(
    spark, tmp_path, folder, scans, quoting
):
    links = [post(str(i), activity='"a"; b') for i in range(1, 301)]
    (tmp_path / "202501_Cadastro.csv").write_bytes(
        make_dump_bytes(links, quoting=quoting)
    )
    with override_split_size(spark, 5_000):
        records_df = ingest_dumps(spark, str(tmp_path), folder)
    assert values(records_df, "record_no", "person_id") == [
        (n, str(n)) for n in range(1, 301)
    ]
    (scan,) = scans
    assert len(scan) > 4


def test_only_final_write_scans_all_staged_records(
    spark, tmp_path, folder, monkeypatch
):
    links = [{"person_id": str(i)} for i in range(1, 50_001)]
    (tmp_path / "202501_Cadastro.csv").write_bytes(make_dump_bytes(links))
    scanned_row_counts = []

    def track_scanned_rows(func):
        def wrapper(df):
            with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
                probe_df = df.select("*")
                probe_df.collect()
            leaves = probe_df._jdf.queryExecution().executedPlan().collectLeaves()
            leaf_metrics = (
                leaves.apply(index).metrics() for index in range(leaves.size())
            )
            scanned_row_counts.append(
                sum(metrics.apply("numOutputRows").value() for metrics in leaf_metrics)
            )
            return func(df)

        return wrapper

    monkeypatch.setattr(
        splits, "_with_quote_states", track_scanned_rows(splits._with_quote_states)
    )
    monkeypatch.setattr(Timeline, "of", track_scanned_rows(Timeline.of))
    records_df = ingest_dumps(spark, str(tmp_path), folder)
    assert values(records_df, "record_no", "person_id") == [
        (n, str(n)) for n in range(1, 50_001)
    ]
    report_scan_rows, timeline_scan_rows = scanned_row_counts
    assert report_scan_rows < len(links) / 2 and timeline_scan_rows == 1


def test_ingested_values_round_trip_and_build_roster(spark, tmp_path, folder, scratch):
    texts = [*MULTILINE_VALUES, " 007 ", '"', "\\", "na", "ÿ;"]
    links = [role(str(i), activity=text) for i, text in enumerate(texts)]
    links += [post("0"), post("0"), post(None, title="Auditor"), {}]
    (tmp_path / "202501_Cadastro.csv").write_bytes(
        make_dump_bytes([*links, {"title": "NA", "cls": "null"}])
    )

    records_df = ingest_dumps(spark, str(tmp_path), folder)

    expected = [
        (n, *map(link.get, DUMP_FIELDS)) for n, link in enumerate([*links, {}], 1)
    ]
    assert values(records_df, "record_no", *DUMP_FIELDS) == expected
    roster_df = build_roster(read_ingested_registry(spark, folder), key="person_key")
    assert values(roster_df, "snapshot", "role_label") == [
        ("202501", "FCE 1.13 - A\nB")
    ]
    assert not list(scratch.iterdir())


def ingest(spark, inbox_dir, output_dir, dumps_by_month):
    inbox_dir.mkdir()
    for month, content in dumps_by_month.items():
        (inbox_dir / f"{month}_Cadastro.csv").write_bytes(content)
    return values(
        ingest_dumps(spark, str(inbox_dir), output_dir), "snapshot", "person_id"
    )


def test_rerun_overwrites_only_reloaded_months(spark, tmp_path, folder):
    initial_dumps = dict.fromkeys(
        ["202501", "202502", "202503"], make_dump_bytes([post("a"), post("b")])
    )
    ingest(spark, tmp_path / "first", folder, initial_dumps)
    corrected_dumps = {
        "202502": make_dump_bytes([post("c")]),
        "202503": make_dump_bytes([]),
    }
    stored_rows = ingest(spark, tmp_path / "second", folder, corrected_dumps)
    assert stored_rows == [("202501", "a"), ("202501", "b"), ("202502", "c")]


def test_month_is_cleared_only_when_dump_has_no_records(spark, tmp_path, folder):
    header = make_dump_bytes([], [*DUMP_FIELDS, "A\nB\n" * 100])
    edge_case_dumps = {
        "202501": header + b"\r\n" * 200,
        "202502": header + b"\n" * 400 + b";\n",
        "202503": make_dump_bytes([post("b", activity="x\n" * 300)]),
        "202504": make_dump_bytes([post("c"), post("c")]),
    }
    ingest(
        spark,
        tmp_path / "first",
        folder,
        dict.fromkeys(edge_case_dumps, make_dump_bytes([post("a")])),
    )
    with override_split_size(spark, 300):
        stored_rows = ingest(spark, tmp_path / "second", folder, edge_case_dumps)
    assert stored_rows == [
        ("202502", None),
        ("202503", "b"),
        ("202504", "c"),
        ("202504", "c"),
    ]


def test_malformed_dump_fails_job_and_preserves_existing_output(
    spark, tmp_path, folder, scratch
):
    ingest(spark, tmp_path / "good", folder, {"202501": make_dump_bytes([post("a")])})
    files_before = {path: path.read_bytes() for path in Path(folder).rglob("*.parquet")}
    plain_dump, multiline_dump = (
        make_dump_bytes([post("b", activity=text)] * 20) for text in ("x", "x\n" * 150)
    )
    extra_field_record = b'"' + b"x\n" * 900 + b'"' + b";" * 12 + b"\n"
    cases = [
        (b"", MalformedFileError, "no header"),
        (plain_dump + b'1;"open\n' + plain_dump, MalformedFileError, "unclosed quote"),
        (
            plain_dump + b";" * 12 + b"\n" + plain_dump,
            MalformedFileError,
            "longer than the header",
        ),
        (
            multiline_dump + extra_field_record,
            MalformedFileError,
            "longer than the header",
        ),
        (make_dump_bytes([], DUMP_FIELDS[2:]), MissingColumnsError, "lacks NOME"),
    ]
    for i, (content, error_type, message) in enumerate(cases):
        with override_split_size(spark, 1_000), pytest.raises(
            error_type, match=f"202502_Cadastro.*{message}"
        ):
            ingest(
                spark,
                tmp_path / str(i),
                folder,
                {"202501": plain_dump, "202502": content},
            )
    with pytest.raises(NoInputError):
        ingest(spark, tmp_path / "none", folder, {})
    assert {
        path: path.read_bytes() for path in Path(folder).rglob("*.parquet")
    } == files_before
    assert not list(scratch.iterdir())


def test_table_with_dump_headers_conforms_to_registry_schema(spark):
    header_to_field = {
        f" {DUMP_HEADERS[name].lower()}": name for name in DUMP_FIELDS[1:-1]
    }
    raw_df = spark.createDataFrame(
        [(7, "NA", *header_to_field.values())], ["line", "ATIVIDADE", *header_to_field]
    )
    (row,) = conform_registry(raw_df, keep=["line"]).collect()
    assert (row.line, row.person_key, row.person_id) == (7, "person_name", None)
    assert (row.agency, row.activity, row.link_type) == ("agency", None, "2")
