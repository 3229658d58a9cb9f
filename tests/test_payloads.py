"""Fuzz tests for parsing CSV payloads into records, using randomly generated edge cases."""

import random

import pytest

from cadre.schemas import MISSING_MARKERS
from cadre.sources import payloads
from tests.support import assert_same_rows, make_df, split_records

DIALECT = payloads.Dialect("utf-8", ";")
HEADERS = {"c": "C", "absent": "Z", "a": "A"}
FIELDS = [
    *["", "x", " é ", "NA", '"NA"', '""', '""""', 'x"y', ' "x"', '"x"y"', '"x" ', "\\"],
    *['"a;b"', '"a\nb"', '"\r\n\n"', '"\r"', '"a""b"', "\N{BYTE ORDER MARK}x"],
    *["\x85\x0b", "x" * 40, "\0\x01\x02", '"\0;\x01\x03"'],
]
LINE_ENDS = ["\n", "\r\n", "\r", "\n\n", "\r\r\n"]


def generate_random_csv(rng):
    """Generate CSV text with full records, a mix of full and short records, or random characters."""
    kind = rng.choice(["full", "short", "noise"])
    if kind == "noise":
        return "A;B;C\n" + "".join(rng.choices('ab;""\n\r \0', k=rng.randrange(25)))
    field_counts = [3] if kind == "full" else [1, 2, *[3] * 60]
    records = (
        ";".join(rng.choices(FIELDS, k=rng.choice(field_counts))) for _ in range(200)
    )
    return "\nA;B;C" + "".join(rng.choice(LINE_ENDS) + record for record in records)


@pytest.mark.parametrize("block_bytes", [1, 500, payloads.BLOCK_BYTES])
def test_parsed_records_are_independent_of_block_size(spark, monkeypatch, block_bytes):
    rng = random.Random(9)
    csv_texts = [generate_random_csv(rng) for _ in range(400)]
    expected = []
    for file_id, text in enumerate(csv_texts):
        (_, *records), has_unclosed_quote = split_records(text, ";")
        if not has_unclosed_quote and all(len(record) <= 3 for record in records):
            for record_no, record in enumerate(records, 1):
                a, _, c, *_ = [
                    None if v in MISSING_MARKERS else v for v in [*record, "", ""]
                ]
                expected.append((file_id, record_no, c, None, a))
    rows = [(file_id, text.encode(), None) for file_id, text in enumerate(csv_texts)]
    monkeypatch.setattr(payloads, "BLOCK_BYTES", block_bytes)

    files_df = make_df(spark, rows, "file_id bigint, payload binary, member int")
    actual_df = payloads.csv_rows(
        files_df, HEADERS, DIALECT, ["file_id"], withhold_flawed=True
    )

    assert_same_rows(actual_df.filter("outline is null").drop("outline"), expected)
