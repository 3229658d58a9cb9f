"""Test data builders and assertion helpers. All people and agencies are fictional."""

import csv
import io
import math
import re
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from cadre import IT_ANALYSTS
from cadre.schemas import (
    DUMP_FIELDS,
    DUMP_HEADERS,
    MONTHLY_ROSTER_SCHEMA,
    TABLE_SCHEMAS,
)

TITLE = IT_ANALYSTS.title
START_TIME = datetime(2025, 3, 5, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.replace("`", "").split(",")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def post(person_id, **fields):
    """Build the employment record for a cohort member's permanent post."""
    return {
        "person_id": person_id,
        "person_name": f"PESSOA {person_id}",
        "title": TITLE,
        "cls": "A",
        "step": "1",
        "agency": "ORGAO A",
        "service_entry": "15/03/2010",
        "link_type": "2",
        **fields,
    }


def role(person_id, **fields):
    """An appointment, labelled "FCE 1.13 - CHEFE" unless told otherwise."""
    return {
        "person_id": person_id,
        "person_name": f"PESSOA {person_id}",
        "title": "Sem informação",
        "role_code": "FEX",
        "role_level": "0113",
        "activity": "Chefe",
        "agency": "ORGAO B",
        "role_entry": "01/06/2023",
        "link_type": "1",
        **fields,
    }


def make_registry_rows(records, start=1):
    """Build registry rows, defaulting to sequential ``row_ord`` and the January 2025 snapshot."""
    return [
        {"row_ord": row_ord, "snapshot": "202501", "loaded_at": START_TIME, **record}
        for row_ord, record in enumerate(records, start)
    ]


def registry(spark, *records):
    return make_df(spark, make_registry_rows(records), "registry")


def make_roster_row(**fields):
    """Build a roster row, overriding the defaults with ``fields``."""
    return {
        "person_name": "PESSOA",
        "agency": "ORGAO A",
        "grade": "A-I",
        "role_label": "Sem Função",
        "has_role": "Sim" if "role_label" in fields else "Não",
        "service_entry": "15/03/2010",
        "role_entry": "-",
        **fields,
    }


def make_monthly_roster(spark, *rows):
    """Build a roster DataFrame from (snapshot, person_key, field overrides) tuples."""
    roster_rows = [
        make_roster_row(snapshot=month, person_key=key, **fields)
        for month, key, fields in rows
    ]
    return make_df(spark, roster_rows, MONTHLY_ROSTER_SCHEMA)


def make_dump_bytes(records, fields=DUMP_FIELDS, spell=str, **dialect):
    """Serialize the given columns to CSV dump bytes, applying ``spell`` to each header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", **dialect)
    writer.writerow(spell(DUMP_HEADERS.get(name, name)) for name in fields)
    writer.writerows([record.get(name) for name in fields] for record in records)
    return buffer.getvalue().encode("latin-1", "replace")


def split_records(text, delimiter):
    """Parse CSV text and return its complete records and whether it has an unterminated quote."""
    quoted_pattern = re.compile(r'"((?:[^"]|"")*)"(?!")')
    unquoted_pattern = re.compile(rf"([^{delimiter}\r\n]*)(.?)", re.DOTALL)
    records, record, position = [], [], 0
    while position < len(text) or record:
        value = ""
        is_quoted = text.startswith('"', position)
        if is_quoted:
            quoted_match = quoted_pattern.match(text, position)
            if not quoted_match:
                return records, True
            value = quoted_match[1].replace('""', '"')
            position = quoted_match.end()
        unquoted_match = unquoted_pattern.match(text, position)
        record.append(value + unquoted_match[1])
        position = unquoted_match.end()
        if unquoted_match[2] != delimiter:
            if record != [""] or is_quoted:
                records.append(record)
            record = []
    return records, False


def make_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from a mapping of member names to payloads."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, payload in members.items():
            archive.writestr(name, payload)
    return buffer.getvalue()


def make_upload(file_id, file_name, payload, inbox_id=1, hour=0):
    return {
        "file_id": file_id,
        "inbox_id": inbox_id,
        "file_name": file_name,
        "arrived_at": START_TIME + timedelta(hours=hour),
        "payload": payload,
    }


def make_zipped_upload(file_id, snapshot, records, **upload_kwargs):
    """Build an upload row whose payload is a ZIP archive of one month's dump."""
    payload = make_zip_bytes({f"{snapshot}_Cadastro.csv": make_dump_bytes(records)})
    return make_upload(file_id, "Pessoal.zip", payload, **upload_kwargs)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with every input table registered as a view."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as scalars if a single column is requested."""
    rows = _sort_rows(df.select(*columns or df.columns).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_text_files(root_dir, pattern):
    """Recursively read files matching ``pattern`` and concatenate their text by subdirectory."""
    texts = {}
    for path in sorted(Path(root_dir).rglob(pattern)):
        subdir = str(path.parent.relative_to(root_dir))
        texts[subdir] = texts.get(subdir, "") + path.read_bytes().decode()
    return texts


def _sort_rows(rows):
    def sort_key(row):
        return [(v is not None, f"{v:.5e}" if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-9)
    return actual == expected


def assert_no_intermediate_tables(shared_dir, result_df):
    """Assert that at most one intermediate table remains, and only if ``result_df`` reads it."""
    intermediate_dirs = [*shared_dir.rglob("stage-*"), *shared_dir.rglob("work-*")]
    input_dir_names = {Path(file).parent.name for file in result_df.inputFiles()}
    assert (
        len(intermediate_dirs) <= 1
        and {path.name for path in intermediate_dirs} <= input_dir_names
    )
