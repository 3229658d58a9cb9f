"""Compare queries over file payloads with an in-memory reference implementation."""

import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import pairwise

import duckdb
import pyarrow.parquet as pq
import pytest

from cadre import labels, schemas
from cadre.queries import files, sql, streams
from tests.support import (
    START_TIME,
    TITLE,
    make_arrow_table,
    assert_same_rows,
    split_records,
)


def is_well_formed(records, has_unclosed_quote):
    return (
        records and not has_unclosed_quote and max(map(len, records)) == len(records[0])
    )


def map_record_to_columns(header, record, headers_by_column):
    values_by_header = dict(reversed(list(zip(header, record + [None] * len(header)))))
    return {
        column: (
            None
            if values_by_header.get(header_name) in schemas.MISSING_MARKERS
            else values_by_header.get(header_name)
        )
        for column, header_name in headers_by_column.items()
    }


@dataclass
class Upload:
    file_id: int
    inbox_id: int
    zipped: bool
    arrived_at: object
    status: str = "not_registry"
    dump_name: str | None = None
    written_header: list = field(default_factory=list)
    records: list = field(default_factory=list)

    @property
    def header(self):
        return [name.strip().upper() for name in self.written_header]

    @property
    def cohort(self):
        base_rows = [
            row for row in self.records if TITLE in (row["title"] or "").upper()
        ]
        return {row["person_key"] for row in base_rows} - {None}

    @property
    def month(self):
        month_match = re.search("[0-9]{6}", self.dump_name)
        if not month_match:
            return "undated", "Data não identificada"
        month_name = dict(enumerate(labels.MONTH_NAMES, 1)).get(
            int(month_match[0][4:]), "Mês Indefinido"
        )
        return month_match[0], f"{month_name} de {month_match[0][:4]}"


def parse_upload(file_id, inbox_id, file_name, arrived_at, payload):
    upload = Upload(file_id, inbox_id, file_name.endswith(".zip"), arrived_at)
    try:
        names = (
            zipfile.ZipFile(io.BytesIO(payload)).namelist()
            if upload.zipped
            else [file_name]
        )
        dump_names = [name for name in names if name.endswith("_Cadastro.csv")]
        if not dump_names:
            return upload
        upload.dump_name = dump_names[0].split("/")[-1]
        content = (
            zipfile.ZipFile(io.BytesIO(payload)).read(dump_names[0])
            if upload.zipped
            else payload
        )
    except zipfile.BadZipFile:
        content = b""
    records, has_unclosed_quote = split_records(content.decode("latin-1"), ";")
    upload.written_header = records[0] if records else []
    header = upload.header
    if not is_well_formed(records, has_unclosed_quote):
        upload.status = "unreadable"
    elif set(schemas.REQUIRED_DUMP_HEADERS) - set(header):
        upload.status = "missing_columns"
    else:
        key_column = "person_id" if "ID_SERVIDOR_PORTAL" in header else "person_name"
        defaults = {} if "COD_TIPO_VINCULO" in header else {"link_type": "2"}
        rows = [
            map_record_to_columns(header, record, schemas.DUMP_HEADERS)
            for record in records[1:]
        ]
        upload.records = [
            {"person_key": row[key_column], **row, **defaults} for row in rows
        ]
        upload.status = "ok" if upload.cohort else "empty_cohort"
    return upload


def group_uploads_by_inbox_month(uploads):
    """Group uploads by inbox and month, with the highest-priority upload last in each group."""
    groups = defaultdict(list)
    for upload in sorted(uploads, key=lambda x: (x.zipped, x.arrived_at, x.file_id)):
        if upload.dump_name:
            groups[upload.inbox_id, upload.month].append(upload)
    return groups.values()


def run_statement(statement_name, table_name, rows, schema):
    connection = duckdb.connect()
    connection.register(table_name, make_arrow_table(rows, schema))
    return connection.execute(sql.build_statement(statement_name)).fetchall()


def build_upload_rosters(uploads):
    """Build each upload's roster by running the roster SQL with the file ID as the snapshot."""
    uploads_by_id = {str(upload.file_id): upload for upload in uploads}
    links = [
        {
            **row,
            "snapshot": file_id,
            "person_id": row["person_key"],
            "loaded_at": START_TIME,
        }
        for file_id, upload in uploads_by_id.items()
        for row in upload.records
    ]
    rows = [{**link, "row_ord": position} for position, link in enumerate(links)]
    roster_rows = run_statement(
        "build_roster", "registry", rows, schemas.TABLE_SCHEMAS["registry"]
    )
    rows_with_upload = [
        (uploads_by_id[file_id], key, fields) for file_id, key, *fields in roster_rows
    ]
    return [
        (
            upload.inbox_id,
            upload.month[0],
            key,
            upload.file_id,
            upload.month[1],
            *fields,
        )
        for upload, key, fields in rows_with_upload
    ]


@pytest.fixture(scope="module")
def uploads(data_dir):
    rows = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    return [parse_upload(**row) for row in rows]


def test_discover_inputs(spark, data_dir, uploads):
    selected_with_counts = [
        (group[-1], len(group)) for group in group_uploads_by_inbox_month(uploads)
    ]
    expected = [
        (
            upload.inbox_id,
            *upload.month,
            upload.file_id,
            "zip" if upload.zipped else "csv",
            upload.dump_name,
            candidate_count,
        )
        for upload, candidate_count in selected_with_counts
    ]
    assert_same_rows(files.discover_inputs(spark, data_dir), expected)


def test_read_registry_files(spark, data_dir, uploads):
    expected = [
        (upload.file_id, record_no, *record.values())
        for upload in uploads
        for record_no, record in enumerate(upload.records, 1)
    ]
    assert_same_rows(files.read_registry_files(spark, data_dir), expected)


def test_validate_inbox(spark, data_dir, uploads):
    def get_validation_metrics(upload):
        if upload.status not in ("ok", "empty_cohort"):
            return [None] * 4
        flags = [header in upload.header for header in schemas.OPTIONAL_DUMP_HEADERS]
        return [len(upload.records), len(upload.cohort), *flags]

    expected = [
        (
            upload.file_id,
            upload.inbox_id,
            upload.status,
            *get_validation_metrics(upload),
        )
        for upload in uploads
    ]
    assert_same_rows(files.validate_inbox(spark, data_dir), expected)


def test_header_drift(spark, data_dir, uploads):
    dumps = [upload for upload in uploads if upload.written_header]
    occurrences_by_header = defaultdict(list)
    for upload in dumps:
        for position, (name, raw_name) in enumerate(
            zip(upload.header, upload.written_header)
        ):
            occurrences_by_header[name].append((upload.file_id, raw_name, position))
    header_kinds = dict.fromkeys(schemas.REQUIRED_DUMP_HEADERS, "required")
    header_kinds |= dict.fromkeys(schemas.OPTIONAL_DUMP_HEADERS, "optional")
    expected = []
    for name, occurrences in occurrences_by_header.items():
        file_count, spelling_count, position_count = (
            len(set(column)) for column in zip(*occurrences)
        )
        kind = header_kinds.get(name, "extra")
        expected.append(
            (
                name,
                kind,
                file_count,
                len(dumps) - file_count,
                spelling_count,
                position_count,
            )
        )
    assert_same_rows(files.header_drift(spark, data_dir), expected)


def test_monthly_roster_etl(spark, data_dir, uploads):
    selected_uploads = [group[-1] for group in group_uploads_by_inbox_month(uploads)]
    assert_same_rows(
        files.monthly_roster_etl(spark, data_dir),
        build_upload_rosters(selected_uploads),
    )


def test_refresh_on_arrival(spark, data_dir, uploads):
    valid_archives = [
        upload for upload in uploads if upload.zipped and upload.status == "ok"
    ]
    latest_uploads = [
        group[-1] for group in group_uploads_by_inbox_month(valid_archives)
    ]
    assert_same_rows(
        streams.refresh_on_arrival(spark, data_dir),
        build_upload_rosters(latest_uploads),
    )


def test_correction_impact(spark, data_dir, uploads):
    valid_archives = [
        upload for upload in uploads if upload.zipped and upload.status == "ok"
    ]
    rosters = defaultdict(dict)
    for _, _, key, file_id, _, *fields in build_upload_rosters(valid_archives):
        rosters[file_id][key] = fields

    def diff_uploads(previous, current):
        old = rosters[previous.file_id]
        new = rosters[current.file_id]
        key_column_changed = (
            len(
                {
                    "ID_SERVIDOR_PORTAL" in upload.header
                    for upload in (previous, current)
                }
            )
            == 2
        )
        changed_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
        counts = (
            *map(len, (old, new, new.keys() - old, old.keys() - new)),
            changed_count,
        )
        return (
            current.file_id,
            current.inbox_id,
            current.month[0],
            previous.file_id,
            key_column_changed,
            *counts,
        )

    expected = [
        diff_uploads(*pair)
        for group in group_uploads_by_inbox_month(valid_archives)
        for pair in pairwise(group)
    ]
    assert expected
    assert_same_rows(files.correction_impact(spark, data_dir), expected)


def test_free_processed_uploads(spark, data_dir, uploads):
    inbox_rows = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    valid_archives = [
        upload for upload in uploads if upload.zipped and upload.status == "ok"
    ]
    latest_file_ids = {
        group[-1].file_id for group in group_uploads_by_inbox_month(valid_archives)
    }

    def get_cleanup_summary(upload, size_bytes):
        if not upload.zipped or upload.status != "ok":
            return "rejected" if upload.zipped else "ignored", None, 0, size_bytes, 0
        if upload.file_id in latest_file_ids:
            return "published", upload.month[0], len(upload.cohort), 0, size_bytes
        return "superseded", upload.month[0], 0, 0, size_bytes

    expected = [
        (
            upload.file_id,
            upload.inbox_id,
            *get_cleanup_summary(upload, len(row["payload"])),
        )
        for upload, row in zip(uploads, inbox_rows)
    ]
    assert_same_rows(files.free_processed_uploads(spark, data_dir), expected)


@pytest.fixture(scope="module")
def site_files(data_dir):
    rows = pq.read_table(f"{data_dir}/dashboard_files.parquet").to_pylist()
    return {(row["site_id"], row["file_name"]): row["payload"] for row in rows}


def parse_site_tables(site_files, file_name):
    """Yield the site ID, header and records of each well-formed file named ``file_name``."""
    for (site_id, name), payload in site_files.items():
        text = payload.decode("utf-8-sig", "replace")
        records, has_unclosed_quote = split_records(text, ",")
        is_utf8 = "\N{REPLACEMENT CHARACTER}" not in text
        if (
            name == file_name
            and is_utf8
            and is_well_formed(records, has_unclosed_quote)
        ):
            yield site_id, records[0], records[1:]


@pytest.fixture(scope="module")
def site_people(site_files):
    rows, sites_without_roles = [], set()
    for site_id, header, records in parse_site_tables(site_files, "roster.csv"):
        sites_without_roles |= set() if "Função" in header else {site_id}
        for record_no, record in enumerate(records, 1):
            rows.append(
                (
                    site_id,
                    record_no,
                    *map_record_to_columns(
                        header, record, schemas.ROSTER_HEADERS
                    ).values(),
                )
            )
    schema = f"site_id bigint, record_no bigint, {schemas.ROSTER_SCHEMA}"
    return [
        (*row[:-4], *["Desconhecida"] * 3, -1) if row[0] in sites_without_roles else row
        for row in run_statement("enrich_roster", "published_roster", rows, schema)
    ]


@pytest.fixture(scope="module")
def site_departures(site_files):
    totals = Counter()
    for site_id, header, records in parse_site_tables(site_files, "departures.csv"):
        for record in records:
            year, count = map_record_to_columns(
                header, record, schemas.DEPARTURE_HEADERS
            ).values()
            if re.fullmatch("[0-9]+", year or "") and re.fullmatch(
                "[0-9]{1,9}", count or ""
            ):
                totals[site_id, year] += int(count)
    return [(site_id, year, total) for (site_id, year), total in totals.items()]


def test_read_departure_files(spark, data_dir, site_departures):
    assert_same_rows(files.read_departure_files(spark, data_dir), site_departures)


def site_label(site_files, site_id):
    if (site_id, "metadata.json") not in site_files:
        return "Atualização Pendente"
    try:
        label = json.loads(site_files[site_id, "metadata.json"].decode())[
            "data_referencia"
        ]
    except (ValueError, KeyError, TypeError):
        label = None
    return label if isinstance(label, str) else "Desconhecida"


def test_read_snapshot_metadata(spark, data_dir, site_files):
    site_ids = {site_id for site_id, _ in site_files}
    expected = [(site_id, site_label(site_files, site_id)) for site_id in site_ids]
    assert_same_rows(files.read_snapshot_metadata(spark, data_dir), expected)
