"""Extend the sample tables with edge-case rows and files.

All added data is synthetic, and much of it is deliberately malformed.
"""

import csv
import random
import zipfile
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cadre.schemas import DUMP_FIELDS, ROSTER_HEADERS, TABLE_SCHEMAS
from tests.support import (
    START_TIME,
    TITLE,
    make_zip_bytes,
    make_arrow_table,
    make_dump_bytes,
    post,
    role,
    make_upload,
)

_PLACEHOLDER_VALUES = [
    None,
    "",
    " ",
    "-1",
    "0",
    "nan",
    "NAN",
    "NA",
    "Sem informação",
    "SEM INFORMAÇÃO",
]
_DATES = [
    *["15/03/2010", "1/2/2009", "01/02/2009", "29/02/2012", "31/12/2099", "01/01/0001"]
    * 2,
    *["31/02/2015", "29/02/1500", "01/02/15", "2015-02-01", "01/01/0000", "1/1/20100"],
    *[" 15/03/2010", "15/03/2010\n", "05/10/1582", "00/01/2010", "/"],
    *_PLACEHOLDER_VALUES,
]
_AGENCIES = [
    "ORGAO A",
    "ORGAO B",
    "orgao a",
    "Órgão  A\xa0",
    "ORGAO AB",
    "RGAO A",
    "Todos",
    "Zeta",
]
_REGISTRY_VALUES = {
    "snapshot": ["202412", "202501", "202502", "202504", "202512", "202513", "202602"],
    "person_id": [None, "", "-9", " 7", "07", *map(str, range(7, 40))],
    "person_name": [
        "ANA",
        " ana\t",
        "Ána",
        "BIA",
        'C "D" E',
        "F;G",
        *_PLACEHOLDER_VALUES[:3],
        "NA",
    ],
    "title": [
        *[TITLE, "Sem informação"] * 8,
        *[
            TITLE.lower(),
            f"\xa0{TITLE} II",
            TITLE.replace(" ", "  "),
            "Técnico",
            "TÉCNICO ",
        ],
        *_PLACEHOLDER_VALUES,
    ],
    "cls": [
        "A",
        "B",
        " c ",
        "especial",
        "S",
        "SEM CLASSE",
        "A-B",
        "é",
        *_PLACEHOLDER_VALUES[:4],
    ],
    "step": [
        "1",
        "02",
        "003",
        "4",
        " 5",
        "006",
        "7",
        "0001",
        "III",
        "iii",
        "00",
        *_PLACEHOLDER_VALUES[:5],
    ],
    "role_code": [
        "FEX",
        "FCE",
        "fex-a",
        "fex\xa0b",
        "FEXA",
        "CCE 1",
        "0A",
        *_PLACEHOLDER_VALUES,
    ],
    "role_level": [
        "0113",
        "0205",
        " 0117 ",
        "0118",
        "1014",
        "05",
        "13",
        "000",
        "1A3",
        *_PLACEHOLDER_VALUES,
    ],
    "activity": [
        *[
            "Chefe",
            "SETOR 10",
            "CHEFE DO\nSETOR 12",
            'A "B"; C',
            "CHEFE DE INFORMATICA",
        ],
        *["sem função", "X" * 3000 + " 09"],
        *_PLACEHOLDER_VALUES,
    ],
    "agency": [*_AGENCIES * 2, *_PLACEHOLDER_VALUES],
    "service_entry": _DATES,
    "role_entry": _DATES,
    "link_type": ["1", "1", "1", "2", "2", " 1\t", "01", "3", "", None],
}
_NOTICE_VALUES = {
    "person_id": _REGISTRY_VALUES["person_id"],
    "title": _REGISTRY_VALUES["title"],
    "left_on": [*["31/01/2025", "1/4/2025", "15/01/2026"] * 4, *_DATES],
}
_ROSTER_VALUES = {
    "person_name": [
        "ANA",
        " Łucja ",
        'A "B", C',
        "a\r\nb",
        "FUNDAÇÃO X",
        " fundação",
        *_PLACEHOLDER_VALUES,
    ],
    "agency": [
        *_AGENCIES,
        "FUNDAC\N{COMBINING CEDILLA}ÃO",
        "FUNDAÇÃO",
        *_PLACEHOLDER_VALUES,
    ],
    "grade": [
        *["A-I", "B-IV", "b-iv", " B -II", "C-I", "Especial-III"],
        *["A-VI(?)", "---", "S", "", None],
    ],
    "role_label": [
        *[
            "FCE 1.13 - CHEFE",
            " fce 2.05\xa0",
            "FCE 1 17",
            "FCE 1.18 - SETOR 10",
            "FCE - SETOR 10",
        ],
        *[
            "FCE 101.4",
            "FCE 5",
            "FCE13",
            "CCE 1.13",
            "FCE 1.00",
            "FCE 1.13A",
            "FCE\n13",
        ],
        *["FCE 9.01", "ÉFCE 13", "FCE_ 13", "FCE 113 A07", "FCE X\nFCE 04", "FCE 8.02"],
        "sem função",
        *_PLACEHOLDER_VALUES,
    ],
    "has_role": ["Sim", "Sim", "Sim", "Não", "Não", "SIM", "Todos", "", None],
    "service_entry": _DATES,
    "role_entry": _DATES,
}
_DEPARTURE_VALUES = {
    "export_id": [901, 902, 903],
    "year_text": [
        *["2009", "2010", "2031", "02015", "15"],
        *[" 2015", "2015*", "2015\n", "9" * 25, None],
    ],
    "quantity_text": [
        "0",
        "3",
        "007",
        "999999999",
        "1000000000",
        "-1",
        "1.204",
        " 4",
        "",
        None,
    ],
}
_PAY_RATES = [
    ("FCE 9 01", "\xa0R$\xa01.234.567,89 ", "bad"),
    ("FCE 8 02", "1.23,45", "1,00"),
    ("FCE 7 03", "1234,50", "R$ 1,00"),
    ("fce 1 13", "R$1234567890,00", " 0,50\t"),
    ("", "R$ 1,00", "1,0"),
]
_SELECTIONS = [
    (901, "ORGAO A", "SIM", "Todas", "Todos"),
    (902, "Todos", "Todos", "Desconhecida", "Desconhecido"),
    (903, "Todas", "Todos", "Todos", "Todos"),
    (904, "", "Todos", "Todas", "Todos"),
    (905, "Todos", "Todos", "Todas", "2/15"),
]


def write(source_dir, target_dir):
    """Copy the input tables from ``source_dir`` to ``target_dir``, appending edge-case rows."""
    rng = random.Random(7)
    load_times = [START_TIME + timedelta(hours=hours) for hours in (0, 168, 169)]
    registry_rows = [
        {**row, "row_ord": -position, "loaded_at": rng.choice(load_times)}
        for position, row in enumerate(_random_rows(rng, _REGISTRY_VALUES, 1500))
    ]
    non_cohort_row = {
        **role("1"),
        "row_ord": -9999,
        "snapshot": "202508",
        "loaded_at": START_TIME,
    }
    extra_rows_by_table = {
        "registry": [*registry_rows, non_cohort_row],
        "published_roster": _random_rows(rng, _ROSTER_VALUES, 1500),
        "departures": _random_rows(rng, _DEPARTURE_VALUES, 120),
        "pay_rates": _PAY_RATES,
        "selections": _SELECTIONS,
        "inbox_files": _make_uploads(registry_rows),
        "dashboard_files": _make_site_files(),
        "registry_archive": [
            row for row in registry_rows if row["snapshot"] != "202513"
        ],
        "departure_notices": _random_rows(rng, _NOTICE_VALUES, 200),
    }
    for name, rows in extra_rows_by_table.items():
        extra_table = make_arrow_table(rows, TABLE_SCHEMAS[name])
        sample_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            extra_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]),
            target_dir / f"{name}.parquet",
        )


def _random_rows(rng, column_values, count):
    return [
        {name: rng.choice(pool) for name, pool in column_values.items()}
        for _ in range(count)
    ]


def _make_uploads(records):
    small_dump = make_dump_bytes([post("1"), role("1"), post("2")])
    uncompressed_zip = make_zip_bytes(
        {"202509_Cadastro.csv": small_dump}, zipfile.ZIP_STORED
    )
    files = {
        "202501_Cadastro.csv": make_dump_bytes(records[:300]),
        "a.zip": make_zip_bytes(
            {
                "x.txt": b"",
                "209999/202501_Cadastro.csv": make_dump_bytes(records[300:600]),
            }
        ),
        "b.zip": make_zip_bytes(
            {"202502_Cadastro.csv": small_dump, "202503_Cadastro.csv": b"ignored"}
        ),
        "same_hour.zip": make_zip_bytes(
            {"202502_Cadastro.csv": make_dump_bytes(records[600:700], DUMP_FIELDS[1:])}
        ),
        "20250315_Cadastro.csv": make_dump_bytes(
            records[700:800], DUMP_FIELDS[:-1], quoting=csv.QUOTE_ALL
        ),
        "202504_Cadastro.csv": make_dump_bytes(
            records[800:900],
            ["observação", *DUMP_FIELDS[::-1], "NOME"],
            spell=lambda header: f"\xa0{header.title()} ",
        ),
        "202505_Cadastro.csv": (
            b"\r\n" + small_dump.replace(b"\r\n", b"\r\r") + b'3;5" X;' + TITLE.encode()
        ),
        "202506_Cadastro.csv": small_dump + b'4;"never closed\n\n',
        "202507_Cadastro.csv": small_dump + b";" * 12,
        "202508_Cadastro.csv": make_dump_bytes(records[:5], DUMP_FIELDS[2:]),
        "bad_checksum.zip": uncompressed_zip.replace(b"PESSOA 2", b"PESSOA 3"),
        "202509_Cadastro.csv": small_dump,
        "202510_Cadastro.csv": make_dump_bytes([role("1"), post(None)]),
        "202511_Cadastro.csv": make_dump_bytes([]),
        "202512_Cadastro.csv": b"\n\n",
        "202513_Cadastro.csv": small_dump
        + b'""\n \n5;"A"B;'
        + TITLE.encode()
        + b";"
        + b"x" * 200_000,
        "folder/sem_data_Cadastro.csv": small_dump,
        "202601_Cadastro.csv": b'"NOME;never closed\n',
        "cut.zip": uncompressed_zip[:-30],
        "empty.zip": b"",
        "no_members.zip": make_zip_bytes({}),
        "wrong_case.zip": make_zip_bytes({"202602_cadastro.csv": small_dump}),
        "WRONG_CASE.ZIP": uncompressed_zip,
    }
    return [
        make_upload(9000 + index, name, payload, inbox_id=900)
        for index, (name, payload) in enumerate(files.items())
    ]


def _make_site_files():
    roster_header = ",".join(ROSTER_HEADERS.values()).encode()
    departures_header = b"Ano,Cargo,Quantidade de Desligamentos\r\n"
    bom = "\N{BYTE ORDER MARK}".encode()
    payloads_by_name = {
        "roster.csv": [
            bom
            + roster_header
            + b'\n\n"A, ""B""\nC",NAN,b-iv,FCE 1.13,Sim,1/2/2009,nan\n"NA", x \n',
            roster_header + b"\nA,\xff\n",
            roster_header + b'\nA,"open\n',
            roster_header + b"\n1,2,3,4,5,6,7,8\n",
            b"extra,Nome,Nome, Nome\n1,2,3,4\n1,2,3,4",
            b"other\nvalue\n",
            roster_header,
            b"",
        ],
        "departures.csv": [
            bom
            + departures_header
            + b"2015,x,1\r\n2015,x,1\r\n7,x,0\r\n2016,x,n/d\r\n2017\r\n,,\r\nTotal,,9\r\n",
            b'Quantidade de Desligamentos,Ano\n"3","2020"\n1234567890,2020\n 1,2020\n',
            b"Ano,Cargo\n2015,x\n",
            departures_header + b"2015,x,1,extra\r\n",
            departures_header + b"2015,\xe9,1\r\n",
        ],
        "metadata.json": [
            '{\n "data_referencia": "Março de 2026",\n "other": [1]\n}\n'.encode(),
            b'{"data_referencia": ""}',
            b'{"data_referencia": 2026}',
            b'{"data_referencia": null}',
            b'{"data_referencia": {"month": "Maio"}}',
            b'[{"data_referencia": "Maio"}]',
            b'{"data_referencia": "Maio"} and more',
            b'{"data_referencia": "Maio"}, {}',
            b'{"data_referencia":"x"}] junk',
            b'{"data_referencia":"x"},{"data_referencia":"y"}] junk',
            b"{'data_referencia': 'Maio'}",
            b'{"data_referencia": "Mar\xe7o"}',
            b"",
        ],
        "Roster.csv": [roster_header + b"\nA\n"] * 12,
    }
    files = [
        (900 + site_index, name, payload)
        for name, payloads in payloads_by_name.items()
        for site_index, payload in enumerate(payloads)
    ]
    return [(9000 + index, *file) for index, file in enumerate(files)]
