"""Input table schemas and mappings from column names to file headers."""

from collections.abc import Iterable

# Column name -> header in a registry dump.
DUMP_HEADERS = {
    "person_id": "ID_SERVIDOR_PORTAL",
    "person_name": "NOME",
    "title": "DESCRICAO_CARGO",
    "cls": "CLASSE_CARGO",
    "step": "PADRAO_CARGO",
    "role_code": "SIGLA_FUNCAO",
    "role_level": "NIVEL_FUNCAO",
    "activity": "ATIVIDADE",
    "agency": "ORG_EXERCICIO",
    "service_entry": "DATA_DIPLOMA_INGRESSO_SERVICOPUBLICO",
    "role_entry": "DATA_INGRESSO_CARGOFUNCAO",
    "link_type": "COD_TIPO_VINCULO",
}
DUMP_FIELDS = tuple(DUMP_HEADERS)
OPTIONAL_DUMP_HEADERS = (DUMP_HEADERS["person_id"], DUMP_HEADERS["link_type"])
REQUIRED_DUMP_HEADERS = tuple(
    header for header in DUMP_HEADERS.values() if header not in OPTIONAL_DUMP_HEADERS
)
DUMP_SUFFIX = "_Cadastro.csv"

# Column name -> header in a roster file.
ROSTER_HEADERS = {
    "person_name": "Nome",
    "agency": "Órgão de Exercício",
    "grade": "Nível/Padrão",
    "role_label": "Função",
    "has_role": "Tem Função?",
    "service_entry": "Ingresso Serviço Público",
    "role_entry": "Ingresso na Função",
}
ROSTER_FIELDS = tuple(ROSTER_HEADERS)

# Column name -> header in an export (roster columns plus derived columns).
ENRICHED_HEADERS = {
    **ROSTER_HEADERS,
    "grade_class": "Classe",
    "entry_date": "Data Ingresso Servico",
    "entry_year": "Ano de Ingresso",
    "role_summary": "Função Resumo",
    "role_type": "Tipo Função",
    "level_label": "Nível Função",
    "level_order": "Ordem Nível",
}

# Column name -> header in a departures report and in the pay table.
DEPARTURE_HEADERS = {"year_text": "Ano", "quantity_text": "Quantidade de Desligamentos"}
DEPARTURE_TITLE_HEADER = "Cargo"
PAY_HEADERS = {
    "pay_code": "Cargo/Função",
    "amount_text": "Valor",
    "units_text": "CCE Unitário",
}

# Metadata file key that holds the roster's reference month.
METADATA_KEY = "data_referencia"

# CSV values treated as null when they match the entire field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def build_string_schema(names: Iterable[str]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros and malformed values."""
    return ", ".join(f"`{name}` string" for name in names)


ROSTER_SCHEMA = build_string_schema(ROSTER_FIELDS)
MONTHLY_ROSTER_SCHEMA = f"snapshot string, person_key string, {ROSTER_SCHEMA}"
ENRICHED_ROSTER_SCHEMA = (
    f"{ROSTER_SCHEMA}, grade_class string, entry_date date, entry_year string, "
    "role_summary string, role_type string, level_label string, level_order int"
)

REGISTRY_SCHEMA = f"row_ord bigint, snapshot string, {build_string_schema(DUMP_FIELDS)}, loaded_at timestamp"

TABLE_SCHEMAS = {
    "registry": REGISTRY_SCHEMA,
    "registry_archive": REGISTRY_SCHEMA,
    "departure_notices": (
        "notice_id bigint, person_id string, title string, agency string, left_on string"
    ),
    "inbox_files": (
        "file_id bigint, inbox_id bigint, file_name string, arrived_at timestamp, payload binary"
    ),
    "published_roster": ROSTER_SCHEMA,
    "departures": "export_id bigint, year_text string, title string, quantity_text string",
    "dashboard_files": "file_id bigint, site_id bigint, file_name string, payload binary",
    "pay_rates": build_string_schema(PAY_HEADERS),
    "selections": (
        "selection_id bigint, agency string, has_role string, grade_class string, entry_year string"
    ),
}
