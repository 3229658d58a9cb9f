"""Portuguese display labels for rosters and reports."""

YES = "Sim"
NO = "Não"

# Placeholders for missing roster values.
NO_ROLE = "Sem Função"
NO_VALUE = "-"
DATE_NOT_GIVEN = "Não informada"
AGENCY_NOT_GIVEN = "NAN"
UNKNOWN = "Desconhecida"
UNKNOWN_YEAR = "Desconhecido"

# Parts of a grade label.
ROMAN_STEPS = ("I", "II", "III", "IV", "V", "VI")
SUSPECT_MARK = "(?)"

# Role classification.
OTHER_ROLES = "Outras Funções"
OTHER_LEVELS = "Outras"
LEVEL = "Nível"

# Values that disable a dashboard filter.
ALL = "Todos"
ALL_CLASSES = "Todas"

# Flow types in the yearly balance.
ENTRIES = "Ingressos"
DEPARTURES = "Desligamentos"

# Snapshot month labels.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
UNKNOWN_MONTH = "Mês Indefinido"
UNDATED_LABEL = "Data não identificada"
UPDATE_PENDING = "Atualização Pendente"
