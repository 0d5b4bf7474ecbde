"""Column names, spreadsheet headers and labels shared by all jobs."""

TEAM_KEY = ("release_train", "squad")
REQUIREMENT_KEY = ("indicator", "requirement")
SOURCE_ROW_KEY = ("source_path", "source_row")
MEASURE_COLUMNS = ("passed", "failed", "pct_obtained", "total")
DECLARATION_ORDER = ("pillar_no", "indicator_no", "requirement_no")
WEIGHT_COLUMNS = (
    "pillar",
    "pillar_weight",
    "indicator",
    "indicator_weight",
    "requirement",
    "requirement_weight",
)

# Labels and file name suffixes with a fixed meaning in the exports and reports.
DEFAULT_COMMUNITY = "CYBER SECURITY"
UNIDENTIFIED_SQUAD = "SQUAD NAOIDENTIFICADA"
UNCONFIGURED_PILLAR = "Nao configurado"
PILLAR_NAME_FORMAT = "Pilar %d - Ajustar nome"
DEFAULT_PILLAR_COUNT = 6
REPAIRED_SUFFIX = "_squads_atualizadas"
REPORT_SUFFIX = "_filtrado"

# The statuses that count toward a score.
PASSED = "PASSED"
FAILED = "FAILED"
PERCENTAGE = "Percentual obtido"

# Maps each measurement column to its header in input sheets.
CELL_HEADERS = {
    "directorate_declared": "Diretoria",
    "community": "Comunidade/Supt",
    "release_train": "Release Train",
    "squad": "Squad",
    "acronym": "Sigla",
    "indicator": "Indicador",
    "requirement": "Requisito",
    "status": "Status",
    "quantity": "Quantidade",
}

# Maps column names to their headers in exported sheets.
HEADERS = {
    **CELL_HEADERS,
    "note": "Observação",
    "measured_at": "Data Medição",
    "source_file": "Arquivo Origem",
    "directorate": "Diretoria Arquivo",
    "passed": "PASSED",
    "failed": "FAILED",
    "pct_obtained": "Percentual obtido",
    "total": "TOTAL",
    "pillar": "Pilar",
    "pillar_weight": "Peso Pilar %",
    "indicator_weight": "Peso Indicador %",
    "requirement_weight": "Peso Requisito %",
    "result_pct": "Resultado %",
    "requirement_score": "Pontuacao Requisito",
    "requirement_weight_sum": "Peso Requisitos %",
    "indicator_result_pct": "Resultado Indicador %",
    "indicator_score": "Pontuacao Indicador no Pilar",
    "pillar_result_pct": "Resultado Pilar %",
    "pillar_score": "Pontuacao Pilar Final",
}

# Sheet name of each report table, in tab order.
REPORT_SHEETS = {
    "filtered": "Dados Filtrados",
    "requirements": "Resumo",
    "indicators": "Visao Indicadores",
    "pillars": "Visao Pilares",
    "weights": "Config Pilares",
}

# Required columns for each job. Missing columns are reported in this order.
REQUIRED_COLUMNS = {
    "score": (
        "directorate_declared",
        "community",
        "status",
        "quantity",
        *TEAM_KEY,
        *REQUIREMENT_KEY,
    ),
    "repair": ("squad", "release_train", "acronym"),
    "inventory": ("directorate_declared", "community", *REQUIREMENT_KEY),
}

MEASUREMENT_SCHEMA = (
    "source_path string, source_row bigint, directorate_declared string, community string, "
    "release_train string, squad string, acronym string, indicator string, requirement string, "
    "status string, quantity string, note string, measured_at timestamp_ntz, delivered_at timestamp_ntz"
)
WORKBOOK_SCHEMA = "source_path string, delivered_at timestamp_ntz, body binary"


def get_required_columns(*jobs: str) -> list[str]:
    """Return the deduplicated list of columns required by the given jobs."""
    return list(
        dict.fromkeys(column for job in jobs for column in REQUIRED_COLUMNS[job])
    )


# Manifest tables stored alongside the output workbooks: one for the latest run and one for all runs.
FILE_LIST = "files"
FILE_HISTORY = "files_of_all_runs"
