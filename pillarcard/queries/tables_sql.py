"""Shared DuckDB SQL expression builders and CTEs used by most queries."""

import re

_WHITESPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

TEAM = "release_train, squad"
RESULT_PCT = "CASE WHEN pct_obtained > 0 THEN pct_obtained WHEN total > 0 THEN passed / total * 100 ELSE 0 END"
PASS_RATE = (
    "CASE WHEN passed + failed > 0 THEN passed / (passed + failed) * 100 ELSE 0 END"
)
PASSED_AND_FAILED = """
    sum(CASE WHEN status_class = 'PASSED' THEN amount ELSE 0 END) AS passed,
    sum(CASE WHEN status_class = 'FAILED' THEN amount ELSE 0 END) AS failed"""


def strip_sql(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def normalize_sql(expr: str) -> str:
    return f"upper(regexp_replace({strip_sql(expr)}, '{_WHITESPACE}+', ' ', 'g'))"


def parse_number_sql(expr: str) -> str:
    value = f"TRY_CAST({strip_sql(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip_sql(expr)}, '{_DECIMAL}') AND isfinite({value}) THEN {value} END"


def amount_sql(expr: str) -> str:
    return f"coalesce({parse_number_sql(expr)}, 0)"


def round_score_sql(score: str) -> str:
    """Build SQL that rounds a score to 6 decimals.

    The decimal cast keeps floating-point summation error from rounding equal scores differently at a midpoint.
    """
    return f"round(({score})::DECIMAL(38, 10), 6)"


def divide_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two positive integers and rounds half to even."""
    quotient = f"({numerator}) // ({denominator})"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    return (
        f"({quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INTEGER)"
    )


FILE_NAME = "regexp_extract(source_path, '[^/]*$')"
STEM = rf"regexp_replace({FILE_NAME}, '(?s)^(.+)[.][^.]+$', '\1')"
DIRECTORATE = f"regexp_replace({STEM}, '_squads_atualizadas$', '')"
IN_SCOPE = f"{normalize_sql('community')} = 'CYBER SECURITY'"
UNIDENTIFIED = f"{normalize_sql('squad')} = 'SQUAD NAOIDENTIFICADA'"
STATUS_CLASS = f"""CASE upper({strip_sql("status")})
    WHEN 'PASSED' THEN 'PASSED' WHEN 'FAILED' THEN 'FAILED' WHEN 'PERCENTUAL OBTIDO' THEN 'Percentual obtido' END"""


def scorable_rows_sql(
    source: str, group_keys: str = TEAM, condition: str = IN_SCOPE
) -> str:
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL"
        for name in f"{group_keys}, indicator, requirement".split(", ")
    )
    return f"""
        SELECT *, {STATUS_CLASS} AS status_class, {amount_sql("quantity")} AS amount
        FROM {source} WHERE {condition} AND {keys_not_null} AND {STATUS_CLASS} IS NOT NULL"""


def status_summary_sql(scorable_rows: str, group_keys: str = TEAM) -> str:
    return f"""
        SELECT *, passed + failed AS total FROM (
            SELECT {group_keys}, indicator, requirement, {PASSED_AND_FAILED},
                sum(CASE WHEN status_class = 'Percentual obtido' THEN amount ELSE 0 END) AS pct_obtained
            FROM {scorable_rows} GROUP BY {group_keys}, indicator, requirement)"""


def requirement_scores_sql(
    summary: str, group_keys: str = TEAM, weights: str = "weights"
) -> str:
    return f"""
        SELECT *, result_pct * requirement_weight / 100 AS requirement_score FROM (
            SELECT {group_keys}, indicator, requirement,
                row_number() OVER (
                    PARTITION BY {group_keys}, indicator, requirement ORDER BY pillar_no, indicator_no, requirement_no
                )::INTEGER AS match_no,
                passed, failed, pct_obtained, total, coalesce(w.pillar, 'Nao configurado') AS pillar,
                coalesce(w.pillar_weight, 0) AS pillar_weight, coalesce(w.indicator_weight, 0) AS indicator_weight,
                coalesce(w.requirement_weight, 0) AS requirement_weight, {RESULT_PCT} AS result_pct
            FROM {summary} s LEFT JOIN {weights} w USING (indicator, requirement))"""


def indicator_scores_sql(requirement_scores: str, group_keys: str = TEAM) -> str:
    return f"""
        SELECT {group_keys}, pillar, pillar_weight, indicator, indicator_weight,
            sum(requirement_weight) AS requirement_weight_sum, sum(passed) AS passed, sum(failed) AS failed,
            sum(pct_obtained) AS pct_obtained, sum(total) AS total, sum(requirement_score) AS indicator_result_pct,
            sum(requirement_score) * indicator_weight / 100 AS indicator_score
        FROM {requirement_scores} GROUP BY {group_keys}, pillar, pillar_weight, indicator, indicator_weight"""


def pillar_scores_sql(
    scorable_rows: str, group_keys: str = TEAM, weights: str = "weights"
) -> str:
    """Build SQL that rolls scorable rows up to requirement, indicator and then pillar scores."""
    requirement_scores = requirement_scores_sql(
        f"({status_summary_sql(scorable_rows, group_keys)})", group_keys, weights
    )
    return f"""
        SELECT {group_keys}, pillar, pillar_weight, sum(passed) AS passed, sum(failed) AS failed,
            sum(pct_obtained) AS pct_obtained, sum(total) AS total, sum(indicator_score) AS pillar_result_pct,
            sum(indicator_score) * pillar_weight / 100 AS pillar_score
        FROM ({indicator_scores_sql(f"({requirement_scores})", group_keys)}) GROUP BY {group_keys}, pillar, pillar_weight"""


# Listed in dependency order: each CTE may reference those above it.
_SHARED_CTES = {
    "scoped": f"SELECT * FROM measurements WHERE {IN_SCOPE}",
    "counted": scorable_rows_sql("measurements"),
    "team_summary": status_summary_sql("counted"),
    "typed_indicators": """
        SELECT pillar_no, pillar, pillar_weight, unnest(indicators) AS i,
            unnest(generate_series(1, len(indicators)))::INTEGER AS indicator_no
        FROM pillar_config""",
    "typed_requirements": """
        SELECT *, unnest(i.requirements) AS r,
            unnest(generate_series(1, len(i.requirements)))::INTEGER AS requirement_no
        FROM typed_indicators""",
    "weights": f"""
        SELECT pillar_no, indicator_no, requirement_no, pillar, {amount_sql("t.pillar_weight")} AS pillar_weight,
            i.indicator AS indicator, {amount_sql("i.indicator_weight")} AS indicator_weight,
            r.requirement AS requirement, {amount_sql("r.requirement_weight")} AS requirement_weight
        FROM typed_requirements t""",
    "team_requirements": requirement_scores_sql("team_summary"),
    "team_pillars": pillar_scores_sql("counted"),
    "team_totals": f"SELECT {TEAM}, sum(pillar_score) AS total_score FROM team_pillars GROUP BY {TEAM}",
    "listed_pairs": f"""
        SELECT indicator, requirement, n_rows,
            {divide_half_even_sql("1000000", "n_siblings")} / 10000::DOUBLE AS requirement_weight,
            row_number() OVER (ORDER BY indicator, requirement) AS list_no
        FROM (
            SELECT *, count(*) OVER (PARTITION BY indicator) AS n_siblings FROM (
                SELECT {strip_sql("s.indicator")} AS indicator, {strip_sql("s.requirement")} AS requirement,
                    count(*) AS n_rows
                FROM scoped s GROUP BY 1, 2))""",
    "suggested": """
        SELECT 1::BIGINT AS pillar_no, dense_rank() OVER (ORDER BY indicator)::INTEGER AS indicator_no,
            row_number() OVER (PARTITION BY indicator ORDER BY requirement)::INTEGER AS requirement_no,
            'Pilar 1 - Ajustar nome' AS pillar, 16.67::DOUBLE AS pillar_weight,
            indicator, 100::DOUBLE AS indicator_weight, requirement, requirement_weight
        FROM listed_pairs""",
    "tidy_entries": f"""
        SELECT {normalize_sql("o.acronym")} AS acronym, entry_id, {strip_sql("o.squad")} AS squad,
            {strip_sql("o.release_train")} AS release_train
        FROM acronym_owners o""",
    "lookup": """
        SELECT * FROM tidy_entries WHERE acronym <> '' AND squad <> '' AND release_train <> ''
        QUALIFY row_number() OVER (PARTITION BY acronym ORDER BY entry_id DESC) = 1""",
    "marked": f"SELECT *, {normalize_sql('acronym')} AS system_key, {UNIDENTIFIED} AS unidentified FROM measurements",
    "after_repair": """
        SELECT m.* REPLACE (
                coalesce(l.release_train, m.release_train) AS release_train, coalesce(l.squad, m.squad) AS squad),
            l.acronym IS NOT NULL AS repaired, m.release_train AS raw_release_train
        FROM marked m LEFT JOIN lookup l ON l.acronym = CASE WHEN m.unidentified THEN m.system_key END""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Prefix `select` with the shared and extra CTEs that it references, directly or transitively."""
    used_ctes, searched_sql = [], select
    for name, cte_sql in reversed({**_SHARED_CTES, **extra_ctes}.items()):
        if re.search(rf"\b{name}\b", searched_sql):
            used_ctes.append(f"{name} AS ({cte_sql})")
            searched_sql += cte_sql
    return (
        ("WITH RECURSIVE " + ",\n".join(reversed(used_ctes)) if used_ctes else "")
        + "\n"
        + select
    )
