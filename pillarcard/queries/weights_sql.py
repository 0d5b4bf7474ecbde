"""DuckDB SQL equivalents of the inventory and weight queries."""

from pillarcard.queries.tables_sql import (
    amount_sql,
    divide_half_even_sql,
    normalize_sql,
    parse_number_sql,
    build_query,
    strip_sql,
)


def _children(parent: str, key: str, child_alias: str, position_alias: str) -> str:
    elements = f"""json_extract({parent}, '$."{key}"[*]')"""
    return f"unnest({elements}) AS {child_alias}, unnest(generate_series(1, len({elements})::BIGINT))::INTEGER AS {position_alias}"


def _json_field_sql(json_expr: str, key: str) -> str:
    return f"""json_extract_string({json_expr}, '$."{key}"')"""


DRAFT_CTES = {
    "readable_drafts": """
        SELECT draft_id, json_object('Pilares', body::JSON) AS d
        FROM (SELECT draft_id, CASE WHEN json_valid(body) THEN body END AS body FROM weight_drafts)
        WHERE json_type(body) = 'ARRAY'""",
    "draft_weights": f"""
        SELECT draft_id, pillar_no::BIGINT AS pillar_no, indicator_no, requirement_no,
            {_json_field_sql("p", "Pilar")} AS pillar, {amount_sql(_json_field_sql("p", "Peso Pilar %"))} AS pillar_weight,
            {_json_field_sql("i", "Indicador")} AS indicator, {amount_sql(_json_field_sql("i", "Peso Indicador %"))} AS indicator_weight,
            {_json_field_sql("r", "Requisito")} AS requirement,
            {amount_sql(_json_field_sql("r", "Peso Requisito %"))} AS requirement_weight
        FROM (
            SELECT *, {_children("i", "Requisitos", "r", "requirement_no")} FROM (
                SELECT *, {_children("p", "Indicadores", "i", "indicator_no")} FROM (
                    SELECT draft_id, {_children("d", "Pilares", "p", "pillar_no")} FROM readable_drafts)))""",
}

SUGGEST_WEIGHTS = build_query(
    """
    SELECT * FROM suggested
    UNION ALL
    SELECT n, 0, 0, 'Pilar ' || n || ' - Ajustar nome', CASE WHEN n = 6 THEN 16.65 ELSE 16.67 END,
        NULL, NULL, NULL, NULL
    FROM generate_series(1, 6) numbers(n) WHERE n NOT IN (SELECT pillar_no FROM suggested)"""
)

REQUIREMENT_INVENTORY = build_query("SELECT * FROM listed_pairs")

PILLAR_WEIGHT_SPLIT = f"""
    SELECT request_id, pillar_no, 'Pilar ' || pillar_no || ' - Ajustar nome' AS pillar,
        CASE WHEN pillar_no = n THEN 10000 - cents * (n - 1) ELSE cents END / 100::DOUBLE AS pillar_weight
    FROM (
        SELECT *, {divide_half_even_sql("10000", "n")} AS cents, unnest(generate_series(1, n)) AS pillar_no
        FROM (SELECT request_id, coalesce(pillar_count, 6) AS n FROM run_requests) WHERE n > 0)"""

FLATTEN_WEIGHTS = build_query("SELECT * FROM weights")

WEIGHT_CONFIG_AUDIT = build_query(
    f"""
    SELECT pillar_no, indicator_no, requirement_no,
        sum(w.requirement_weight) OVER (PARTITION BY pillar_no, indicator_no) AS requirement_sum, indicator_sum,
        (SELECT sum({amount_sql("c.pillar_weight")}) FROM pillar_config c) AS pillar_sum,
        ({parse_number_sql("t.pillar_weight")} IS NULL)::INTEGER + ({parse_number_sql("t.i.indicator_weight")} IS NULL)::INTEGER
            + ({parse_number_sql("t.r.requirement_weight")} IS NULL)::INTEGER AS n_unusable,
        count(*) OVER (PARTITION BY indicator, requirement) AS times_configured, coalesce(measured_by, 0) AS n_teams
    FROM weights w JOIN typed_requirements t USING (pillar_no, indicator_no, requirement_no)
    JOIN (
        SELECT pillar_no, sum({amount_sql("i.indicator_weight")}) AS indicator_sum
        FROM typed_indicators GROUP BY pillar_no) USING (pillar_no)
    LEFT JOIN (
        SELECT indicator, requirement, count(*) AS measured_by
        FROM team_summary GROUP BY indicator, requirement) USING (indicator, requirement)"""
)

UNCONFIGURED_REQUIREMENTS = build_query(
    f"""
    SELECT m.*, w.indicator AS near_indicator, w.requirement AS near_requirement
    FROM (
        SELECT indicator, requirement, count(DISTINCT (release_train, squad)) AS n_teams, count(*) AS n_rows
        FROM counted ANTI JOIN weights USING (indicator, requirement) GROUP BY indicator, requirement) m
    LEFT JOIN (SELECT * FROM weights WHERE indicator IS NOT NULL AND requirement IS NOT NULL) w
        ON {normalize_sql("w.indicator")} = {normalize_sql("m.indicator")}
        AND {normalize_sql("w.requirement")} = {normalize_sql("m.requirement")}
    QUALIFY row_number() OVER (
        PARTITION BY m.indicator, m.requirement ORDER BY pillar_no, indicator_no, requirement_no) = 1"""
)

_PAIR_JOIN_CONDITION = f"s.indicator = {strip_sql('w.indicator')} AND s.requirement = {strip_sql('w.requirement')}"

WEIGHTS_MERGE_INVENTORY = build_query(
    f"""
    SELECT CASE WHEN s.pillar_no IS NULL THEN 'unmeasured' ELSE 'kept' END AS outcome, w.*
    FROM weights w LEFT JOIN suggested s ON {_PAIR_JOIN_CONDITION}
    UNION ALL
    SELECT 'added', s.* FROM suggested s ANTI JOIN weights w ON {_PAIR_JOIN_CONDITION}"""
)

WEIGHT_DRAFT_IMPORT = build_query(
    """
    SELECT draft_id, 'ok' AS verdict, * EXCLUDE (draft_id) FROM draft_weights
    UNION ALL
    SELECT draft_id, CASE WHEN draft_id IN (SELECT draft_id FROM readable_drafts) THEN 'empty' ELSE 'unreadable' END,
        0, 0, 0, NULL, NULL, NULL, NULL, NULL, NULL
    FROM weight_drafts WHERE draft_id NOT IN (SELECT draft_id FROM draft_weights)""",
    **DRAFT_CTES,
)
