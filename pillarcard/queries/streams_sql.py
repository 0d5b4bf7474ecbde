"""DuckDB reference SQL for the final output of the streaming queries, after all input is processed."""

from pillarcard.queries.tables_sql import (
    PASS_RATE,
    PASSED_AND_FAILED,
    TEAM,
    normalize_sql,
    build_query,
    strip_sql,
)

_DATED_CHECKS = "SELECT * FROM counted WHERE status_class IN ('PASSED', 'FAILED') AND measured_at IS NOT NULL"

RUNNING_INVENTORY = build_query(f"""
    SELECT p.*,
        EXISTS (SELECT 1 FROM weights w WHERE w.indicator = p.indicator AND w.requirement = p.requirement) AS configured
    FROM (
        SELECT {strip_sql("s.indicator")} AS indicator, {strip_sql("s.requirement")} AS requirement, count(*) AS n_rows,
            min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
        FROM scoped s GROUP BY 1, 2) p""")

WEEKLY_PASS_RATES = build_query(
    f"""
    SELECT *, {PASS_RATE} AS pass_rate FROM (
        SELECT date_trunc('week', measured_at)::DATE AS week_start, release_train, indicator,
            count(*) AS n_rows, {PASSED_AND_FAILED}
        FROM checks GROUP BY 1, 2, 3)""",
    checks=_DATED_CHECKS,
)

OPEN_FAILURES = build_query(
    f"""
    SELECT system_key AS acronym, indicator, requirement, measured_at AS checked_at, {PASSED_AND_FAILED}
    FROM (
        SELECT * FROM (SELECT *, {normalize_sql("acronym")} AS system_key FROM checks) WHERE system_key <> ''
        QUALIFY measured_at = max(measured_at) OVER (PARTITION BY system_key, indicator, requirement))
    GROUP BY system_key, indicator, requirement, measured_at HAVING bool_or(status_class = 'FAILED' AND amount > 0)""",
    checks=_DATED_CHECKS,
)

REPAIR_OUTCOMES = build_query(f"""
    SELECT source_path, source_row, {TEAM}, acronym,
        CASE WHEN repaired THEN 'repaired' WHEN unidentified THEN 'unresolved' ELSE 'untouched' END AS outcome
    FROM after_repair""")

DISTINCT_SHEET_ROWS = "SELECT DISTINCT * FROM measurements"
