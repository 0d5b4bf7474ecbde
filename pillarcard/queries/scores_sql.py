"""DuckDB reference SQL for the scorecard queries."""

from pillarcard.queries.tables_sql import (
    DIRECTORATE,
    FILE_NAME,
    STEM,
    TEAM,
    amount_sql,
    scorable_rows_sql,
    indicator_scores_sql,
    normalize_sql,
    pillar_scores_sql,
    build_query,
    strip_sql,
)

_REQUEST_CTES = {
    "filters": """
        SELECT request_id, coalesce(directorate, '') AS wanted_directorate,
            coalesce(community, 'CYBER SECURITY') AS wanted_community
        FROM run_requests""",
    "tested": f"""
        SELECT m.*, request_id,
            wanted_directorate = '' OR m.directorate_key = f.directorate_key AS in_directorate,
            wanted_community = '' OR m.community_key = f.community_key AS in_community
        FROM (
            SELECT *, {normalize_sql(DIRECTORATE)} AS directorate_key, {normalize_sql("community")} AS community_key
            FROM measurements) m, (
            SELECT *, {normalize_sql("wanted_directorate")} AS directorate_key,
                {normalize_sql("wanted_community")} AS community_key
            FROM filters) f""",
}

_REVISION_CTES = {
    "newest": """
        SELECT DISTINCT * FROM (
            SELECT * FROM resent_measurements QUALIFY revision = max(revision) OVER (PARTITION BY source_path))""",
    "merged": """
        SELECT DISTINCT *, 0 AS revision FROM measurements
        WHERE source_path NOT IN (SELECT source_path FROM resent_measurements)
        UNION ALL SELECT * FROM newest""",
}


def _top20_sql(alias: str, label_expr: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY n_rows DESC, {alias})::INTEGER AS place
        FROM (SELECT {label_expr} AS {alias}, count(*) AS n_rows FROM measurements m GROUP BY 1)
        QUALIFY place <= 20"""


SCORE_REPORT = build_query("SELECT * FROM team_pillars")

FULL_WORKFLOW = build_query(
    pillar_scores_sql(f"({scorable_rows_sql('after_repair')})", weights="suggested")
)

SCORE_REQUESTS = build_query(
    pillar_scores_sql(
        f"({scorable_rows_sql('tested', condition='in_directorate AND in_community')})",
        f"request_id, {TEAM}",
    ),
    **_REQUEST_CTES,
)

DIRECTORATE_REPORTS = build_query(
    pillar_scores_sql(
        f"(SELECT *, {normalize_sql(DIRECTORATE)} AS directorate FROM counted)",
        f"directorate, {TEAM}",
    )
)

RESENT_FILES_MERGE = build_query("SELECT * FROM merged", **_REVISION_CTES)

INCREMENTAL_SCORE_REFRESH = build_query(
    f"""
    SELECT p.*, t.squad IS NOT NULL AS refreshed
    FROM ({pillar_scores_sql(f"({scorable_rows_sql('merged')})")}) p
    LEFT JOIN (SELECT DISTINCT {TEAM} FROM ({scorable_rows_sql("replaced_or_new")})) t
        ON t.release_train = p.release_train AND t.squad = p.squad""",
    **_REVISION_CTES,
    replaced_or_new="""
        SELECT * FROM measurements WHERE source_path IN (SELECT source_path FROM resent_measurements)
        UNION ALL SELECT * EXCLUDE (revision) FROM newest""",
)

SOURCE_PROVENANCE = f"""
    SELECT source_path, {FILE_NAME} AS source_file, {DIRECTORATE} AS directorate,
        {STEM} || '_squads_atualizadas.xlsx' AS repaired_name, {STEM} || '_filtrado.xlsx' AS report_name,
        count(*) AS n_rows,
        count(*) FILTER ({normalize_sql("directorate_declared")} <> {normalize_sql(DIRECTORATE)}) AS n_other_declared
    FROM measurements GROUP BY source_path"""

SCOPE_FILTER = build_query(
    f"SELECT *, {FILE_NAME} AS source_file, {DIRECTORATE} AS directorate FROM scoped"
)

STATUS_SUMMARY = build_query("SELECT * FROM team_summary")

REQUIREMENT_SCORES = build_query("SELECT * FROM team_requirements")

INDICATOR_SCORES = build_query(indicator_scores_sql("team_requirements"))

COMMUNITY_TOP20 = _top20_sql(
    "community", f"replace({strip_sql('m.community')}, chr(160), ' ')"
)

DIRECTORATE_TOP20 = _top20_sql("directorate", strip_sql(DIRECTORATE))

EMPTY_SCOPE_DIAGNOSIS = build_query(
    """
    SELECT *, n_after_directorate = 0 AS directorate_warning, n_after_community = 0 AS community_warning
    FROM (
        SELECT request_id, count(*) FILTER (in_directorate) AS n_after_directorate,
            count(*) FILTER (in_directorate AND in_community) AS n_after_community
        FROM filters LEFT JOIN tested USING (request_id) GROUP BY request_id)""",
    **_REQUEST_CTES,
)

RUN_COUNTS = build_query("""
    SELECT (SELECT count(DISTINCT source_path) FROM measurements) AS n_files,
        (SELECT count(*) FROM scoped) AS n_filtered,
        (SELECT count(*) FROM team_summary) AS n_summary,
        (SELECT count(*) FROM team_pillars) AS n_pillar_rows,
        (SELECT count(DISTINCT indicator) FROM listed_pairs) AS n_indicators,
        (SELECT count(*) FROM listed_pairs) AS n_pairs""")

_ENTRY_KEYS = f"community, {TEAM}, acronym, indicator, requirement, status, measured_at"

RESENT_FILES_DIFF = build_query(
    f"""
    SELECT source_path, revision, {_ENTRY_KEYS},
        CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS outcome,
        count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after,
        sum(CASE WHEN is_new THEN 0 ELSE {amount_sql("quantity")} END) AS amount_before,
        sum(CASE WHEN is_new THEN {amount_sql("quantity")} ELSE 0 END) AS amount_after
    FROM both_sides GROUP BY source_path, revision, {_ENTRY_KEYS}
    HAVING list_sort(list(quantity) FILTER (is_new)) IS DISTINCT FROM list_sort(list(quantity) FILTER (NOT is_new))""",
    file_versions="""
        SELECT *, lag(revision) OVER (PARTITION BY source_path ORDER BY revision) AS earlier
        FROM (SELECT DISTINCT source_path, revision FROM resent_measurements)""",
    every_row="SELECT *, NULL::INTEGER AS revision FROM measurements UNION SELECT * FROM resent_measurements",
    both_sides="""
        SELECT r.* REPLACE (v.revision AS revision), coalesce(r.revision = v.revision, false) AS is_new
        FROM every_row r JOIN file_versions v USING (source_path)
        WHERE r.revision = v.revision OR r.revision IS NOT DISTINCT FROM v.earlier""",
)

SCORE_HISTORY = build_query(
    f"""
    SELECT {TEAM}, pillar, pillar_weight, min(closing) AS valid_from,
        arg_max_null(next_closing, closing) AS valid_to,
        arg_min(pillar_result_pct, closing) AS pillar_result_pct, arg_min(pillar_score, closing) AS pillar_score
    FROM (
        SELECT *, count(*) FILTER (unchanged IS NOT TRUE) OVER (
            PARTITION BY {TEAM}, pillar, pillar_weight ORDER BY closing) AS version
        FROM compared)
    GROUP BY {TEAM}, pillar, pillar_weight, version""",
    every_row="""
        SELECT *, strftime(delivered_at, '%Y-%m') AS arrival
        FROM (SELECT *, NULL::INTEGER AS revision FROM measurements UNION SELECT * FROM resent_measurements)""",
    closings="""
        SELECT arrival AS closing, lead(arrival) OVER (ORDER BY arrival) AS next_closing
        FROM every_row GROUP BY arrival""",
    in_force="""
        SELECT * FROM every_row JOIN closings ON arrival <= closing
        QUALIFY revision IS NOT DISTINCT FROM max(revision) OVER (PARTITION BY closing, source_path)""",
    compared=f"""
        SELECT *, lag(next_closing) OVER own = closing
            AND abs(lag(pillar_result_pct) OVER own - pillar_result_pct) <= 0.000001 AS unchanged
        FROM ({pillar_scores_sql(f"({scorable_rows_sql('in_force')})", f"closing, {TEAM}")}) JOIN closings USING (closing)
        WINDOW own AS (PARTITION BY {TEAM}, pillar, pillar_weight ORDER BY closing)""",
)
