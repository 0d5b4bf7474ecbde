"""DuckDB reference SQL for the ownership queries."""

from pillarcard.queries.tables_sql import (
    TEAM,
    scorable_rows_sql,
    normalize_sql,
    pillar_scores_sql,
    build_query,
    strip_sql,
)

_EDIT_CTES = {
    "usable_edits": f"""
        SELECT * FROM (
            SELECT DISTINCT edit_id, edited_at, removed, {normalize_sql("e.acronym")} AS acronym,
                {strip_sql("e.squad")} AS squad, {strip_sql("e.release_train")} AS release_train
            FROM owner_edits e)
        WHERE acronym <> '' AND (removed OR (squad <> '' AND release_train <> ''))""",
    "deciding": """
        SELECT * FROM usable_edits
        QUALIFY row_number() OVER (PARTITION BY acronym ORDER BY edited_at DESC, edit_id DESC) = 1""",
    "edited": """
        SELECT acronym, squad, release_train, 'kept' AS outcome, NULL::BIGINT AS edit_id
        FROM lookup WHERE acronym NOT IN (SELECT acronym FROM deciding)
        UNION ALL
        SELECT acronym, squad, release_train,
            CASE WHEN acronym IN (SELECT acronym FROM lookup) THEN 'updated' ELSE 'inserted' END, edit_id
        FROM deciding WHERE NOT removed""",
}

_REVIEW_CTES = {
    "identified": f"""
        SELECT * FROM (
            SELECT *, {normalize_sql("release_train")} AS train_key, {normalize_sql("squad")} AS squad_key FROM marked)
        WHERE system_key <> '' AND train_key <> '' AND squad_key <> '' AND NOT unidentified""",
    "unresolved": """
        SELECT system_key, count(*) AS n_unresolved FROM marked
        WHERE unidentified AND system_key <> '' AND system_key NOT IN (SELECT acronym FROM lookup)
        GROUP BY system_key""",
}


def _team_totals_sql(source: str) -> str:
    return f"""
        SELECT * FROM (SELECT {TEAM}, sum(pillar_score) AS score FROM ({pillar_scores_sql(source)}) GROUP BY {TEAM})
        JOIN (SELECT {TEAM}, count(*) AS n_rows FROM {source} GROUP BY {TEAM}) USING ({TEAM})"""


REPAIR_OWNERSHIP = build_query(
    "SELECT * EXCLUDE (system_key, unidentified, raw_release_train) FROM after_repair"
)

REPAIR_RESUME = build_query("""
    SELECT source_path, CASE WHEN min(delivered_at) < TIMESTAMP '2025-07-01' THEN 1 ELSE 2 END AS attempt,
        count(*) AS n_rows, count(*) FILTER (repaired) AS n_repaired,
        count(*) FILTER (unidentified AND NOT repaired) AS n_unresolved
    FROM after_repair GROUP BY source_path""")

REPAIR_BACKFILL = build_query(
    """
    SELECT DISTINCT source_path, source_row,
        coalesce(n.release_train, m.release_train) AS release_train, coalesce(n.squad, m.squad) AS squad,
        CASE WHEN o.acronym IS NULL THEN 'newly_repaired' WHEN n.acronym IS NULL THEN 'reverted'
            ELSE 'reassigned' END AS outcome
    FROM marked m LEFT JOIN lookup o ON o.acronym = system_key LEFT JOIN edited n ON n.acronym = system_key
    WHERE unidentified AND (o.squad IS DISTINCT FROM n.squad OR o.release_train IS DISTINCT FROM n.release_train)""",
    **_EDIT_CTES,
)

REPAIR_AS_OF = build_query(
    """
    SELECT source_path, source_row,
        CASE WHEN owned THEN owner_train ELSE own_train END AS release_train,
        CASE WHEN owned THEN owner_squad ELSE own_squad END AS squad,
        owned AS repaired, CASE WHEN owned THEN last_edit END AS edit_id
    FROM (
        SELECT source_path, source_row, m.release_train AS own_train, m.squad AS own_squad, e.edit_id AS last_edit,
            coalesce(NOT e.removed, l.acronym IS NOT NULL) AS owned,
            coalesce(e.release_train, l.release_train) AS owner_train, coalesce(e.squad, l.squad) AS owner_squad
        FROM (SELECT * FROM marked WHERE unidentified) m
        LEFT JOIN lookup l ON l.acronym = system_key
        LEFT JOIN usable_edits e ON e.acronym = system_key AND e.edited_at <= coalesce(measured_at, delivered_at)
        QUALIFY row_number() OVER (
            PARTITION BY source_path, source_row ORDER BY edited_at DESC, e.edit_id DESC) = 1)""",
    **_EDIT_CTES,
)

REPAIR_COUNTS = build_query("""
    SELECT source_path, count(*) AS n_rows, count(*) FILTER (unidentified) AS n_unidentified,
        count(*) FILTER (repaired) AS n_repaired, count(*) FILTER (unidentified AND NOT repaired) AS n_unresolved,
        count(*) FILTER (release_train IS DISTINCT FROM raw_release_train) AS n_train_changed
    FROM after_repair GROUP BY source_path""")

UNMATCHED_ACRONYMS = build_query(f"""
    SELECT source_path, acronym, row_number() OVER (PARTITION BY source_path ORDER BY acronym)::INTEGER AS list_no,
        n_rows
    FROM (
        SELECT source_path, {strip_sql("r.acronym")} AS acronym, count(*) AS n_rows FROM after_repair r
        WHERE unidentified AND NOT repaired AND r.acronym IS NOT NULL GROUP BY 1, 2)""")

REPAIR_SCORE_IMPACT = build_query(
    f"""
    SELECT {TEAM}, b.score AS score_before, a.score AS score_after,
        coalesce(b.n_rows, 0) AS rows_before, coalesce(a.n_rows, 0) AS rows_after
    FROM ({_team_totals_sql("counted")}) b FULL JOIN ({_team_totals_sql("counted_after")}) a USING ({TEAM})""",
    counted_after=scorable_rows_sql("after_repair"),
)

OWNERSHIP_LOOKUP = build_query("SELECT * FROM lookup")

LOOKUP_UPSERT = build_query("SELECT * FROM edited", **_EDIT_CTES)

LOOKUP_AUDIT = build_query(
    """
    SELECT e.entry_id,
        CASE WHEN '' IN (e.acronym, e.squad, e.release_train) THEN 'invalid'
            WHEN e.entry_id = l.entry_id THEN 'active' ELSE 'replaced' END AS verdict,
        l.entry_id AS active_entry_id, coalesce(u.n_rows, 0) AS n_rows, coalesce(u.n_repaired, 0) AS n_repaired
    FROM tidy_entries e LEFT JOIN lookup l ON l.acronym = e.acronym
    LEFT JOIN (
        SELECT system_key, count(*) AS n_rows, count(*) FILTER (unidentified) AS n_repaired
        FROM marked GROUP BY system_key) u ON u.system_key = CASE WHEN e.entry_id = l.entry_id THEN e.acronym END"""
)

OWNERSHIP_CONFLICTS = build_query(
    f"""
    SELECT system_key AS acronym, train_key AS release_train, squad_key AS squad,
        l.release_train AS listed_release_train, l.squad AS listed_squad, n_rows, share, last_measured_at
    FROM (
        SELECT system_key, train_key, squad_key, count(*) AS n_rows, max(measured_at) AS last_measured_at,
            count(*) / sum(count(*)) OVER (PARTITION BY system_key) AS share
        FROM identified GROUP BY system_key, train_key, squad_key)
    JOIN lookup l ON l.acronym = system_key
    WHERE train_key <> {normalize_sql("l.release_train")} OR squad_key <> {normalize_sql("l.squad")}""",
    **_REVIEW_CTES,
)

SUGGEST_LOOKUP_ENTRIES = build_query(
    f"""
    SELECT system_key AS acronym, n_unresolved, {TEAM},
        coalesce(votes, 0) AS n_votes, coalesce(all_votes, 0)::BIGINT AS n_identified
    FROM unresolved LEFT JOIN (
        SELECT *, sum(votes) OVER (PARTITION BY system_key) AS all_votes FROM (
            SELECT system_key, {strip_sql("i.release_train")} AS release_train, {strip_sql("i.squad")} AS squad,
                count(*) AS votes
            FROM identified i GROUP BY 1, 2, 3)
        QUALIFY row_number() OVER (PARTITION BY system_key ORDER BY votes DESC, {TEAM}) = 1) USING (system_key)""",
    **_REVIEW_CTES,
)

# DuckDB's built-in edit distance counts bytes, so check for an edit distance of 1 explicitly over code points.
ACRONYM_TYPO_CANDIDATES = build_query(
    """
    SELECT a AS acronym, b AS candidate, squad, release_train, n_unresolved,
        count(*) OVER (PARTITION BY a) AS n_candidates
    FROM (
        SELECT DISTINCT a, b, squad, release_train, n_unresolved
        FROM (SELECT system_key AS a, n_unresolved, unnest(range(length(system_key) + 1)) AS k FROM unresolved),
            (SELECT acronym AS b, squad, release_train FROM lookup)
        WHERE left(a, k) = left(b, k) AND (
            substr(a, k + 2) = substr(b, k + 2) OR substr(a, k + 1) = substr(b, k + 2)
            OR substr(a, k + 2) = substr(b, k + 1)))""",
    **_REVIEW_CTES,
)

OWNERSHIP_GROUPS = build_query(
    """
    SELECT t.train_key AS release_train, t.squad_key AS squad,
        g.train_key AS group_release_train, g.squad_key AS group_squad, n_teams, n_systems
    FROM leaders JOIN teams t USING (team_no) JOIN teams g ON g.team_no = leader
    JOIN (
        SELECT leader, count(DISTINCT team_no) AS n_teams, count(DISTINCT system_key) AS n_systems
        FROM leaders JOIN reporters USING (team_no) GROUP BY leader) USING (leader)""",
    **_REVIEW_CTES,
    teams="""
        SELECT *, row_number() OVER (ORDER BY train_key, squad_key) AS team_no
        FROM (SELECT DISTINCT train_key, squad_key FROM identified)""",
    reporters="SELECT DISTINCT system_key, team_no FROM identified JOIN teams USING (train_key, squad_key)",
    reached="""
        SELECT team_no, team_no AS other FROM teams
        UNION
        SELECT r.team_no, b.team_no FROM reached r
        JOIN reporters a ON a.team_no = r.other JOIN reporters b ON b.system_key = a.system_key""",
    leaders="SELECT team_no, min(other) AS leader FROM reached GROUP BY team_no",
)
