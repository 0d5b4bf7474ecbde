"""DuckDB reference SQL for the ranking and trend queries."""

from pillarcard.queries.tables_sql import (
    DIRECTORATE,
    PASS_RATE,
    PASSED_AND_FAILED,
    RESULT_PCT,
    STATUS_CLASS,
    TEAM,
    amount_sql,
    round_score_sql,
    scorable_rows_sql,
    normalize_sql,
    pillar_scores_sql,
    requirement_scores_sql,
    build_query,
    strip_sql,
    status_summary_sql,
)
from pillarcard.queries.weights_sql import DRAFT_CTES

_MAX_POINTS = "pillar_weight * indicator_weight * requirement_weight / 10000"
_MONTH_COLUMNS = "strftime(measured_at, '%Y-%m') AS month, year(measured_at) * 12 + month(measured_at) AS month_no"
_DATED_ROWS = f"SELECT *, {_MONTH_COLUMNS} FROM counted WHERE measured_at IS NOT NULL"
_TEAM_MONTH = f"{TEAM}, month_no"
_FAILURES = f"""
    SELECT {normalize_sql("acronym")} AS system_key, indicator, requirement, amount, {_MONTH_COLUMNS}
    FROM counted
    WHERE status_class = 'FAILED' AND amount > 0 AND measured_at IS NOT NULL AND {normalize_sql("acronym")} <> ''"""

TEAM_LEADERBOARD = build_query(f"""
    SELECT *, rank() OVER (ORDER BY {round_score_sql("total_score")} DESC) AS overall_rank,
        rank() OVER (PARTITION BY release_train ORDER BY {round_score_sql("total_score")} DESC) AS train_rank
    FROM team_totals""")

WHAT_IF_WEIGHTS = build_query(
    f"""
    SELECT draft_id, {TEAM}, total_score AS current_score,
        rank() OVER (PARTITION BY draft_id ORDER BY {round_score_sql("total_score")} DESC) AS current_rank, draft_score,
        rank() OVER (PARTITION BY draft_id ORDER BY {round_score_sql("draft_score")} DESC) AS draft_rank
    FROM (
        SELECT draft_id, {TEAM}, coalesce(sum({RESULT_PCT} * {_MAX_POINTS} / 100), 0) AS draft_score
        FROM (SELECT * FROM team_summary, (SELECT DISTINCT draft_id FROM draft_weights))
        LEFT JOIN draft_weights USING (draft_id, indicator, requirement)
        GROUP BY draft_id, {TEAM})
    JOIN team_totals USING ({TEAM})""",
    **DRAFT_CTES,
)

RELEASE_TRAIN_SCORECARD = build_query(f"""
    SELECT release_train, pillar, pillar_weight, n_squads, count(*) AS n_measured,
        sum(pillar_score) / n_squads AS mean_score, min(pillar_score) AS min_score, max(pillar_score) AS max_score,
        first(squad ORDER BY {round_score_sql("pillar_score")}, squad) AS weakest_squad
    FROM team_pillars
    JOIN (SELECT release_train, count(*) AS n_squads FROM team_totals GROUP BY release_train) USING (release_train)
    GROUP BY release_train, pillar, pillar_weight, n_squads""")

ORG_PASS_RATE_ROLLUP = f"""
    SELECT *, {PASS_RATE} AS pass_rate FROM (
        SELECT (4 - bit_count(grouping(directorate, community, {TEAM})))::INTEGER AS depth,
            directorate, community, {TEAM}, count(*) AS n_rows, {PASSED_AND_FAILED}
        FROM (
            SELECT {normalize_sql(DIRECTORATE)} AS directorate, {normalize_sql("m.community")} AS community,
                {normalize_sql("m.release_train")} AS release_train, {normalize_sql("m.squad")} AS squad,
                {STATUS_CLASS} AS status_class, {amount_sql("quantity")} AS amount
            FROM measurements m)
        WHERE status_class IN ('PASSED', 'FAILED') GROUP BY ROLLUP (directorate, community, {TEAM}))
    WHERE n_rows > 0"""

SYSTEM_SCORES = build_query(
    pillar_scores_sql(f"({scorable_rows_sql('by_system', 'acronym')})", "acronym"),
    by_system="SELECT * REPLACE (nullif(system_key, '') AS acronym) FROM marked",
)

COVERAGE_GAPS = build_query(f"""
    SELECT g.*, EXISTS (
        SELECT 1 FROM team_summary s WHERE s.release_train = g.release_train AND s.squad = g.squad
            AND {normalize_sql("s.indicator")} = {normalize_sql("g.indicator")}
            AND {normalize_sql("s.requirement")} = {normalize_sql("g.requirement")}) AS misspelt
    FROM (
        SELECT * FROM (SELECT DISTINCT {TEAM} FROM team_summary), (
            SELECT indicator, requirement, sum({_MAX_POINTS}) AS points_at_stake FROM weights
            WHERE indicator IS NOT NULL AND requirement IS NOT NULL GROUP BY indicator, requirement)) g
    ANTI JOIN team_summary USING ({TEAM}, indicator, requirement)""")

IMPROVEMENT_PRIORITIES = build_query(f"""
    SELECT {TEAM},
        row_number() OVER (
            PARTITION BY {TEAM} ORDER BY {round_score_sql("points_lost")} DESC, indicator, requirement)::INTEGER AS place,
        indicator, requirement, result_pct, points_lost
    FROM (
        SELECT {TEAM}, indicator, requirement, result_pct, sum({_MAX_POINTS}) * (100 - result_pct) / 100 AS points_lost
        FROM team_requirements GROUP BY {TEAM}, indicator, requirement, result_pct)
    WHERE {round_score_sql("points_lost")} > 0 QUALIFY place <= 3""")

REQUIREMENT_BENCHMARKS = build_query(
    f"""
    SELECT indicator, requirement, count(*) AS n_teams, avg(pct) AS mean_pct,
        quantile_cont(pct, 0.25) AS p25, quantile_cont(pct, 0.5) AS p50, quantile_cont(pct, 0.75) AS p75
    FROM (SELECT *, {RESULT_PCT} AS pct FROM team_summary) GROUP BY indicator, requirement"""
)

MONTHLY_SCORE_TREND = build_query(
    """
    SELECT m.release_train, m.squad, m.month, m.total_score,
        max(e.total_score) FILTER (e.month_no = m.month_no - 1) AS previous_score, avg(e.total_score) AS mean_3m
    FROM monthly m JOIN monthly e
        ON e.release_train = m.release_train AND e.squad = m.squad AND m.month_no - e.month_no BETWEEN 0 AND 2
    GROUP BY m.release_train, m.squad, m.month, m.total_score""",
    dated=_DATED_ROWS,
    monthly=f"""
        SELECT {TEAM}, month, month_no, sum(pillar_score) AS total_score
        FROM ({pillar_scores_sql("dated", f"{TEAM}, month, month_no")}) GROUP BY {TEAM}, month, month_no""",
)

SCORE_CHANGE_CAUSES = build_query(
    f"""
    SELECT {TEAM}, month,
        row_number() OVER (
            PARTITION BY {TEAM}, month ORDER BY {round_score_sql("abs(change)")} DESC, indicator, requirement
        )::INTEGER AS place,
        indicator, requirement, points_before, points, change
    FROM (
        SELECT *, coalesce(points, 0) - coalesce(points_before, 0) AS change
        FROM earned FULL JOIN (
            SELECT {TEAM}, month_no + 1 AS month_no, indicator, requirement, points AS points_before FROM earned
        ) USING ({TEAM}, month_no, indicator, requirement))
    JOIN (SELECT DISTINCT {TEAM}, month_no, month FROM dated) USING ({TEAM}, month_no)
    SEMI JOIN (SELECT {TEAM}, month_no + 1 AS month_no FROM dated) USING ({TEAM}, month_no)
    WHERE {round_score_sql("abs(change)")} > 0 QUALIFY place <= 3""",
    dated=_DATED_ROWS,
    earned=f"""
        SELECT {TEAM}, month_no, indicator, requirement, sum(result_pct * {_MAX_POINTS} / 100) AS points
        FROM ({requirement_scores_sql(f"({status_summary_sql('dated', _TEAM_MONTH)})", _TEAM_MONTH)})
        GROUP BY {TEAM}, month_no, indicator, requirement""",
)

LATEST_CHECK_SCORES = build_query(
    pillar_scores_sql("latest"),
    latest=f"""
        SELECT * FROM counted QUALIFY measured_at IS NOT DISTINCT FROM max(measured_at) OVER (
            PARTITION BY {TEAM}, indicator, requirement, {normalize_sql("acronym")})""",
)

FAILING_STREAKS = build_query(
    """
    SELECT system_key AS acronym, indicator, requirement, min(month) AS first_month, max(month) AS last_month,
        count(DISTINCT month)::INTEGER AS n_months, sum(amount) AS failed
    FROM (
        SELECT *,
            month_no - dense_rank() OVER (PARTITION BY system_key, indicator, requirement ORDER BY month_no) AS run
        FROM failures)
    GROUP BY system_key, indicator, requirement, run HAVING n_months >= 3""",
    failures=_FAILURES,
)

COFAILING_REQUIREMENTS = build_query(
    """
    SELECT a.indicator AS indicator_a, a.requirement AS requirement_a,
        b.indicator AS indicator_b, b.requirement AS requirement_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
        count(*) * (SELECT count(DISTINCT (system_key, month)) FROM items) / (a.n * b.n) AS lift
    FROM items a JOIN items b USING (system_key, month)
    WHERE a.indicator < b.indicator OR (a.indicator = b.indicator AND a.requirement < b.requirement)
    GROUP BY a.indicator, a.requirement, b.indicator, b.requirement, a.n, b.n HAVING count(*) >= 5""",
    failures=_FAILURES,
    items=f"""
        SELECT *, count(*) OVER (PARTITION BY indicator, requirement) AS n FROM (
            SELECT DISTINCT system_key, month,
                {strip_sql("f.indicator")} AS indicator, {strip_sql("f.requirement")} AS requirement
            FROM failures f)""",
)

INVENTORY_DRIFT = build_query(
    """
    SELECT month, indicator, requirement,
        CASE WHEN earlier.n_rows IS NULL THEN 'appeared' ELSE 'vanished' END AS movement,
        coalesce(later.n_rows, earlier.n_rows) AS n_rows
    FROM (SELECT * FROM seen SEMI JOIN steps USING (month)) later
    FULL JOIN (
        SELECT steps.month, indicator, requirement, n_rows FROM seen JOIN steps ON steps.previous = seen.month
    ) earlier USING (month, indicator, requirement)
    WHERE later.n_rows IS NULL OR earlier.n_rows IS NULL""",
    seen=f"""
        SELECT strftime(measured_at, '%Y-%m') AS month, {strip_sql("s.indicator")} AS indicator,
            {strip_sql("s.requirement")} AS requirement, count(*) AS n_rows
        FROM scoped s WHERE measured_at IS NOT NULL GROUP BY 1, 2, 3""",
    steps="""
        SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM seen)
        QUALIFY previous IS NOT NULL""",
)

TIME_TO_FIX = build_query(
    """
    SELECT *, 1 - product(1 - n_fixed / n_at_risk) OVER (PARTITION BY indicator, requirement ORDER BY days)
        AS fixed_share
    FROM (
        SELECT indicator, requirement, days,
            (sum(count(*)) OVER (PARTITION BY indicator, requirement ORDER BY days DESC))::BIGINT AS n_at_risk,
            count(fixed_at) AS n_fixed, count(*) - count(fixed_at) AS n_unfixed
        FROM episodes GROUP BY indicator, requirement, days)""",
    system_checks=f"""
        SELECT {normalize_sql("acronym")} AS system_key, indicator, requirement, measured_at,
            bool_or(status_class = 'FAILED' AND amount > 0) AS fails
        FROM counted WHERE status_class <> 'Percentual obtido' AND measured_at IS NOT NULL AND system_key <> ''
        GROUP BY 1, 2, 3, 4""",
    episodes="""
        SELECT *, date_diff('day', measured_at::DATE, coalesce(fixed_at, last_at)::DATE)::INTEGER AS days FROM (
            SELECT *, min(measured_at) FILTER (NOT fails) OVER later AS fixed_at, max(measured_at) OVER later AS last_at
            FROM system_checks
            WINDOW later AS (PARTITION BY system_key, indicator, requirement ORDER BY measured_at DESC)
            QUALIFY fails AND lead(fails) OVER later IS NOT TRUE)""",
)
