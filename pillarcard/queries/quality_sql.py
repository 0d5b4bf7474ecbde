"""DuckDB reference SQL for the data quality queries."""

from pillarcard.queries.tables_sql import (
    IN_SCOPE,
    STATUS_CLASS,
    TEAM,
    amount_sql,
    normalize_sql,
    parse_number_sql,
    pillar_scores_sql,
    build_query,
    strip_sql,
)

_LABEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS n_rows FROM measurements GROUP BY {name}"
    for name in (
        "community",
        "release_train",
        "squad",
        "acronym",
        "indicator",
        "requirement",
    )
)

TEXT_NORMALIZATION = f"""
    SELECT *, {strip_sql("raw_value")} AS stripped, {normalize_sql("raw_value")} AS normalized,
        replace({strip_sql("raw_value")}, chr(160), ' ') AS label
    FROM ({_LABEL_COUNTS})"""

QUANTITY_COERCION = f"""
    SELECT quantity, count(*) AS n_rows, {parse_number_sql("quantity")} IS NOT NULL AS usable, {amount_sql("quantity")} AS amount
    FROM measurements GROUP BY quantity"""

STATUS_CLASSIFICATION = f"""
    SELECT status, {STATUS_CLASS} AS status_class, count(*) AS n_rows, sum({amount_sql("quantity")}) AS amount_sum
    FROM measurements GROUP BY status"""

ROW_DISPOSITION_AUDIT = build_query(f"""
    SELECT source_path,
        CASE WHEN NOT {IN_SCOPE} THEN 'out_of_scope'
            WHEN {STATUS_CLASS} IS NULL THEN 'unknown_status'
            WHEN release_train IS NULL OR squad IS NULL OR indicator IS NULL OR requirement IS NULL THEN 'null_key'
            WHEN {parse_number_sql("quantity")} IS NULL THEN 'bad_quantity'
            WHEN configured IS NULL THEN 'unconfigured'
            ELSE 'scored' END AS disposition,
        count(*) AS n_rows, min(source_row) AS first_row
    FROM measurements
    LEFT JOIN (SELECT DISTINCT indicator, requirement, true AS configured FROM weights) USING (indicator, requirement)
    GROUP BY 1, 2""")

DUPLICATE_MEASUREMENTS = f"""
    SELECT min(source_path) AS first_path, first(source_row ORDER BY source_path, source_row) AS first_row,
        count(*) AS n_rows, count(DISTINCT (source_path, source_row)) AS n_sheet_rows,
        count(DISTINCT source_path) AS n_files, {amount_sql("quantity")} * (count(*) - 1) AS excess_amount
    FROM measurements
    GROUP BY community, {TEAM}, acronym, indicator, requirement, status, quantity, measured_at
    HAVING count(*) > 1"""

PERCENTAGE_OVERRIDE_AUDIT = build_query(f"""
    SELECT {TEAM}, indicator, requirement, n_percent_rows, pct_obtained, pct_mean, pct_max,
        CASE WHEN total > 0 THEN passed / total * 100 END AS pass_rate
    FROM team_summary JOIN (
        SELECT {TEAM}, indicator, requirement,
            count(*) AS n_percent_rows, avg(amount) AS pct_mean, max(amount) AS pct_max
        FROM counted WHERE status_class = 'Percentual obtido' AND amount > 0
        GROUP BY {TEAM}, indicator, requirement) USING ({TEAM}, indicator, requirement)
    WHERE pct_obtained > 0 AND (n_percent_rows >= 2 OR total > 0)""")

TEAM_SPELLING_VARIANTS = build_query(f"""
    SELECT *, count(*) OVER spellings AS n_variants,
        first_value(release_train) OVER spellings AS main_release_train, first_value(squad) OVER spellings AS main_squad
    FROM (SELECT {TEAM}, count(*) AS n_rows FROM counted GROUP BY {TEAM})
    WINDOW spellings AS (
        PARTITION BY {normalize_sql("release_train")}, {normalize_sql("squad")} ORDER BY n_rows DESC, {TEAM}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY n_variants > 1""")

QUANTITY_OUTLIERS = build_query(
    """
    SELECT source_path, source_row, amount, q1, q3, n_group
    FROM reported JOIN (
        SELECT system_key, indicator, requirement, status_class, count(*) AS n_group,
            list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
            list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
        FROM reported GROUP BY system_key, indicator, requirement, status_class
    ) USING (system_key, indicator, requirement, status_class)
    WHERE n_group >= 8 AND (amount < q1 - 3 * greatest(q3 - q1, 1) OR amount > q3 + 3 * greatest(q3 - q1, 1))""",
    reported=f"""
        SELECT DISTINCT source_path, source_row, {normalize_sql("acronym")} AS system_key,
            indicator, requirement, status_class, amount
        FROM counted
        WHERE status_class IN ('PASSED', 'FAILED') AND {parse_number_sql("quantity")} IS NOT NULL
            AND {normalize_sql("acronym")} <> ''""",
)

_WITHOUT_PERCENT = f"regexp_replace({strip_sql('quantity')}, '%$', '')"
_CLEANED_TOTALS = [
    f"(SELECT {TEAM}, sum(pillar_score) AS {scenario} FROM ({pillar_scores_sql(f'(SELECT {columns} FROM both_readings)')}) "
    f"GROUP BY {TEAM})"
    for scenario, columns in {
        "as_delivered": "*",
        "with_local_numbers": "* REPLACE (local_amount AS amount)",
        "with_pairs_respelt": "* REPLACE (meant[1] AS indicator, meant[2] AS requirement)",
        "with_both": "* REPLACE (local_amount AS amount, meant[1] AS indicator, meant[2] AS requirement)",
    }.items()
]

CLEANUP_SCORE_IMPACT = build_query(
    "SELECT * FROM " + " NATURAL JOIN ".join(_CLEANED_TOTALS),
    meanings=f"""
        SELECT m.*, [coalesce(w.indicator, m.indicator), coalesce(w.requirement, m.requirement)] AS meant
        FROM (SELECT DISTINCT indicator, requirement FROM counted) m
        LEFT JOIN (SELECT * FROM weights WHERE indicator IS NOT NULL AND requirement IS NOT NULL) w
            ON {normalize_sql("w.indicator")} = {normalize_sql("m.indicator")}
            AND {normalize_sql("w.requirement")} = {normalize_sql("m.requirement")}
        QUALIFY row_number() OVER (
            PARTITION BY m.indicator, m.requirement
            ORDER BY w.indicator <> m.indicator OR w.requirement <> m.requirement,
                pillar_no, indicator_no, requirement_no) = 1""",
    both_readings=f"""
        SELECT *, {amount_sql("pointed")} AS local_amount FROM (
            SELECT *, CASE
                WHEN regexp_full_match({_WITHOUT_PERCENT}, '[+-]?([0-9]+|[0-9]{{1,3}}([.][0-9]{{3}})+),[0-9]+')
                THEN replace(replace({_WITHOUT_PERCENT}, '.', ''), ',', '.') ELSE {_WITHOUT_PERCENT} END AS pointed
            FROM counted)
        JOIN meanings USING (indicator, requirement)""",
)
