"""DuckDB reference SQL for the click log queries."""

from skiprank.queries.shared_sql import (
    LOG_PAIRS_CTES,
    MIRRORED_DIFFERENCES,
    SIGN_VALUES,
    STORED_FEATURES_CTES,
    pair_features_join_sql,
)

_KNOWN_CLICKS_CTE = (
    "known AS (SELECT DISTINCT * FROM click_log WHERE clicked IS NOT NULL)"
)

CLICK_LOG_PAIRS = (
    f"WITH {LOG_PAIRS_CTES} SELECT * EXCLUDE (shown_at, logged_at) FROM log_pairs"
)

CLICKS_TO_TRAINING_ROWS = f"""
WITH {LOG_PAIRS_CTES}, {STORED_FEATURES_CTES}
SELECT p.query, preferred_doc_id, not_preferred_doc_id, sign AS label, count(*) AS votes,
    {MIRRORED_DIFFERENCES}
FROM {pair_features_join_sql("log_pairs")}, {SIGN_VALUES} GROUP BY ALL
"""

PAIR_COUNTS = f"""
WITH {LOG_PAIRS_CTES}
SELECT query, count(DISTINCT list_id) AS lists,
    count(DISTINCT list_id) FILTER (clicked) AS clicked_lists, count(*) FILTER (clicked) AS clicks,
    (SELECT count(*) FROM log_pairs p WHERE p.query = shown.query) AS pairs
FROM shown GROUP BY query
"""

CLICK_LIST_AUDIT = """
SELECT list_id, query, count(DISTINCT position) AS shown, count(*) - shown AS repeated_rows,
    max(position) - shown AS missing_positions,
    count(DISTINCT position) FILTER (clicked IS NULL) AS unknown_clicks,
    shown - count(DISTINCT loinc_num) AS repeated_documents
FROM click_log GROUP BY 1, 2
HAVING repeated_rows > 0 OR missing_positions > 0 OR unknown_clicks > 0 OR repeated_documents > 0
"""

CLICK_RATE_BY_POSITION = f"""
WITH {_KNOWN_CLICKS_CTE}
SELECT position, count(*) AS shown, count(*) FILTER (clicked) AS clicks,
    clicks / shown AS click_rate, if(position <= 20, 0.8::DOUBLE / position, 0) AS assumed_rate
FROM known GROUP BY position
"""

DOCUMENT_CLICK_LIFT = f"""
WITH {_KNOWN_CLICKS_CTE}
SELECT query, loinc_num, count(*) AS shown, count(*) FILTER (clicked) AS clicks,
    sum(rate) AS expected_clicks, clicks / nullif(expected_clicks, 0) AS lift
FROM (SELECT *, avg(clicked::INT) OVER (PARTITION BY position) AS rate FROM known) GROUP BY 1, 2
"""

POSITION_BIAS_ESTIMATE = f"""
WITH RECURSIVE {_KNOWN_CLICKS_CTE},
    fitted AS (
        SELECT 0 AS step, position, query, loinc_num, clicked, 0.5::DOUBLE AS e, 0.5::DOUBLE AS a
        FROM known
        UNION ALL
        SELECT step + 1, position, query, loinc_num, clicked,
            avg(if(clicked, 1, e * (1 - a) / (1 - e * a))) OVER (PARTITION BY position),
            avg(if(clicked, 1, a * (1 - e) / (1 - e * a))) OVER (PARTITION BY query, loinc_num)
        FROM fitted WHERE step < 20),
    final AS (
        SELECT position, count(*) AS shown, min(e) AS examination
        FROM fitted WHERE step = 20 GROUP BY position)
SELECT *, examination / first(examination) OVER (ORDER BY position) AS relative_examination
FROM final
"""

CASCADE_CLICK_ESTIMATES = f"""
WITH {_KNOWN_CLICKS_CTE}
SELECT query, loinc_num, count(*) AS shown,
    count(*) FILTER (last IS NULL OR position <= last) AS examined,
    count(*) FILTER (clicked) AS clicks, count(*) FILTER (position = last) AS last_clicks,
    clicks / nullif(examined, 0) AS attractiveness, last_clicks / nullif(clicks, 0) AS satisfaction,
    last_clicks / nullif(examined, 0) AS relevance
FROM (SELECT *, max(position) FILTER (clicked) OVER (PARTITION BY list_id) AS last FROM known)
GROUP BY 1, 2
"""
