"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from skiprank.queries.catalog_sql import CATALOG_UPSERT
from skiprank.queries.files_sql import BUILD_PREFERENCE_PAIRS
from skiprank.queries.models_sql import RANK_WITH_SAVED_MODEL
from skiprank.queries.search_sql import cosine_similarity_sql
from skiprank.queries.shared_sql import (
    LOG_PAIRS_CTES,
    MODEL_SCORES_CTES,
    pair_features_join_sql,
    pair_accuracy_sql,
    place,
    expanded_text_sql,
    tokens,
)

STREAM_CLICK_INGEST = """
SELECT DISTINCT list_id, position, query, loinc_num, clicked, shown_at, logged_at,
    logged_at::DATE AS log_day, logged_at > shown_at + INTERVAL 24 HOURS AS late
FROM click_log
"""

STREAM_DAILY_CLICK_RATES = f"""
SELECT shown_at::DATE AS shown_day, query, count(*) FILTER (NOT late) AS shown,
    count(*) FILTER (clicked AND NOT late) AS clicks, clicks / nullif(shown, 0) AS click_rate,
    count(*) FILTER (late) AS late_rows
FROM ({STREAM_CLICK_INGEST}) WHERE shown_at IS NOT NULL AND clicked IS NOT NULL GROUP BY 1, 2
"""

STREAM_PREFERENCE_VOTES = f"""
WITH {LOG_PAIRS_CTES}
SELECT query, preferred_doc_id, not_preferred_doc_id, count(*) AS votes,
    max(logged_at) AS last_logged_at
FROM log_pairs GROUP BY ALL
"""

STREAM_MODEL_MONITOR = f"""
WITH {LOG_PAIRS_CTES}, {MODEL_SCORES_CTES},
    current AS (FROM scores JOIN stored USING (query, loinc_num) WHERE model = 'current')
SELECT shown_at::DATE AS shown_day, count(*) AS pairs,
    avg({pair_accuracy_sql("a.ranking_score - b.ranking_score")}) AS model_accuracy,
    avg({pair_accuracy_sql("a.ranking_score_baseline - b.ranking_score_baseline")}) AS baseline_accuracy
FROM {pair_features_join_sql("log_pairs", "current")} WHERE shown_at IS NOT NULL GROUP BY 1
"""

STREAM_CLICK_FILES_UPSERT = f"""
WITH newest AS (
    SELECT file_id, file_name FROM csv_files WHERE folder = 'click_logs'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT file_name, preferred_position, not_preferred_position, file_id, query, preferred_doc_id,
    not_preferred_doc_id, label
FROM ({BUILD_PREFERENCE_PAIRS}) JOIN newest USING (file_id)
"""

STREAM_TOP_RESULTS = (
    f"SELECT * EXCLUDE (long_common_name) FROM ({RANK_WITH_SAVED_MODEL})"
)

STREAM_CATALOG_INDEX = f"""
WITH merged AS ({CATALOG_UPSERT}),
    terms AS (SELECT unnest({tokens("combined_text")}) AS term, loinc_num FROM {expanded_text_sql("merged")})
SELECT term, loinc_num, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
    ln((1 + (SELECT count(*) FROM merged)) / (1 + df)) + 1 AS idf
FROM terms GROUP BY term, loinc_num
"""

_REVISED_SIMILARITIES = cosine_similarity_sql(
    f"WITH merged AS ({CATALOG_UPSERT}) SELECT loinc_num, combined_text FROM {expanded_text_sql('merged')}",
    "SELECT query_id, query FROM search_queries",
)

SEARCH_STORED_INDEX = f"""
SELECT q AS query_id, {place("q", "score", "d")} AS position, d AS loinc_num, score
FROM ({_REVISED_SIMILARITIES}) QUALIFY position <= 10
"""
