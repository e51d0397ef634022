"""DuckDB reference SQL for the search queries."""

from skiprank.queries.expansion_sql import MATCHES_CTE
from skiprank.queries.shared_sql import (
    FEATURES,
    expand_template,
    feature_ctes,
    place,
    expanded_text_sql,
    tokens,
)


def cosine_similarity_sql(documents_sql: str, queries_sql: str) -> str:
    """Build SQL for the TF-IDF cosine similarity of each query-document pair sharing a token.

    IDF weights are recomputed for each query.
    """
    return f"""
    WITH collection AS (FROM ({documents_sql}) d(d, text)),
        held AS (
            SELECT d, term, count(*) AS tf
            FROM (SELECT d, unnest({tokens("text")}) AS term FROM collection) GROUP BY ALL),
        asked AS (
            SELECT q, term, count(*) AS query_tf
            FROM (SELECT q, unnest({tokens("text")}) AS term FROM ({queries_sql}) q(q, text))
            GROUP BY ALL),
        frequencies AS (
            SELECT term, count(d) AS df
            FROM (SELECT term, d FROM held UNION SELECT term, NULL FROM asked) GROUP BY term),
        rarities AS (
            SELECT q, term, query_tf, 1 + ln((2 + (SELECT count(*) FROM collection))
                / (1 + df + (query_tf IS NOT NULL)::INT)) AS idf
            FROM frequencies CROSS JOIN (SELECT DISTINCT q FROM asked)
                LEFT JOIN asked USING (q, term)),
        lengths AS (SELECT q, sqrt(sum((query_tf * idf) ** 2)) AS length FROM rarities GROUP BY q)
    SELECT q, d, sum(tf * query_tf * idf * idf) / sqrt(sum((tf * idf) ** 2)) / length AS score
    FROM held JOIN rarities USING (term) JOIN lengths USING (q)
    GROUP BY q, d, length HAVING count(query_tf) > 0"""


CATALOG_SIMILARITIES = cosine_similarity_sql(
    f"SELECT loinc_num, combined_text FROM {expanded_text_sql('lab_catalog')}",
    "SELECT query_id, query FROM search_queries",
)

CATALOG_SEARCH = f"""
SELECT q AS query_id, {place("q", "score", "d")} AS position, d AS loinc_num, score
FROM ({CATALOG_SIMILARITIES}) QUALIFY position <= 10
"""

LONG_TEXT_SEARCH = f"""
SELECT q AS item_id, {place("q", "score", "d")} AS position, d AS doc_id, score
FROM ({cosine_similarity_sql("SELECT doc_id, text FROM documents", "SELECT item_id, text FROM benchmark")})
QUALIFY position <= 10
"""

CATALOG_SEARCH_RERANKED = f"""
WITH {MATCHES_CTE}, {feature_ctes("matches", "query_id", "loinc_num")},
    scored AS (
        SELECT query_id, loinc_num, long_common_name, ranking_score_baseline,
            sum(weight * (CASE feature {expand_template("WHEN '@' THEN @", FEATURES, " ")} END - mean) / scale
                ORDER BY ordinal) AS ranking_score
        FROM featurized, rank_models WHERE model = 'current' GROUP BY ALL)
SELECT query_id, {place("query_id", "ranking_score")} AS position, loinc_num, long_common_name,
    ranking_score, {place("query_id", "ranking_score_baseline")} AS baseline_position
FROM scored QUALIFY position <= 10
"""
