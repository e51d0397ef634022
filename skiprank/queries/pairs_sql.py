"""DuckDB reference SQL for the queries over stored preference pairs."""

from skiprank.queries.shared_sql import (
    FEATURES,
    MIRRORED_DIFFERENCES,
    SIGN_VALUES,
    STORED_FEATURES_CTES,
    pair_features_join_sql,
    expand_template,
)

_PREFERENCE_EDGES_CTE = """
    arcs AS (
        SELECT query, preferred_doc_id AS a, not_preferred_doc_id AS b, count(*) AS votes
        FROM stored_pairs WHERE a <> b GROUP BY ALL)"""

_FIRST_ROWS_CTE = (
    "firsts AS (FROM stored QUALIFY query = min(query) OVER (PARTITION BY loinc_num))"
)
_PAIR_DOCUMENTS_SUBQUERY = """(SELECT query, unnest([preferred_doc_id, not_preferred_doc_id]) AS loinc_num
    FROM stored_pairs)"""


def _scale_sql(column: str) -> str:
    return f"if(stddev_pop({column}) >= 1e-12, stddev_pop({column}), 1)"


def _scaled_differences_sql(features_table: str, per_query: bool) -> str:
    scaled_diff = "sign * (a.@ - b.@) / scales.@"
    return f"""
    WITH {STORED_FEATURES_CTES}, {_FIRST_ROWS_CTE},
        scales AS (
            SELECT {expand_template(_scale_sql("@") + " AS @", FEATURES)}
            FROM {features_table} SEMI JOIN {_PAIR_DOCUMENTS_SUBQUERY} USING (loinc_num {", query" if per_query else ""}))
    SELECT pair_id, sign AS label,
        {expand_template(f"if(abs({scaled_diff}) < 1e-9, 0, {scaled_diff}) AS @_diff", FEATURES)}
    FROM {pair_features_join_sql("stored_pairs", features_table, per_query)}, {SIGN_VALUES}, scales"""


def _agreement_sql(scope: str, features_table: str) -> str:
    return f"""
    SELECT '{scope}' AS scope, feature, count(d) AS pairs,
        count(*) FILTER (d[ordinal] > 1e-9) AS higher,
        count(*) FILTER (d[ordinal] < -1e-9) AS lower, pairs - higher - lower AS tied,
        (higher + tied / 2) / nullif(pairs, 0) AS agreement
    FROM nine LEFT JOIN (
        SELECT [{expand_template("(a.@ - b.@)::DOUBLE", FEATURES)}] AS d
        FROM {pair_features_join_sql("stored_pairs", features_table, scope == "query")}) ON true
    GROUP BY feature"""


PAIR_VOTES = f"""
WITH {_PREFERENCE_EDGES_CTE}
SELECT query, least(a, b) AS doc_a, greatest(a, b) AS doc_b,
    sum(if(a < b, votes, 0))::BIGINT AS a_wins, sum(if(a > b, votes, 0))::BIGINT AS b_wins,
    CASE WHEN a_wins > b_wins THEN doc_a WHEN b_wins > a_wins THEN doc_b END AS winner,
    count(*) = 2 AS contested
FROM arcs GROUP BY 1, 2, 3
"""

PREFERENCE_CYCLE_GROUPS = f"""
WITH RECURSIVE {_PREFERENCE_EDGES_CTE},
    reach AS (
        SELECT query, d AS a, d AS b FROM (SELECT query, unnest([a, b]) AS d FROM arcs)
        UNION SELECT r.query, r.a, n.b FROM reach r JOIN arcs n ON n.query = r.query AND n.a = r.b)
SELECT x.query, x.a AS loinc_num, min(x.b) AS group_id, count(*) AS group_size
FROM reach x JOIN reach y ON x.query = y.query AND x.a = y.b AND x.b = y.a GROUP BY ALL
"""

IMPLIED_PREFERENCES = f"""
WITH RECURSIVE {_PREFERENCE_EDGES_CTE},
    wins AS (
        SELECT x.* FROM arcs x LEFT JOIN arcs y ON x.query = y.query AND x.a = y.b AND x.b = y.a
        WHERE x.votes > coalesce(y.votes, 0)),
    chains(query, a, b, hops) USING KEY (query, a, b) AS (
        SELECT query, a, b, 1::BIGINT FROM wins
        UNION ALL
        SELECT DISTINCT c.query, c.a, w.b, c.hops + 1
        FROM chains c JOIN wins w ON w.query = c.query AND w.a = c.b
            ANTI JOIN recurring.chains k ON k.query = c.query AND k.a = c.a AND k.b = w.b
        WHERE c.a <> w.b)
SELECT query, a AS preferred_doc_id, b AS not_preferred_doc_id, hops FROM chains
"""

UNRESOLVED_PAIRS = f"""
WITH {STORED_FEATURES_CTES}
SELECT pair_id, p.query, preferred_doc_id, not_preferred_doc_id,
    CASE WHEN p.query NOT IN (SELECT query FROM stored) THEN 'unknown_query'
        WHEN a.query IS NULL AND b.query IS NULL THEN 'both_unknown'
        WHEN a.query IS NULL THEN 'preferred_unknown' ELSE 'not_preferred_unknown' END AS reason
FROM stored_pairs p
    LEFT JOIN stored a ON a.query = p.query AND a.loinc_num = preferred_doc_id
    LEFT JOIN stored b ON b.query = p.query AND b.loinc_num = not_preferred_doc_id
WHERE a.query IS NULL OR b.query IS NULL
"""

BUILD_DIFFERENCE_DATASET = f"""
WITH {STORED_FEATURES_CTES}
SELECT pair_id, sign AS label, p.query, {MIRRORED_DIFFERENCES}
FROM {pair_features_join_sql("stored_pairs")}, {SIGN_VALUES}
"""

SCALER_STATS = f"""
WITH {STORED_FEATURES_CTES}
SELECT feature, ordinal, count(value) AS documents, coalesce(avg(value), 0) AS mean,
    {_scale_sql("value")} AS scale
FROM nine LEFT JOIN (FROM feature_values SEMI JOIN {_PAIR_DOCUMENTS_SUBQUERY} USING (query, loinc_num)) USING (feature)
GROUP BY ALL
"""

SCALED_DIFFERENCES = _scaled_differences_sql("stored", per_query=True)

SCALED_DIFFERENCES_BY_DOCUMENT = _scaled_differences_sql("firsts", per_query=False)

FIRST_ROW_PER_DOCUMENT = f"""
WITH {STORED_FEATURES_CTES}, {_FIRST_ROWS_CTE}
SELECT loinc_num, query, (SELECT count(*) FROM stored s WHERE s.loinc_num = f.loinc_num) AS queries,
    {expand_template("@", FEATURES)}
FROM firsts f
"""

FEATURE_PAIR_AGREEMENT = f"""
WITH {STORED_FEATURES_CTES}, {_FIRST_ROWS_CTE}
{_agreement_sql("query", "stored")} UNION ALL {_agreement_sql("document", "firsts")}
"""
