"""DuckDB reference SQL for the saved model queries."""

from skiprank.queries.shared_sql import (
    FEATURES,
    MODEL_SCORES_CTES,
    pair_accuracy_sql,
    expand_template,
    place,
)

_CURRENT_SCORES_CTE = f"""{MODEL_SCORES_CTES},
    current AS (FROM learned JOIN stored USING (query, loinc_num) WHERE model = 'current')"""

_MARGINS_CTE = f"""{MODEL_SCORES_CTES},
    differences AS (
        SELECT pair_id, p.query, a.feature, a.value - b.value AS difference
        FROM stored_pairs p
            JOIN feature_values a ON a.query = p.query AND a.loinc_num = preferred_doc_id
            JOIN feature_values b ON b.query = p.query AND b.loinc_num = not_preferred_doc_id
                AND b.feature = a.feature),
    margins AS (
        SELECT model, pair_id, query, sum(weight * difference / scale) AS margin
        FROM differences JOIN usable_models USING (feature) GROUP BY ALL)"""

RANK_WITH_SAVED_MODEL = f"""
WITH {_CURRENT_SCORES_CTE}
SELECT query, position, loinc_num, long_common_name, ranking_score FROM current WHERE position <= 10
"""

RERANK_ALL_CANDIDATES = f"""
WITH {_CURRENT_SCORES_CTE}
SELECT query, loinc_num, ranking_score, position,
    {place("query", "ranking_score_baseline")} AS baseline_position,
    baseline_position - position AS moved_up
FROM current
"""

INTERLEAVE_RANKINGS = f"""
WITH rankers AS (FROM (VALUES ('learned'), ('baseline')) v(name)),
    visits AS (
        SELECT query, l.name AS leader, loinc_num, s.name AS source,
            position AS learned_position, baseline_position,
            2 * if(s.name = 'learned', position, baseline_position)
                + if(s.name = l.name, 0, 1) AS turn
        FROM ({RERANK_ALL_CANDIDATES}), rankers l, rankers s),
    listed AS (FROM visits QUALIFY turn = min(turn) OVER (PARTITION BY query, leader, loinc_num))
SELECT query, leader, row_number() OVER (PARTITION BY query, leader ORDER BY turn) AS position,
    loinc_num, source, learned_position, baseline_position
FROM listed
"""

TOP_RESULTS_CHURN = f"""
WITH {MODEL_SCORES_CTES}
SELECT query, loinc_num, p.position AS previous_position, c.position AS current_position,
    CASE WHEN p.position > 10 THEN 'entered' WHEN c.position > 10 THEN 'left' ELSE 'stayed' END
        AS change
FROM learned p JOIN learned c USING (query, loinc_num)
WHERE p.model = 'previous' AND c.model = 'current' AND least(p.position, c.position) <= 10
"""

SCORE_CONTRIBUTIONS = f"""
WITH {MODEL_SCORES_CTES}
SELECT query, position, feature, loinc_num, value, weight * (value - mean) / scale AS contribution
FROM learned JOIN feature_values USING (query, loinc_num) JOIN rank_models USING (model, feature)
WHERE model = 'current' AND position <= 10
"""

STANDARDIZE_FEATURES = f"""
WITH {MODEL_SCORES_CTES}
SELECT query, loinc_num,
    {expand_template("min((value - mean) / scale) FILTER (feature = '@') AS @", FEATURES)}
FROM feature_values JOIN rank_models USING (feature) WHERE model = 'current' GROUP BY ALL
"""

FEATURE_WEIGHTS = """
SELECT model, feature, ordinal, mean, scale, weight, feature || '_diff' AS diff_name,
    row_number() OVER (PARTITION BY model ORDER BY weight DESC, feature) AS weight_rank
FROM rank_models
"""

RANK_AGREEMENT = f"""
WITH {_CURRENT_SCORES_CTE},
    signs AS (
        SELECT a.query, a.loinc_num,
            sign(round(a.ranking_score_baseline, 9) - round(b.ranking_score_baseline, 9)) AS x,
            sign(round(a.ranking_score, 9) - round(b.ranking_score, 9)) AS y
        FROM current a JOIN current b ON a.query = b.query AND a.loinc_num <= b.loinc_num)
SELECT query, count(DISTINCT loinc_num) AS documents,
    count(*) FILTER (x * y > 0) AS concordant, count(*) FILTER (x * y < 0) AS discordant,
    count(*) FILTER (x = 0 AND y <> 0) AS baseline_ties,
    count(*) FILTER (x <> 0 AND y = 0) AS learned_ties,
    (concordant - discordant) / nullif(sqrt((concordant + discordant + baseline_ties)::DOUBLE
        * (concordant + discordant + learned_ties)), 0) AS tau_b
FROM signs GROUP BY query
"""

PAIR_PREDICTIONS = f"""
WITH {_MARGINS_CTE}
SELECT pair_id, label, query, signed AS margin, if(signed > 0, 1, -1)::BIGINT AS prediction,
    prediction = label AS correct
FROM (SELECT *, if(abs(margin) <= 1e-9, 0, label * margin) AS signed
      FROM margins, (VALUES (1::BIGINT), (-1)) labels(label) WHERE model = 'current')
"""

MODEL_PAIR_ACCURACY = f"""
WITH {_MARGINS_CTE},
    per_query AS (SELECT model, query, avg({pair_accuracy_sql("margin")}) AS share FROM margins GROUP BY ALL)
SELECT model, count(margin) AS pairs, count(*) FILTER (margin > 1e-9) AS won,
    count(*) FILTER (abs(margin) <= 1e-9) AS tied, count(*) FILTER (margin < -1e-9) AS lost,
    (won + tied / 2) / nullif(pairs, 0) AS accuracy,
    (SELECT avg(share) FROM per_query q WHERE q.model = m.model) AS mean_query_accuracy,
    avg(if(margin > 1, 0, 1 - margin)) AS mean_hinge
FROM (SELECT DISTINCT model FROM usable_models) m LEFT JOIN margins USING (model) GROUP BY m.model
"""

GAIN_PER_QUERY = f"""
WITH {_MARGINS_CTE}
SELECT query, avg({pair_accuracy_sql("margin")}) - avg({pair_accuracy_sql("difference")}) AS gain
FROM margins JOIN differences USING (pair_id, query)
WHERE model = 'current' AND feature = 'ranking_score_baseline' GROUP BY query
"""

CLICK_RANK_METRICS = f"""
WITH {MODEL_SCORES_CTES},
    replayed AS (
        SELECT model, list_id, clicked,
            {place("model, list_id", "ranking_score", "position")} AS rank,
            row_number() OVER (PARTITION BY model, list_id ORDER BY clicked DESC) AS ideal
        FROM (SELECT DISTINCT * FROM click_log WHERE clicked IS NOT NULL)
            JOIN scores USING (query, loinc_num)),
    per_list AS (
        SELECT model, list_id, min(rank) AS best, sum(rank) AS ranks, count(*) AS clicks,
            sum(if(rank <= 10, 1 / log2(rank + 1), 0))
                / sum(if(ideal <= 10, 1 / log2(ideal + 1), 0)) AS ndcg
        FROM replayed WHERE clicked GROUP BY ALL)
SELECT model, count(list_id) AS lists, avg(1 / best) AS mrr,
    sum(ranks) / sum(clicks) AS mean_click_rank, avg(ndcg) AS ndcg_10
FROM (SELECT DISTINCT model FROM usable_models) LEFT JOIN per_list USING (model) GROUP BY model
"""
