"""DuckDB reference SQL for the catalog queries."""

from skiprank.queries.shared_sql import (
    FEATURES,
    TEXT_FIELDS,
    expand_template,
    feature_ctes,
    expanded_text_sql,
    strip,
    tokens,
)

NORMALIZE_CATALOG_TEXT = f"""
SELECT loinc_num, system_text, property_text, combined_text FROM {expanded_text_sql("lab_catalog")}
"""

UNMAPPED_CODES = f"""
WITH pieces AS (
    SELECT loinc_num, field_name, {strip("unnest(string_split(lower(text), '/'))")} AS piece
    FROM lab_catalog UNPIVOT (text FOR field_name IN (system, property)))
SELECT field_name, piece AS code, count(DISTINCT loinc_num) AS entries
FROM pieces p
WHERE piece <> '' AND NOT EXISTS (
    FROM code_phrases c WHERE c.field_name = p.field_name AND piece IN (c.code, c.phrase))
GROUP BY ALL
"""

SPECIMEN_FILTER_LOSSES = f"""
SELECT coalesce(c.system, '') AS system, system_text, count(*) AS entries,
    CASE WHEN regexp_matches(lower(c.system), 'blood|serum|plasma|urine') THEN 'kept'
        WHEN regexp_matches(system_text, 'blood|serum|plasma|urine') THEN 'lost_abbreviated'
        ELSE 'dropped' END AS outcome
FROM {expanded_text_sql("lab_catalog")} c GROUP BY ALL
"""

CATALOG_TERM_STATISTICS = f"""
WITH terms AS (
    SELECT loinc_num, field[:-6] AS field_name, unnest({tokens("text")}) AS term
    FROM {expanded_text_sql("lab_catalog")} UNPIVOT (text FOR field IN ({expand_template("@_text", TEXT_FIELDS)})))
SELECT field_name, term, count(*) AS occurrences, count(DISTINCT loinc_num) AS df,
    ln((1 + (SELECT count(*) FROM lab_catalog)) / (1 + df)) + 1 AS idf
FROM terms GROUP BY 1, 2
"""

CATALOG_UPSERT = f"""
WITH deciding AS (
    FROM catalog_revisions WHERE loinc_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loinc_num ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT loinc_num, {expand_template("@", TEXT_FIELDS)}, revision_id FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT loinc_num, {expand_template("@", TEXT_FIELDS)}, NULL FROM lab_catalog ANTI JOIN deciding USING (loinc_num)
"""

STALE_FEATURE_LISTS = f"""
SELECT query, count(*) AS documents,
    count(c.loinc_num) FILTER (
        {expand_template("coalesce(f.@, '') <> coalesce(c.@, '')", TEXT_FIELDS, " OR ")}) AS changed,
    count(*) FILTER (c.loinc_num IS NULL) AS removed
FROM (SELECT DISTINCT * FROM feature_rows) f
    LEFT JOIN ({CATALOG_UPSERT}) c ON c.loinc_num = f.loinc_num
GROUP BY query HAVING changed + removed > 0
"""

REPAIR_FEATURE_STORE = f"""
WITH stored AS (SELECT DISTINCT * FROM feature_rows),
    due AS (
        SELECT w.query, c.*, s.query IS NULL AS added,
            bool_or(s.query IS NULL) OVER (PARTITION BY w.query)
                OR w.query IN (SELECT query FROM ({STALE_FEATURE_LISTS})) AS recomputed
        FROM (SELECT query, loinc_num FROM stored
              UNION SELECT query, unnest([preferred_doc_id, not_preferred_doc_id])
              FROM stored_pairs) w
            JOIN ({CATALOG_UPSERT}) c ON c.loinc_num = w.loinc_num
            LEFT JOIN stored s ON s.query = w.query AND s.loinc_num = w.loinc_num),
    {feature_ctes("due", "query", "loinc_num")}
SELECT query, loinc_num, {expand_template("if(recomputed, f.@, s.@) AS @", FEATURES)}, added, recomputed
FROM featurized f LEFT JOIN stored s USING (query, loinc_num)
"""
