"""DuckDB reference SQL for the file queries."""

from skiprank.queries.shared_sql import (
    FEATURES,
    LOG_PAIRS_CTES,
    MIRRORED_DIFFERENCES,
    SIGN_VALUES,
    TEXT_FIELDS,
    csv_record_ctes,
    expand_template,
    place,
)

_DOCUMENT_COLUMNS = ["loinc_num", *TEXT_FIELDS]
_NON_FEATURE_COLUMNS = expand_template("'@'", [*_DOCUMENT_COLUMNS, "clicked"])
_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def _field_sql(name_expr: str) -> str:
    return f"nullif(fields[list_position(header, {name_expr})], '')"


def _parse_decimal_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {_DECIMAL_PATTERN}) THEN try_cast({text} AS DOUBLE) END"


def _parse_integer_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS BIGINT) END"


CATALOG_FILES_INGEST = f"""
WITH {csv_record_ctes("catalog")}
SELECT file_id, record_no, {expand_template(_field_sql("upper('@')") + " AS @", _DOCUMENT_COLUMNS)}
FROM records WHERE loinc_num IS NOT NULL
"""

_TYPED_FEATURES = ", ".join(
    f"{(_parse_integer_sql if name.endswith('count') else _parse_decimal_sql)(_field_sql(repr(name)))} AS {name}"
    for name in FEATURES
)

_CLICKS_CTE = f"""{csv_record_ctes("click_logs")},
    clicks AS (
        SELECT file_id, record_no AS position, file_query AS query,
            {expand_template(_field_sql("'@'") + " AS @", _DOCUMENT_COLUMNS)}, {_TYPED_FEATURES},
            CASE lower({_field_sql("'clicked'")}) WHEN 'true' THEN true WHEN 'false' THEN false END
                AS clicked
        FROM records)"""

CLICK_FILES_INGEST = f"WITH {_CLICKS_CTE} FROM clicks"

BUILD_PREFERENCE_PAIRS = f"""
WITH {_CLICKS_CTE}
SELECT file_id, c.position AS preferred_position, s.position AS not_preferred_position, c.query,
    c.loinc_num AS preferred_doc_id, s.loinc_num AS not_preferred_doc_id, 1::BIGINT AS label
FROM clicks c JOIN clicks s USING (file_id)
WHERE c.clicked AND NOT s.clicked AND s.position < c.position
    AND c.loinc_num IS NOT NULL AND s.loinc_num IS NOT NULL
"""

PAIR_FILES_INGEST = f"""
WITH {csv_record_ctes("pairs")}
SELECT file_id, record_no,
    {expand_template("nullif(fields[#], '') AS @", ["query", "preferred_doc_id", "not_preferred_doc_id"])},
    {_parse_integer_sql("fields[4]")} AS label,
    CASE WHEN len(fields) <> 4 THEN 'field_count'
        WHEN list_contains(fields, '') THEN 'missing_value'
        WHEN label IS DISTINCT FROM 1 THEN 'bad_label' ELSE 'ok' END AS status
FROM records
"""

_CELLS_CTE = f"""{csv_record_ctes("feature_rankings")},
    cells AS (
        SELECT *, {_field_sql("name")} AS text FROM (SELECT *, unnest(header) AS name FROM records))"""

FEATURE_FILES_UNION = f"""
WITH {_CELLS_CTE}
SELECT file_id, record_no AS position, name AS feature, file_query AS query,
    {_field_sql("'loinc_num'")} AS loinc_num, {_parse_decimal_sql("text")} AS value
FROM cells WHERE name NOT IN ({_NON_FEATURE_COLUMNS})
"""

FEATURE_COLUMN_DISCOVERY = f"""
WITH {_CELLS_CTE}
SELECT name AS column_name, count(DISTINCT file_id) AS files, count(text) AS filled,
    count(*) FILTER (NOT regexp_full_match(text, {_DECIMAL_PATTERN})) AS non_numeric,
    non_numeric = 0 AND name NOT IN ({_NON_FEATURE_COLUMNS}) AS is_feature
FROM (SELECT file_id, unnest(header) AS name FROM headers) LEFT JOIN cells USING (file_id, name)
GROUP BY name
"""

MODEL_FILE_COMPATIBILITY = f"""
WITH {csv_record_ctes("feature_rankings")}
SELECT model, file_id, file_name, count(*) FILTER (missing) AS missing_count,
    coalesce(string_agg(feature, ',' ORDER BY ordinal) FILTER (missing), '') AS missing_features,
    missing_count = 0 AS can_score
FROM (SELECT *, NOT list_contains(header, feature) AS missing FROM rank_models, headers)
GROUP BY 1, 2, 3
"""

RANK_FEATURE_FILES = f"""
WITH scored AS (
    SELECT file_id, query, position AS record_no, loinc_num,
        sum(weight * (value - mean) / scale ORDER BY ordinal) AS ranking_score
    FROM ({FEATURE_FILES_UNION}) JOIN rank_models USING (feature)
    WHERE model = 'current' AND loinc_num IS NOT NULL GROUP BY ALL HAVING count(value) = 9)
SELECT file_id, {place("file_id", "ranking_score", "loinc_num, record_no")} AS position,
    * EXCLUDE (file_id)
FROM scored QUALIFY position <= 10
"""

EXPORT_RANKED_FILES = f"""
SELECT query, {place("query", "ranking_score_baseline")} AS position,
    replace(lower(query), ' ', '_') AS slug, loinc_num, {expand_template("nullif(@, '') AS @", TEXT_FIELDS)},
    {expand_template("@", FEATURES)}
FROM (SELECT DISTINCT * FROM feature_rows)
"""

REPUBLISH_TRAINING_SET = f"""
WITH {_CLICKS_CTE},
    newest AS (
        SELECT file_id, file_name FROM headers QUALIFY
            row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) = 1),
    complete AS (
        FROM clicks JOIN newest USING (file_id)
        WHERE {expand_template("@ IS NOT NULL", ["loinc_num", *FEATURES], " AND ")})
SELECT a.file_name, a.position AS preferred_position, b.position AS not_preferred_position,
    sign AS label, a.query, {MIRRORED_DIFFERENCES}
FROM complete a JOIN complete b USING (file_id), {SIGN_VALUES}
WHERE a.clicked AND NOT b.clicked AND b.position < a.position
"""

CSV_FOLDER_AUDIT = f"""
WITH {csv_record_ctes("%")},
    counts AS (
        SELECT h.file_id, h.header, count(record_no) AS records,
            count(*) FILTER (len(fields) < len(h.header)) AS short_records,
            count(*) FILTER (len(fields) > len(h.header)) AS long_records
        FROM headers h LEFT JOIN records USING (file_id) GROUP BY ALL)
SELECT file_id, folder, file_name,
    CASE WHEN header IS NULL THEN 'other_ending' WHEN header = [] THEN 'empty'
        WHEN NOT list_has_all(header, CASE folder
            WHEN 'click_logs' THEN ['loinc_num', 'clicked']
            WHEN 'feature_rankings' THEN ['loinc_num']
            WHEN 'pairs' THEN ['query', 'preferred_doc_id', 'not_preferred_doc_id']
            WHEN 'catalog' THEN [{expand_template("upper('@')", _DOCUMENT_COLUMNS)}] ELSE [] END) THEN 'missing_column'
        WHEN records = 0 THEN 'no_records' WHEN short_records + long_records > 0 THEN 'ragged'
        ELSE 'ok' END AS status,
    records, short_records, long_records,
    row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC) > 1
        AS superseded
FROM csv_files LEFT JOIN counts USING (file_id)
"""

PUBLISH_DATA_FOLDER = rf"""
WITH {LOG_PAIRS_CTES},
    ranked AS (
        SELECT *, {place("query", "ranking_score_baseline")} AS position
        FROM (SELECT DISTINCT *, replace(lower(query), ' ', '_') AS slug FROM feature_rows)
        QUALIFY query = max(query) OVER (PARTITION BY slug)),
    pairs AS (SELECT *, replace(lower(query), ' ', '_') AS slug FROM log_pairs),
    rankings AS (
        SELECT slug, arg_min(loinc_num, position) AS top_doc_id, count(*) AS documents
        FROM ranked GROUP BY slug),
    differences AS (
        SELECT p.slug, 2 * count(*) AS training_rows,
            2 * fsum({expand_template("abs(a.@ - b.@)", FEATURES, " + ")}) AS diff_total
        FROM pairs p JOIN ranked a ON a.slug = p.slug AND a.loinc_num = preferred_doc_id
            JOIN ranked b ON b.slug = p.slug AND b.loinc_num = not_preferred_doc_id
        GROUP BY p.slug)
SELECT slug,
    CASE WHEN documents > 0 AND strlen(slug) <= 200 AND NOT regexp_matches(slug, '[/:\p{{Cc}}]')
        THEN slug || '.csv' END AS file_name,
    top_doc_id, {expand_template("coalesce(@, 0) AS @", ["documents", "pairs", "training_rows", "diff_total"])}
FROM rankings FULL JOIN (SELECT slug, count(*) AS pairs FROM pairs GROUP BY slug) USING (slug)
    LEFT JOIN differences USING (slug)
"""
