"""DuckDB reference SQL for the worksheet queries."""

from skiprank.queries.shared_sql import (
    FEATURES,
    WHITESPACE_PATTERN,
    TEXT_FIELDS,
    expand_template,
    feature_ctes,
    place,
    strip,
    weights,
)

_DOCUMENT_COLUMNS = ["loinc_num", *TEXT_FIELDS]
_QUERY_SLUG_EXPR = "replace(lower(query), ' ', '_')"

_CANDIDATES_CTES = f"""
    banners AS (
        SELECT sheet_id, first(cells[1] ORDER BY row_no) AS banner,
            min(row_no) FILTER (contains(lower(cells[1]), 'loinc_num')) AS header_row
        FROM sheet_rows GROUP BY sheet_id),
    sheets AS (
        SELECT *, nullif({strip(f"regexp_replace(banner, 'Query:{WHITESPACE_PATTERN}*', '', 'g')")}, '') AS query
        FROM banners),
    candidates AS (
        SELECT sheet_id, row_no, query, {expand_template("cells[#] AS @", _DOCUMENT_COLUMNS)}
        FROM sheet_rows JOIN sheets USING (sheet_id)
        WHERE query IS NOT NULL AND row_no > header_row AND cells[1] <> '')"""

SHEET_INGEST = f"WITH {_CANDIDATES_CTES} FROM candidates"

SHEET_AUDIT = f"""
WITH {_CANDIDATES_CTES}
SELECT s.sheet_id, query, header_row, count(nullif(cells[1], '')) AS candidates,
    count(row_no) - candidates AS dropped_rows,
    candidates - count(DISTINCT nullif(cells[1], '')) AS repeated_ids,
    count(*) FILTER (cells[1] <> '' AND len(cells) <> 5) AS ragged_rows,
    CASE WHEN query IS NULL THEN 'no_query' WHEN header_row IS NULL THEN 'no_header'
        WHEN candidates = 0 THEN 'no_candidates' ELSE 'ok' END AS status
FROM sheets s LEFT JOIN sheet_rows r ON r.sheet_id = s.sheet_id AND row_no > header_row
GROUP BY 1, 2, 3
"""

SHEET_LAYOUT = f"""
WITH stored AS (SELECT DISTINCT * FROM feature_rows),
    queries AS (SELECT DISTINCT query FROM stored),
    laid_out AS (
        SELECT query, 1 AS row_no, ['Query: ' || query, '', '', '', ''] AS cells FROM queries
        UNION ALL SELECT query, 2, ['', '', '', '', ''] FROM queries
        UNION ALL SELECT query, 3, [{expand_template("'@'", _DOCUMENT_COLUMNS)}] FROM queries
        UNION ALL SELECT query, 3 + row_number() OVER (PARTITION BY query ORDER BY loinc_num),
            [{expand_template("@", _DOCUMENT_COLUMNS)}] FROM stored)
SELECT query, row_no, query[:31] AS sheet_name, {expand_template("cells[#] AS cell_#", _DOCUMENT_COLUMNS)}
FROM laid_out
"""

MERGE_WORKBOOKS = """
WITH sheets AS (
    SELECT sheet_id, sheet_name, original, count(*) AS row_count FROM sheet_rows GROUP BY ALL)
SELECT *, covered_by IS NULL AS kept
FROM (SELECT *, (SELECT min(o.sheet_id) FROM sheets o WHERE o.original AND NOT s.original
          AND contains(lower(o.sheet_name), lower(s.sheet_name))) AS covered_by
      FROM sheets s)
"""

TFIDF_WEIGHTS = f"""
WITH {_CANDIDATES_CTES}, {weights("candidates", "sheet_id", "row_no")}
SELECT k AS sheet_id, field AS field_name, coalesce(m, 0) AS row_no, term, tf, df, weight
FROM weights WHERE field IN ({expand_template("'@'", TEXT_FIELDS)})
"""

BASELINE_WITHOUT_NAMES = f"""
WITH {_CANDIDATES_CTES}, {feature_ctes("candidates", "sheet_id", "row_no")}
SELECT sheet_id, row_no, loinc_num, short AS short_score, ranking_score_baseline AS full_score,
    {place("sheet_id", "short", "loinc_num, row_no")} AS short_position,
    {place("sheet_id", "ranking_score_baseline", "loinc_num, row_no")} AS full_position
FROM featurized
"""

BUILD_FEATURE_RANKINGS = f"""
WITH {_CANDIDATES_CTES},
    latest AS (FROM candidates QUALIFY sheet_id = max(sheet_id) OVER (PARTITION BY {_QUERY_SLUG_EXPR})),
    {feature_ctes("latest", "sheet_id", "row_no")}
SELECT sheet_id, row_no, query, {_QUERY_SLUG_EXPR} AS slug,
    {place("sheet_id", "ranking_score_baseline", "loinc_num, row_no")} AS position,
    loinc_num, {expand_template("coalesce(@, '') AS @", TEXT_FIELDS)}, {expand_template("@", FEATURES)}
FROM featurized
"""

REFRESH_FEATURE_STORE = f"""
WITH fresh AS (
    FROM ({BUILD_FEATURE_RANKINGS})
    QUALIFY position = min(position) OVER (PARTITION BY slug, loinc_num))
SELECT query, loinc_num, {expand_template("@", FEATURES)}, true AS refreshed FROM fresh
UNION ALL
SELECT DISTINCT query, loinc_num, {expand_template("@", FEATURES)}, false FROM feature_rows
WHERE {_QUERY_SLUG_EXPR} NOT IN (SELECT slug FROM fresh)
"""
