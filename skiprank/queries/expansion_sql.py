"""DuckDB reference SQL for the expansion queries."""

from skiprank.queries.shared_sql import TEXT_FIELDS, expand_template, words

GENERATE_QUERIES = """
SELECT query, row_number() OVER (ORDER BY query) AS ordinal
FROM (SELECT replace(replace(t.term, '{component}', c.term), '{system}', s.term) AS query
      FROM query_vocab t, query_vocab c, query_vocab s
      WHERE t.kind = 'template' AND c.kind = 'component' AND s.kind = 'system'
      EXCEPT SELECT term FROM query_vocab WHERE kind = 'original')
"""

SKIP_EXISTING_QUERIES = """
SELECT query, query[:31] AS sheet_name
FROM (SELECT DISTINCT query FROM click_log)
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT sheet_name AS name FROM sheet_rows WHERE original)
    WHERE contains(lower(name), lower(query[:31])))
"""

QUERY_LABEL_COLLISIONS = """
WITH named AS (
    SELECT DISTINCT query, replace(lower(query), ' ', '_') || '.csv' AS file_name,
        replace(replace(file_name, '.csv', ''), '_', ' ') AS restored_query,
        restored_query = query AS lossless, query[:31] AS sheet_name
    FROM click_log)
SELECT *, count(*) OVER (PARTITION BY file_name) AS same_file,
    count(*) OVER (PARTITION BY lower(sheet_name)) AS same_sheet
FROM named
"""

QUERY_DISTRIBUTION = f"""
SELECT coalesce({words("query")}[-1], '') AS last_word,
    count(DISTINCT query) AS queries, count(DISTINCT list_id) AS lists,
    count(DISTINCT query) / (SELECT count(DISTINCT query) FROM click_log) AS query_share
FROM click_log GROUP BY 1
"""

MATCHES_CTE = f"""
    asked AS (
        SELECT *, {words("lower(query)")}[-1] AS specimen,
            list_distinct(regexp_extract_all(lower(query), '[a-z]+')) AS keywords
        FROM search_queries),
    matches AS (
        SELECT query_id, loinc_num, query, {expand_template("@", TEXT_FIELDS)},
            list_filter(keywords, lambda k: contains(lower(component), k)) AS hits
        FROM asked, lab_catalog
        WHERE regexp_matches(lower(system), 'blood|serum|plasma|urine') AND len(hits) > 0
            AND (contains(lower(system), specimen) OR contains(lower(system), CASE specimen
                WHEN 'blood' THEN 'bld' WHEN 'serum' THEN 'ser'
                WHEN 'plasma' THEN 'plas' WHEN 'urine' THEN 'ur' END)))"""

MATCH_CANDIDATES = f"WITH {MATCHES_CTE} SELECT * EXCLUDE (hits) FROM matches"

CANDIDATE_POOL = f"""
WITH {MATCHES_CTE}
SELECT loinc_num, {expand_template("@", TEXT_FIELDS)}, count(DISTINCT query) AS matching_queries
FROM matches GROUP BY ALL
"""

KEYWORD_MATCH_COUNTS = f"""
WITH {MATCHES_CTE}
SELECT query_id, keyword, count(loinc_num) AS matches,
    count(*) FILTER (list_contains(hits, keyword)) AS keyword_matches,
    count(*) FILTER (hits = [keyword]) AS sole_matches
FROM (SELECT query_id, unnest(keywords) AS keyword FROM asked) LEFT JOIN matches USING (query_id)
GROUP BY ALL
"""
