"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The statements are simple, brute-force reference implementations that are independent of the
Spark code. They read the standard tables through views of the same name.
"""

TEXT_FIELDS = ["long_common_name", "component", "system", "property"]
FEATURES = [
    f"{field}_{suffix}"
    for field in TEXT_FIELDS
    for suffix in ("query_terms_count", "similarity")
]
FEATURES.append("ranking_score_baseline")

_WHITESPACE_CHARS = r"\s\x0b\x{85}\p{Z}"
WHITESPACE_PATTERN = f"[{_WHITESPACE_CHARS}]"


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Repeat the template per name, replacing ``@`` with it and ``#`` with its 1-based index."""
    return separator.join(
        template.replace("@", name).replace("#", str(index))
        for index, name in enumerate(names, 1)
    )


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+')"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def place(partition_key: str, score: str, tiebreakers: str = "loinc_num") -> str:
    return f"row_number() OVER (PARTITION BY {partition_key} ORDER BY round({score}, 9) DESC, {tiebreakers})"


def pair_accuracy_sql(margin: str) -> str:
    return f"CASE WHEN {margin} > 1e-9 THEN 1 WHEN {margin} < -1e-9 THEN 0 ELSE 0.5 END::DOUBLE"


def expanded_text_sql(source: str) -> str:
    """Build a subquery adding four ``<field>_text`` columns and ``combined_text`` to ``source``."""
    phrase_map = "(SELECT map(list(code), list(phrase)) FROM code_phrases WHERE field_name = '@')"
    codes = f"list_transform(string_split(lower(coalesce(@, '')), '/'), lambda p: {strip('p')})"
    expanded_text = f"array_to_string(list_transform({codes}, lambda p: coalesce(@_map[p], p)), ' ')"
    return f"""(
        SELECT *, {strip(f"concat_ws(' ', {expand_template('@_text', TEXT_FIELDS)})")} AS combined_text
        FROM (SELECT * EXCLUDE (system_map, property_map),
                  {expand_template("coalesce(@, '') AS @_text", TEXT_FIELDS[:2])},
                  {expand_template(expanded_text + " AS @_text", TEXT_FIELDS[2:])}
              FROM (SELECT *, {expand_template(phrase_map + " AS @_map", TEXT_FIELDS[2:])} FROM {source})))"""


def weights(source: str, group_key: str, member: str) -> str:
    """Build the TF-IDF CTEs up to ``weights`` and ``cosines``. The query has a NULL member ID."""
    fields = [*TEXT_FIELDS, "combined", "short"]
    select_template = f"SELECT {group_key} AS k, {member} AS m, query, '@' AS field, @_text AS text FROM prepared"
    return f"""
    prepared AS (
        SELECT *, concat_ws(' ', {expand_template("@_text", TEXT_FIELDS[1:])}) AS short_text FROM {expanded_text_sql(source)}),
    texts AS ({expand_template(select_template, fields, " UNION ALL ")}),
    corpus AS (
        SELECT *, count(*) OVER (PARTITION BY k, field) AS n
        FROM (SELECT k, m, field, text FROM texts
              UNION ALL SELECT DISTINCT k, NULL, field, query FROM texts)),
    counts AS (
        SELECT k, m, field, n, term, count(*) AS tf
        FROM (SELECT *, unnest({tokens("text")}) AS term FROM corpus) GROUP BY ALL),
    raw AS (
        SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS w
        FROM (SELECT *, count(*) OVER (PARTITION BY k, field, term) AS df FROM counts)),
    weights AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY k, field, m)) AS weight FROM raw),
    cosines AS (
        SELECT d.k, d.m,
            {expand_template("coalesce(sum(d.weight * q.weight) FILTER (d.field = '@'), 0) AS @_cos", fields)}
        FROM weights d JOIN weights q USING (k, field, term) WHERE q.m IS NULL GROUP BY ALL)"""


def feature_ctes(source: str, group_key: str, member: str) -> str:
    """Build the CTEs up to ``featurized``, which adds the nine feature columns to ``source``."""
    term_count = f"len(list_filter({words('lower(query)')}, lambda w: contains(lower(@_text), w)))"
    return f"""{weights(source, group_key, member)},
    featurized AS (
        SELECT prepared.*,
            {expand_template(term_count + " AS @_query_terms_count, coalesce(@_cos, 0) AS @_similarity", TEXT_FIELDS)},
            coalesce(combined_cos, 0) AS ranking_score_baseline, coalesce(short_cos, 0) AS short
        FROM prepared LEFT JOIN cosines ON k = {group_key} AND m = {member})"""


def csv_record_ctes(folder: str) -> str:
    """Build the CTEs that parse a folder's CSV files into ``headers`` and ``records``."""
    return rf"""
    files AS (SELECT * FROM csv_files WHERE folder LIKE '{folder}' AND file_name LIKE '%.csv'),
    lines AS (
        SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
        FROM (SELECT *, regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS found FROM files)),
    parsed AS (
        SELECT file_id, record_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM lines),
    headers AS (
        SELECT file_id, file_name, modified_at, coalesce(fields, []) AS header,
            replace(replace(file_name, '.csv', ''), '_', ' ') AS file_query
        FROM files LEFT JOIN (FROM parsed WHERE record_no = 0) USING (file_id)),
    records AS (SELECT * FROM parsed JOIN headers USING (file_id) WHERE record_no > 0)"""


STORED_FEATURES_CTES = f"""
    stored AS (SELECT DISTINCT * FROM feature_rows),
    nine AS (FROM (VALUES {expand_template("('@', #::BIGINT)", FEATURES)}) v(feature, ordinal)),
    feature_values AS (
        SELECT query, loinc_num, feature, [{expand_template("@::DOUBLE", FEATURES)}][ordinal] AS value
        FROM stored, nine)"""

MODEL_SCORES_CTES = f"""{STORED_FEATURES_CTES},
    usable_models AS (
        FROM rank_models WHERE model NOT IN (
            SELECT model FROM rank_models WHERE feature NOT IN (SELECT feature FROM nine))),
    scores AS (
        SELECT model, query, loinc_num,
            sum(weight * (value - mean) / scale ORDER BY ordinal) AS ranking_score
        FROM feature_values JOIN usable_models USING (feature) GROUP BY ALL),
    learned AS (SELECT *, {place("model, query", "ranking_score")} AS position FROM scores)"""

LOG_PAIRS_CTES = """
    shown AS (SELECT DISTINCT * FROM click_log),
    log_pairs AS (
        SELECT c.list_id, c.position AS preferred_position, s.position AS not_preferred_position,
            c.query, c.loinc_num AS preferred_doc_id, s.loinc_num AS not_preferred_doc_id,
            1::BIGINT AS label, c.shown_at, greatest(c.logged_at, s.logged_at) AS logged_at
        FROM shown c JOIN shown s ON c.list_id = s.list_id AND s.position < c.position
        WHERE c.clicked AND NOT s.clicked)"""


def pair_features_join_sql(
    pairs_table: str, features_table: str = "stored", per_query: bool = True
) -> str:
    """Build a FROM clause joining pairs ``p`` to preferred ``a`` and non-preferred ``b`` rows."""
    query_condition = "AND a.query = p.query AND b.query = p.query" if per_query else ""
    return f"""{pairs_table} p JOIN {features_table} a ON a.loinc_num = p.preferred_doc_id
        JOIN {features_table} b ON b.loinc_num = p.not_preferred_doc_id {query_condition}"""


SIGN_VALUES = "(VALUES (1::BIGINT), (-1)) signs(sign)"
MIRRORED_DIFFERENCES = expand_template("sign * (a.@ - b.@)::DOUBLE AS @_diff", FEATURES)
