"""Brute-force DuckDB reference implementations used to validate a subset of the queries."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# Texts are hex-encoded, so each byte is two characters.
REPEATED_PASSAGE_REMOVAL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS spelled FROM documents
), places AS (
    SELECT doc_id, place, substr(spelled, 2 * place + 1, 100) AS ahead
    FROM texts, unnest(range(strlen(spelled) // 2)) AS numbers(place)
), windows AS (
    SELECT *, strlen(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM places
), bytes AS (
    SELECT doc_id, place, ahead[:2] AS byte,
        bool_or(repeats) OVER (own ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_removed
    FROM windows
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND after_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
"""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS (
    SELECT lang, piece_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS piece_no FROM words)
), onward AS (
    SELECT lang, list(word) OVER ahead AS words FROM places
    WINDOW ahead AS (PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), counts AS MATERIALIZED (
    SELECT lang, size, words[:size] AS words, count(*) AS f
    FROM onward JOIN range(1, 5) AS sizes(size) ON size <= len(words)
    GROUP BY ALL HAVING f >= 30
), inside AS (
    SELECT lang, words[first:last] AS words, max(f) AS longer
    FROM counts, range(1, 4) AS firsts(first), range(2, 5) AS lasts(last)
    WHERE first < last AND last <= size AND last - first + 1 < size
    GROUP BY ALL
), parts AS MATERIALIZED (
    SELECT *, words[:cut] AS head, words[cut + 1:] AS tail
    FROM counts JOIN range(1, 4) AS cuts(cut) ON cut < size
), cuts AS (
    SELECT lang, words, f AS a, l, r, (2000000::HUGEINT * f // (l + r))::BIGINT AS score
    FROM parts
    LEFT JOIN (SELECT lang, words AS head, f AS l FROM counts) USING (lang, head)
    LEFT JOIN (SELECT lang, words AS tail, f AS r FROM counts) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, cut) = 1
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts LEFT JOIN inside USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM words GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""
