"""Exact deduplication by progressive refinement: by length, then prefix, then full text.

The first scan records each text's length and prefix hash, 16 bytes per document. Texts with a
unique length are ruled out, followed by those with a unique prefix hash. The second scan normalises
and hashes the full text of the remaining candidates only. It identifies them with a Bloom filter,
so finding the duplicate groups never shuffles text. Two texts are considered equal if their SHA-256
digests match.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.text import or_empty
from skiprank.llm.bloom import BloomFilter
from skiprank.llm.columns import sanitize_utf8
from skiprank.plans.groups import first_row_per_group, with_group_stats
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import prepare_lookup_table
from skiprank.schemas import quoted

PREFIX_LENGTH = 256
GROUP_COLUMNS = ("keep_id", "group_size", "kept")


def normalised_text() -> Column:
    """Normalise ``text`` for comparison: A-Z lowercased, null as empty, invalid UTF-8 as U+FFFD."""
    return _ascii_lower(_text())


def find_duplicate_groups(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Return every row without ``text``, adding its group's ``keep_id`` and ``group_size``.

    Rows are grouped by ``normalised_text`` regardless of length, so null and empty texts share a
    group. ``keep_id`` is the group's largest ``doc_id``, and ``kept`` flags the rows with that id.
    Null ids sort lowest. Identical rows are each counted and get the same ``kept`` value. Other
    columns are passed through unless they clash with the three output columns. An empty input
    produces no rows. ``prefix_length`` only affects how many texts are hashed in full.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("text", *GROUP_COLUMNS)
    ]
    hashed = materialize(with_digests(docs, passthrough_cols, prefix_length), "digests")
    group_stats = {"keep_id": F.max("row.doc_id"), "group_size": F.count("*")}
    singleton_stats = {"keep_id": F.col("row.doc_id"), "group_size": F.lit(1)}
    grouped = with_group_stats(
        hashed.filter(F.isnotnull("digest")), ["digest"], "row.doc_id", group_stats
    )
    combined = grouped.unionByName(
        hashed.filter(F.isnull("digest")).withColumns(singleton_stats)
    )
    is_kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    return combined.select("row.*", "keep_id", "group_size", is_kept.alias("kept"))


def drop_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Keep exactly one row per ``find_duplicate_groups`` group, with all columns unchanged.

    The row with the largest id is kept, with ties going to the smallest string representation.
    """
    hashed = with_digests(docs, docs.columns, prefix_length)
    sort_order = [F.desc_nulls_last("row.doc_id"), F.col("row").cast("string")]
    deduplicated = first_row_per_group(
        hashed.filter(F.isnotnull("digest")), ["digest"], sort_order
    )
    return hashed.filter(F.isnull("digest")).union(deduplicated).select("row.*")


def with_digests(
    docs: DataFrame, passthrough_cols: list[str], prefix_length: int
) -> DataFrame:
    """Return ``passthrough_cols`` as ``row``, plus a ``digest`` (null if known to be unique)."""
    length = F.octet_length(_text())
    prefix_hash = F.xxhash64(
        length, _ascii_lower(F.substring(_text(), 1, prefix_length))
    )
    text_keys = materialize(
        docs.select(length.alias("length"), prefix_hash.alias("start")), "text-starts"
    )
    same_length = text_keys.join(
        prepare_lookup_table(_find_duplicate_keys(text_keys, "length"), "lengths"),
        "length",
        "left_semi",
    )
    bloom_filter = BloomFilter.of(_find_duplicate_keys(same_length, "start"), "start")

    keyed_docs = docs.select(
        F.struct(*map(quoted, passthrough_cols)).alias("row"),
        "text",
        prefix_hash.alias("start"),
    )
    digest = F.when(F.col("admitted"), F.unhex(F.sha2(normalised_text(), 256)))
    return bloom_filter.with_admitted(keyed_docs, F.col("start")).select(
        "row", digest.alias("digest")
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)


def _text() -> Column:
    return or_empty(sanitize_utf8("text"))


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only equivalent on ASCII text."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
