"""Conversions between query text and slugs, file names, sheet names and sheet headers.

Slugs and sheet names are lossy, so the query text is always the key and these names are only
derived from it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skiprank.functions.text import WHITESPACE_PATTERN, strip

QUERY_HEADER_PREFIX = "Query:"
CSV_EXTENSION = ".csv"
MAX_SHEET_NAME_LENGTH = 31
MAX_NAME_BYTES = 200


def slug(query: Column | str) -> Column:
    return F.replace(F.lower(query), F.lit(" "), F.lit("_"))


def file_name(query: Column | str) -> Column:
    return F.concat(slug(query), F.lit(CSV_EXTENSION))


def query_from_file_name(name: Column | str) -> Column:
    return F.translate(F.replace(name, F.lit(CSV_EXTENSION)), "_", " ")


def sheet_name(query: Column | str) -> Column:
    return F.substring(query, 1, MAX_SHEET_NAME_LENGTH)


def format_query_header(query: Column | str) -> Column:
    return F.concat(F.lit(f"{QUERY_HEADER_PREFIX} "), query)


def query_from_banner(cell: Column | str) -> Column:
    """Extract the query from a sheet's header cell, returning null if the result is empty."""
    return F.nullif(
        strip(
            F.regexp_replace(cell, f"{QUERY_HEADER_PREFIX}{WHITESPACE_PATTERN}*", "")
        ),
        F.lit(""),
    )


def path_label(text: Column | str) -> Column:
    """Build a name that is valid on any file system from a readable stem and a hash of the text."""
    stem = F.substring(F.regexp_replace(slug(text), "[^a-z0-9_]", "-"), 1, 80)
    return F.concat_ws("-", stem, F.substring(F.sha2(text, 256), 1, 24))


def is_safe_file_name(name: Column | str) -> Column:
    """Check whether the name can be used as a file name without sanitizing."""
    return (F.octet_length(name) <= MAX_NAME_BYTES) & ~F.rlike(
        name, F.lit(r"[/:\p{Cc}]")
    )


def slug_file_name(query: Column | str) -> Column:
    """Return ``<slug>.csv``, or a hashed fallback name if the slug is not a safe file name."""
    return F.when(is_safe_file_name(slug(query)), file_name(query)).otherwise(
        _fallback_name(slug(query))
    )


def query_file_name(query: Column | str) -> Column:
    """Return a valid per-query file name that tools will not treat as hidden or as a glob pattern.

    Uses ``<slug>.csv`` only if that name round-trips to the original query, which holds for at most
    one of the queries that share a slug.
    """
    is_safe = slug(query).rlike(r"\A[\p{L}\p{N}][^*?\[\]{}\\]*+\z") & is_safe_file_name(
        slug(query)
    )
    is_reversible = F.equal_null(query_from_file_name(file_name(query)), query)
    return F.when(is_safe & is_reversible, file_name(query)).otherwise(
        _fallback_name(query)
    )


def _fallback_name(text: Column | str) -> Column:
    """Build a hashed file name. The uppercase prefix avoids collisions, as slugs are lowercase."""
    return F.concat(F.lit("Q-"), path_label(text), F.lit(CSV_EXTENSION))
