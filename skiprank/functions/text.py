"""Column expressions for tokenizing, trimming and searching text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Unlike ``trim`` and ``\s``, this covers both tabs and non-breaking spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# A token is a sequence of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def text_array(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def text_map(values: Mapping[str, str]) -> Column:
    return F.map_from_arrays(text_array(values.keys()), text_array(values.values()))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim whitespace from both ends. The lookbehind avoids quadratic time on long inner runs."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def words(text: Column | str) -> Column:
    """Split on whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_PATTERN}]+"), 0)


def last_word(text: Column | str) -> Column:
    """Return the last word, or '' if the text is null or blank."""
    return or_empty(F.try_element_at(words(text), F.lit(-1)))


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens for term weighting, keeping duplicates."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(TOKEN_PATTERN), 0)


def keywords(text: Column | str) -> Column:
    """Extract the distinct sequences of ASCII letters from the lowercased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0))


def find_substrings(text: Column | str, substrings: Column | str) -> Column:
    """Return the elements of the ``substrings`` array that occur literally in ``text``."""
    return F.filter(substrings, lambda substring: F.contains(text, substring))


def contains_any(text: Column | str, substrings: Column | str) -> Column:
    return F.exists(substrings, lambda substring: F.contains(text, substring))
