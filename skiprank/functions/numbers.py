"""Strict numeric and boolean parsing, and arithmetic that tolerates floating-point error."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimal places are ties; further digits are summation error.
SCORE_DECIMALS = 9
EPSILON = 1e-9

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_decimal(text: Column) -> Column:
    """Check for a plain decimal number. A cast would also accept 'NaN', ' 1' and '1d'."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively, returning null for anything else."""
    return F.when(F.lower(text).isin("true", "false"), text.try_cast("boolean"))


def total(cols: Iterable[Column]) -> Column:
    """Sum one or more columns from left to right."""
    return reduce(operator.add, cols)


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, SCORE_DECIMALS)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def pairwise_accuracy(margin: Column) -> Column:
    """Score a preference pair: 1 if ordered correctly, 0 if ordered incorrectly, 0.5 if tied."""
    return F.when(margin > EPSILON, 1.0).when(margin < -EPSILON, 0.0).otherwise(0.5)


def idf(doc_freq: Column | str, corpus_size: Column | str) -> Column:
    """Compute the smoothed inverse document frequency of a term found in ``doc_freq`` documents."""
    doc_freq, corpus_size = (
        F.col(c) if isinstance(c, str) else c for c in (doc_freq, corpus_size)
    )
    return F.log((corpus_size + 1) / (doc_freq + 1)) + 1.0
