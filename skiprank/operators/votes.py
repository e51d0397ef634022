"""Aggregation of duplicate and conflicting preferences by query and document pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.schemas import NOT_PREFERRED, PREFERENCE_COLUMNS, PREFERRED


def valid_preferences(pairs: DataFrame) -> DataFrame:
    """Return the preferences whose two document IDs are non-null and different."""
    return pairs.filter(F.col(PREFERRED) != F.col(NOT_PREFERRED)).select(
        *PREFERENCE_COLUMNS
    )


def tally_votes(pairs: DataFrame) -> DataFrame:
    """Count each side's wins per query and unordered pair, and add ``winner`` and ``contested``."""
    is_a_preferred = F.col(PREFERRED) < F.col(NOT_PREFERRED)
    a_wins, b_wins = F.col("a_wins"), F.col("b_wins")
    winner = F.when(a_wins > b_wins, F.col("doc_a")).when(
        b_wins > a_wins, F.col("doc_b")
    )
    return (
        valid_preferences(pairs)
        .groupBy(
            "query",
            F.least(PREFERRED, NOT_PREFERRED).alias("doc_a"),
            F.greatest(PREFERRED, NOT_PREFERRED).alias("doc_b"),
        )
        .agg(
            F.count_if(is_a_preferred).alias("a_wins"),
            F.count_if(~is_a_preferred).alias("b_wins"),
        )
        .withColumns({"winner": winner, "contested": (a_wins > 0) & (b_wins > 0)})
    )


def majority_preferences(pairs: DataFrame) -> DataFrame:
    """Return the majority preference for each query and document pair, dropping ties."""
    loser = F.when(F.col("winner") == F.col("doc_a"), F.col("doc_b")).otherwise(
        F.col("doc_a")
    )
    majority_pairs = tally_votes(pairs).filter(F.isnotnull("winner"))
    return majority_pairs.select("query", "winner", loser).toDF(*PREFERENCE_COLUMNS)
