"""Compute Kendall's tau-b per query in O(n log n), without generating document pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.numbers import round_score
from skiprank.plans.groups import GroupKey
from skiprank.plans.scratch import materialize
from skiprank.schemas import BASELINE_SCORE, DOC_ID, SCORE

# Rows are exploded once per rank bit, so groups are split at a lower threshold than for ranking.
_COUNTING_COST = 4


def kendall_tau(scored: DataFrame) -> DataFrame:
    """Compute the rank correlation between learned and baseline scores for each query."""
    return GroupKey.measure(scored, "query", _COUNTING_COST).separately(
        scored, _compute_tau
    )


def _compute_tau(scored: DataFrame, groups: GroupKey) -> DataFrame:
    score_cols = round_score(BASELINE_SCORE).alias("baseline"), round_score(
        SCORE
    ).alias("learned")
    score_counts = (
        groups.gather(scored.select("query", DOC_ID, *score_cols))
        .distinct()
        .groupBy("query", "baseline", "learned")
        .agg(F.count("*").alias("size"))
    )
    score_counts = materialize(score_counts, "score-cells")
    totals = score_counts.groupBy("query").agg(
        F.count("*").alias("cells"),
        F.sum("size").alias("documents"),
        F.sum(_pair_count(F.col("size"))).alias("double_ties"),
    )
    pair_counts = (
        totals.join(_count_discordant_pairs(score_counts, totals, groups), "query")
        .join(_ties(score_counts, "baseline"), "query")
        .join(_ties(score_counts, "learned"), "query")
        .withColumn("baseline_ties", F.col("baseline_ties") - F.col("double_ties"))
        .withColumn("learned_ties", F.col("learned_ties") - F.col("double_ties"))
    )
    baseline_ties = F.col("baseline_ties")
    learned_ties = F.col("learned_ties")
    untied = (
        _pair_count(F.col("documents"))
        - baseline_ties
        - learned_ties
        - F.col("double_ties")
    )
    denominator = F.sqrt(
        (untied + baseline_ties).cast("double") * (untied + learned_ties)
    )
    return pair_counts.select(
        "query",
        "documents",
        (untied - F.col("discordant")).alias("concordant"),
        "discordant",
        "baseline_ties",
        "learned_ties",
        F.try_divide(untied - 2 * F.col("discordant"), denominator).alias("tau_b"),
    )


def _pair_count(count: Column) -> Column:
    return F.shiftright(count * (count - 1), 1)


def _ties(score_counts: DataFrame, score_col: str) -> DataFrame:
    tie_groups = score_counts.groupBy("query", score_col).agg(
        F.sum("size").alias("size")
    )
    return tie_groups.groupBy("query").agg(
        F.sum(_pair_count(F.col("size"))).alias(f"{score_col}_ties")
    )


def _count_discordant_pairs(
    score_counts: DataFrame, totals: DataFrame, groups: GroupKey
) -> DataFrame:
    """Count inversions in the learned ranks when rows are sorted by baseline score.

    Any two ranks have one most significant differing bit. Among ranks that share all higher bits,
    an inversion is a 1 at that bit followed by a 0, so a running total of the 1s counts them.
    """
    ranked = groups.with_position(
        groups.join(score_counts, totals.select("query", "cells"), "learned"),
        ["learned", "baseline"],
    )
    rank, bit = F.col("position") - 1, F.col("bit")
    bit_positions = F.sequence(F.lit(0), F.length(F.bin(F.col("cells") - 1)) - 1)
    rank_bits = ranked.withColumn("bit", F.explode(bit_positions)).withColumns(
        {
            "higher_bits": F.call_function("shiftright", rank, bit + 1),
            "digit": F.bit_get(rank, bit),
        }
    )
    set_bits = {"ones_before": F.col("size") * F.col("digit")}
    inversions = F.col("size") * (1 - F.col("digit")) * F.col("ones_before")
    return (
        groups.with_running_totals(
            rank_bits, ["baseline", "learned"], set_bits, ["bit", "higher_bits"]
        )
        .groupBy("query")
        .agg(F.sum(inversions).alias("discordant"))
    )
