"""Rank each query's documents by the baseline score or by a learned model."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.numbers import round_score, normalize_negative_zero
from skiprank.model import RankModel
from skiprank.plans.groups import GroupKey, top_k
from skiprank.schemas import (
    BASELINE_SCORE,
    DOC_ID,
    SCORE,
    diff_name,
    quoted,
    require_columns,
)

TOP_K = 10

_RANKING_NAMES = ["learned", "baseline"]


def ranking_order(score_col: str, *tie_breakers: str) -> list[Column | str]:
    """Return the ranking sort order: score descending, with ties broken by document id by default."""
    return [round_score(score_col).desc(), *(tie_breakers or (DOC_ID,))]


def sheet_order(score_col: str) -> list[Column | str]:
    """Return the ranking sort order for a sheet, where a document may appear in several rows."""
    return ranking_order(score_col, DOC_ID, "row_no")


def rank(rows: DataFrame, **scores: str) -> DataFrame:
    """Rank each query's distinct rows. ``scores`` maps output position columns to score columns."""
    return GroupKey.measure(rows, "query").separately(
        rows, partial(_with_rank_positions, **scores)
    )


def leaders(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each query's top ``k`` distinct rows by learned score, with their ``position``."""
    return top_k(scored.distinct(), "query", ranking_order(SCORE), k)


def rank_changes(features: DataFrame, model: RankModel) -> DataFrame:
    """Return each document's learned and baseline positions, and how far the model moves it up."""
    scored = model.with_score(features).select("query", DOC_ID, SCORE, BASELINE_SCORE)
    ranked = rank(scored, position=SCORE, baseline_position=BASELINE_SCORE).drop(
        BASELINE_SCORE
    )
    return ranked.withColumn("moved_up", F.col("baseline_position") - F.col("position"))


def interleaved(features: DataFrame, model: RankModel) -> DataFrame:
    """Interleave each query's learned and baseline rankings, once with each as the ``leader``.

    Uses balanced interleaving (Joachims, 2003): the rankings take turns, skipping a turn if its
    document is already listed. Each document therefore appears at the earlier of its two turns, so
    sorting by that turn builds the list without iterating over it.
    """
    require_columns(features, ["query", DOC_ID, BASELINE_SCORE], "the feature input")
    scored = model.with_score(features).select("query", DOC_ID, SCORE, BASELINE_SCORE)

    def build_sort_key(ranking: str) -> Column:
        position = F.col(f"{ranking}_position")
        goes_second = F.col("leader") != ranking
        return F.struct(
            position.alias("at"),
            goes_second.alias("follows"),
            F.lit(ranking).alias("of"),
        )

    def interleave(rows: DataFrame, groups: GroupKey) -> DataFrame:
        ranked = _with_rank_positions(
            rows, groups, learned_position=SCORE, baseline_position=BASELINE_SCORE
        )
        lists = ranked.drop(SCORE, BASELINE_SCORE).withColumn(
            "leader", F.explode(F.lit(_RANKING_NAMES))
        )
        lists = lists.withColumn("turn", F.least(*map(build_sort_key, _RANKING_NAMES)))
        return groups.with_position(
            lists, ["turn.at", "turn.follows"], within=["leader"]
        )

    lists = GroupKey.measure(scored, "query").separately(scored, interleave)
    source = F.col("turn.of").alias("source")
    position_cols = (f"{r}_position" for r in _RANKING_NAMES)
    return lists.select("query", "leader", "position", DOC_ID, source, *position_cols)


def top_k_churn(
    features: DataFrame,
    previous_model: RankModel,
    current_model: RankModel,
    k: int = TOP_K,
) -> DataFrame:
    """Return the documents in either model's top ``k``, and whether they entered, left or stayed."""
    scored = current_model.with_score(
        previous_model.with_score(features, "before"), "now"
    )
    ranked = rank(
        scored.select("query", DOC_ID, "before", "now"),
        previous_position="before",
        current_position="now",
    )
    was_top_k = F.col("previous_position") <= k
    is_top_k = F.col("current_position") <= k
    change = (
        F.when(was_top_k & is_top_k, "stayed")
        .when(is_top_k, "entered")
        .otherwise("left")
    )
    return (
        ranked.filter(was_top_k | is_top_k)
        .drop("before", "now")
        .withColumn("change", change)
    )


def explain_top_k(features: DataFrame, model: RankModel, k: int = TOP_K) -> DataFrame:
    """Return per-feature score contributions for each query's top ``k`` documents."""
    scored = model.with_score(features).select(
        "query", DOC_ID, SCORE, *map(quoted, model.features)
    )
    contributions = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.col(quoted(feature)).cast("double").alias("value"),
            normalize_negative_zero(contribution).alias("contribution"),
        )
        for feature, contribution in model.contributions().items()
    )
    explained = leaders(scored, k).select(
        "query", "position", DOC_ID, F.inline(F.array(*contributions))
    )
    return explained.select(
        "query", "position", "feature", DOC_ID, "value", "contribution"
    )


def rank_weights(models: DataFrame) -> DataFrame:
    """Rank each model's features by descending weight and add their training column names."""
    weights = models.withColumn(
        "diff_name", F.format_string(diff_name("%s"), "feature")
    )
    return GroupKey("model").with_position(
        weights, [F.desc("weight"), "feature"], "weight_rank"
    )


def _with_rank_positions(rows: DataFrame, groups: GroupKey, **scores: str) -> DataFrame:
    rows = groups.gather(rows).distinct()
    for position_col, score_col in scores.items():
        rows = groups.with_position(rows, ranking_order(score_col), position_col)
    return rows
