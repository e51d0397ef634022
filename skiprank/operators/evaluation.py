"""Evaluate models and individual features against user preferences."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.numbers import EPSILON, round_score, pairwise_accuracy
from skiprank.model import RankModel
from skiprank.model_table import ModelTable
from skiprank.operators.differences import mirror_pairs
from skiprank.plans.groups import GroupKey
from skiprank.plans.limits import task_count
from skiprank.plans.sizing import shuffled
from skiprank.plans.tiles import StripedSide, tiled_join
from skiprank.schemas import BASELINE_SCORE, DOC_ID, diff_column, quoted

NDCG_DEPTH = 10

_MODEL_KEY = ["block", "place"]


def predict_pairs(differences: DataFrame, model: RankModel) -> DataFrame:
    """Return the model's ``margin`` and ``prediction`` for both mirrored rows of every pair."""
    margins = differences.select("pair_id", "query", model.margin().alias("margin"))
    signed_margin = F.when(F.abs("margin") <= EPSILON, 0.0).otherwise(
        F.col("label") * F.col("margin")
    )
    return (
        mirror_pairs(margins, [])
        .select("pair_id", "label", "query", signed_margin.alias("margin"))
        .withColumn(
            "prediction", F.when(F.col("margin") > 0, 1).otherwise(-1).cast("long")
        )
        .withColumn("correct", F.col("prediction") == F.col("label"))
    )


def pair_accuracy(
    differences: DataFrame, models: ModelTable, query_groups: GroupKey
) -> DataFrame:
    """Compute each model's accuracy and hinge loss. ``query_groups`` identifies skewed queries.

    Difference vectors and weight vectors are combined in a tiled join. Each tile holds whole
    queries where possible, so it emits only a few partial aggregates per model and query.
    """
    margin = F.col("margin")
    weights = StripedSide(models.vectors, ["model"], models.stripes)
    per_query = (
        tiled_join(query_groups.stripes(differences, "pair_id"), weights)
        .select("model", "query", models.margin().alias("margin"))
        .groupBy("model", "query")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(margin > EPSILON).alias("won"),
            F.count_if(F.abs(margin) <= EPSILON).alias("tied"),
            F.count_if(margin < -EPSILON).alias("lost"),
            F.sum(F.greatest(1.0 - margin, F.lit(0.0))).alias("hinge"),
        )
    )
    count_cols = ["pairs", "won", "tied", "lost"]
    weighted_correct = F.col("won") + F.col("tied") / 2
    per_model = per_query.groupBy("model").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        (F.sum(weighted_correct) / F.sum("pairs")).alias("accuracy"),
        F.avg(weighted_correct / F.col("pairs")).alias("mean_query_accuracy"),
        (F.sum("hinge") / F.sum("pairs")).alias("mean_hinge"),
    )
    return (
        models.vectors.select("model")
        .join(per_model, "model", "left")
        .fillna(0, count_cols)
    )


def gain_per_query(differences: DataFrame, model: RankModel) -> DataFrame:
    """Return the model's pairwise accuracy minus the baseline's for each query."""
    gain = pairwise_accuracy(model.margin()) - pairwise_accuracy(
        diff_column(BASELINE_SCORE)
    )
    return differences.groupBy("query").agg(F.avg(gain).alias("gain"))


def feature_agreement(differences: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Report how often the preferred document has the higher value of each feature."""

    def count_outcomes(feature: str) -> Column:
        difference = diff_column(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("pairs"),
            F.count_if(difference > EPSILON).alias("higher"),
            F.count_if(difference < -EPSILON).alias("lower"),
        )

    return (
        differences.agg(F.array(*map(count_outcomes, features)).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("tied", F.col("pairs") - F.col("higher") - F.col("lower"))
        .withColumn(
            "agreement", F.try_divide(F.col("higher") + F.col("tied") / 2, "pairs")
        )
    )


def replay_clicks(
    click_log: DataFrame, features: DataFrame, models: ModelTable
) -> DataFrame:
    """Rerank every logged list with each model and compute MRR, mean click rank and NDCG.

    Models are hashed into blocks. Each document is scored once per block in a tiled join, and each
    list is then sorted for all models in a block together.
    """
    block = F.pmod(F.xxhash64("model"), models.stripes).alias("block")
    block_models = F.sort_array(F.collect_list(F.struct("model", "terms"))).alias(
        "models"
    )
    blocks = models.vectors.groupBy(block).agg(block_models)
    feature_values = (
        F.array(*map(quoted, models.features)).cast("array<double>").alias("values")
    )
    join_keys = ["query", DOC_ID]
    documents = StripedSide(
        features.select(*join_keys, feature_values),
        join_keys,
        task_count(features.sparkSession),
    )
    scores = F.transform(
        "models", lambda m: round_score(models.score(m.terms, F.col("values")))
    )
    scored = tiled_join(documents, StripedSide(blocks, ["block"], models.stripes))
    scored = scored.select(*join_keys, "block", scores.alias("scores")).distinct()
    lists = GroupKey.measure(click_log, "list_id", cost=max(1, models.count))
    impressions = (
        click_log.filter(F.isnotnull("clicked"))
        .join(shuffled(scored), join_keys)
        .select("list_id", "position", "clicked", "block", "scores")
    )

    rank = F.col("rank")
    per_list = (
        lists.separately(impressions, _click_ranks)
        .groupBy("list_id", *_MODEL_KEY)
        .agg(
            F.count("*").alias("clicks"),
            F.min(rank).alias("best_rank"),
            F.sum(rank).alias("rank_sum"),
            F.sum(
                F.when(rank <= NDCG_DEPTH, 1 / F.log2(rank + 1)).otherwise(0.0)
            ).alias("gain"),
        )
    )
    ideal_dcgs = list(accumulate(1 / math.log2(r + 2) for r in range(NDCG_DEPTH)))
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("clicks", F.lit(NDCG_DEPTH)).cast("int")
    )
    per_model = per_list.groupBy(*_MODEL_KEY).agg(
        F.count("*").alias("lists"),
        F.avg(1 / F.col("best_rank")).alias("mrr"),
        (F.sum("rank_sum") / F.sum("clicks")).alias("mean_click_rank"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_{NDCG_DEPTH}"),
    )
    model_names = blocks.select(
        "block", F.posexplode("models.model").alias("place", "model")
    )
    return (
        model_names.join(per_model, _MODEL_KEY, "left")
        .drop(*_MODEL_KEY)
        .fillna(0, ["lists"])
    )


def _click_ranks(shown: DataFrame, lists: GroupKey) -> DataFrame:
    """Return each click's ``rank`` in its list for every model, keyed by block and ``place``."""
    shown = lists.gather(shown).distinct()
    if lists.heavy:
        exploded = shown.select(
            "*", F.posexplode("scores").alias("place", "score")
        ).drop("scores")
        ranked = lists.with_position(
            exploded, [F.desc("score"), "position"], "rank", _MODEL_KEY
        )
    else:
        # Sorting short lists as arrays is several times faster than sorting all their rows.
        def sort_key(result: Column) -> Column:
            negated_score = -F.get(result.scores, "place")
            return F.struct(
                negated_score, result.position, result.clicked.alias("clicked")
            )

        results = F.col("results")
        click_flags = F.sort_array(F.transform(results, sort_key)).clicked
        ranked = (
            shown.groupBy("list_id", "block")
            .agg(
                F.collect_list(F.struct("position", "clicked", "scores")).alias(
                    "results"
                )
            )
            .filter(F.array_contains(results.clicked, True))
            .withColumn(
                "place", F.explode(F.sequence(F.lit(0), F.size(results[0].scores) - 1))
            )
            .select(
                "list_id",
                *_MODEL_KEY,
                F.posexplode(click_flags).alias("above", "clicked"),
            )
            .withColumn("rank", F.col("above") + 1)
        )
    return ranked.filter("clicked").select("list_id", *_MODEL_KEY, "rank")
