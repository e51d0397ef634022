"""Jobs that fit and save scalers and ranking models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.draws import DEFAULT_SEED
from skiprank.learning import experiments
from skiprank.learning.experiments import (
    C_GRID,
    GridSearch,
    cross_validate,
    scale_pairs,
)
from skiprank.learning.svm import ROWS_PER_PAIR, training_set
from skiprank.model import RankModel, Scaler
from skiprank.operators.differences import FeatureLookup, mirror_pairs
from skiprank.operators.sampling import (
    NUM_FOLDS,
    TEST_FRACTION,
    Holdout,
    assign_folds,
    split_holdout,
)
from skiprank.plans.scratch import (
    materialize,
    materialize_with_aggregates,
    run_concurrently,
)
from skiprank.schemas import DOUBLE, LONG, PREFERENCE_COLUMNS, diff_column, diff_name
from skiprank.sources.inputs import read_feature_lookup, read_pairs
from skiprank.sources.models import save_model
from skiprank.sources.tables import publish_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for model selection and testing. ``split_by`` is 'pair_id' or 'query'."""

    grid: Sequence[float] = C_GRID
    folds: int = NUM_FOLDS
    test_share: float = TEST_FRACTION
    split_by: str = "pair_id"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.split_by not in ("pair_id", "query"):
            raise InputError(
                f"pairs are split by pair_id or by query, not by {self.split_by}"
            )
        if self.folds < 2 or not self.grid or min(self.grid) <= 0:
            raise InputError(
                "cross-validation needs two or more folds and positive values of C"
            )

    def keys(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct keys used for both the train/test split and fold assignment."""
        keys = pairs.select(self.split_by)
        return keys if self.split_by == "pair_id" else keys.distinct()


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its grid search, holdout split, test accuracy and training rows."""

    model: RankModel
    search: GridSearch
    holdout: Holdout
    test_accuracy: float | None
    training_rows: DataFrame


def train(
    pairs: DataFrame, lookup: FeatureLookup, config: TrainingConfig
) -> TrainingResult:
    """Split and scale the pairs, cross-validate C, refit, and evaluate on the test set.

    Pairs are split before they are mirrored, and the scaler is fitted only on the training set's
    documents, so no test data leaks into the model.
    """
    holdout = split_holdout(config.keys(pairs), config.test_share, config.seed)
    is_train = ~holdout.is_test
    scaler = Scaler.fit(lookup.named_by(pairs.filter(is_train)).rows, lookup.features)
    scaled = scaler.scale_differences(lookup.differences(pairs))
    scaled, train_count = materialize_with_aggregates(
        scaled, "scaled-pairs", F.count_if(is_train)
    )
    if not train_count:
        raise InputError("no training pair has features for both of its documents")

    train_pairs = scaled.filter(is_train)
    fold = assign_folds(config.keys(train_pairs), config.folds, config.seed)
    test_cell = config.folds
    pairs_with_cell = scaled.withColumn(
        "cell", F.when(is_train, fold).otherwise(test_cell)
    )
    with training_set(pairs_with_cell, scaler.features) as dataset:
        search = cross_validate(dataset, config.grid, config.folds)
        (test_metrics,) = dataset.evaluate([search.best_fit], [{test_cell}])

    rows = mirror_pairs(train_pairs, scaler.features)
    rows = rows.select(
        "pair_id", "label", fold.alias("fold"), *map(diff_column, scaler.features)
    )
    model = RankModel(scaler, search.best_fit.weights)
    return TrainingResult(model, search, holdout, test_metrics.accuracy, rows)


def train_ranker(
    spark: SparkSession,
    pairs: str,
    features: str,
    output: str,
    seed: int = DEFAULT_SEED,
    feature_scope: str = "document",
    split_by: str = "pair_id",
    test_share: float = TEST_FRACTION,
    grid: tuple[float, ...] = C_GRID,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Train, test and save a ranking ``model``; also write ``training_rows`` and ``cv_scores``.

    With feature scope 'document', each document has one feature row, taken from its first query.
    With scope 'query', it has the features computed for the pair's own query, which is more accurate.
    """
    config = TrainingConfig(grid, folds, test_share, split_by, seed)
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    result = train(
        preferences, read_feature_lookup(spark, features, feature_scope), config
    )
    run_concurrently(
        spark,
        lambda: publish_table(result.training_rows, f"{output}/training_rows"),
        lambda: publish_table(result.search.scores(spark), f"{output}/cv_scores"),
    )
    save_model(spark, result.model, f"{output}/model")

    log.info("best C %s, test accuracy %s", result.search.best_c, result.test_accuracy)
    for weight, feature in sorted(
        zip(result.model.weights, result.model.features), reverse=True
    ):
        log.info("%+.6f %s", weight, diff_name(feature))
    split_sizes = result.holdout.train_size, result.holdout.test_size
    if split_by != "pair_id":
        is_test = result.holdout.is_test
        split_sizes = preferences.agg(F.count_if(~is_test), F.count_if(is_test)).first()
    sorted_weights = result.model.to_frame(spark).orderBy(F.desc("weight"), "feature")
    return sorted_weights.select(
        "feature",
        "ordinal",
        F.lit(split_sizes[0]).cast(LONG).alias("train_pairs"),
        F.lit(split_sizes[1]).cast(LONG).alias("test_pairs"),
        "mean",
        "scale",
        "weight",
        F.lit(result.search.best_c).cast(DOUBLE).alias("best_c"),
        F.lit(result.test_accuracy).cast(DOUBLE).alias("test_accuracy"),
    )


def fit_scaler(
    spark: SparkSession, pairs: str, features: str, output: str
) -> DataFrame:
    """Fit and save a ``scaler`` using only the feature rows referenced by the preferences."""
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    lookup = read_feature_lookup(spark, features)
    scaler = Scaler.fit(lookup.named_by(preferences).rows, lookup.features)
    document_count = F.lit(scaler.documents).cast(LONG).alias("documents")
    scaler_df = scaler.to_frame(spark).select(
        "feature", "ordinal", document_count, "mean", "scale"
    )
    return publish_table(scaler_df, f"{output}/scaler")


def fit_ranker(
    spark: SparkSession, pairs: str, features: str, output: str, c: float = 1.0
) -> DataFrame:
    """Fit and save a ``model`` on all preferences with a given C and no holdout set."""
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    scaler, scaled = scale_pairs(preferences, read_feature_lookup(spark, features))
    model, fit, metrics = experiments.fit_model(scaler, scaled, c)
    save_model(spark, model, f"{output}/model")
    return model.to_frame(spark).select(
        "feature",
        "ordinal",
        "mean",
        "scale",
        F.lit(ROWS_PER_PAIR * metrics.pairs).cast(LONG).alias("training_rows"),
        F.lit(fit.objective).alias("objective"),
        "weight",
    )


def choose_c(
    spark: SparkSession,
    pairs: str,
    features: str,
    output: str,
    grid: tuple[float, ...] = C_GRID,
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate C on all preferences, and save the refit with the best C as ``model``.

    Also writes ``folds`` and ``fold_weights``, from which every returned score can be reproduced.
    """
    config = TrainingConfig(grid, folds, seed=seed)
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    scaler, scaled = scale_pairs(preferences, read_feature_lookup(spark, features))
    scaled = materialize(scaled.drop(*PREFERENCE_COLUMNS), "scaled-pairs")
    fold = assign_folds(scaled.select("pair_id"), config.folds, config.seed)
    with training_set(scaled.withColumn("cell", fold), scaler.features) as dataset:
        search = cross_validate(dataset, config.grid, config.folds)
    publish_table(scaled.select("pair_id", fold.alias("fold")), f"{output}/folds")
    publish_table(search.weights(spark), f"{output}/fold_weights")
    save_model(spark, RankModel(scaler, search.best_fit.weights), f"{output}/model")
    return search.scores(spark)


def ablate_fields(
    spark: SparkSession, pairs: str, features: str, output: str, c: float = 1.0
) -> DataFrame:
    """Refit without each text field in turn, and write each fit's ``weights``."""
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    scaler, scaled = scale_pairs(preferences, read_feature_lookup(spark, features))
    scores, weights = experiments.run_ablation(scaled, scaler.features, c)
    publish_table(weights, f"{output}/weights")
    return scores
