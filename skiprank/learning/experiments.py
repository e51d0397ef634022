"""Experiments that fit multiple models: grid search over C, field ablation and weekly backtests."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.functions.numbers import EPSILON
from skiprank.learning.svm import (
    ROWS_PER_PAIR,
    FitResult,
    PairMetrics,
    FitSpec,
    TrainingSet,
    training_set,
)
from skiprank.model import RankModel, Scaler
from skiprank.operators.clicks import skip_above_pairs
from skiprank.operators.differences import FeatureLookup
from skiprank.operators.sampling import DEFAULT_POSITION_CURVE, NUM_FOLDS, PositionCurve
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import collect_config_rows, create_local_df
from skiprank.schemas import (
    BASELINE_SCORE,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    PREFERENCE_COLUMNS,
    STRING,
    TEXT_FIELDS,
    count_column_name,
    build_schema,
    similarity_column_name,
)

log = logging.getLogger(__name__)

C_GRID = (0.1, 1.0, 10.0, 100.0)
# The features excluded by each ablation.
ABLATIONS = {
    "none": (),
    **{
        field: (count_column_name(field), similarity_column_name(field))
        for field in TEXT_FIELDS
    },
    "baseline": (BASELINE_SCORE,),
}

_EPOCH = date(1970, 1, 1)


def scale_pairs(pairs: DataFrame, lookup: FeatureLookup) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on the documents referenced by ``pairs``, and scale the pairs' differences."""
    pair_lookup = replace(
        lookup, rows=materialize(lookup.named_by(pairs).rows, "named-documents")
    )
    scaler = Scaler.fit(pair_lookup.rows, pair_lookup.features)
    return scaler, scaler.scale_differences(pair_lookup.differences(pairs))


def fit_model(
    scaler: Scaler, scaled: DataFrame, c: float = 1.0
) -> tuple[RankModel, FitResult, PairMetrics]:
    """Fit one model on all scaled differences, and return it with its fit and training metrics."""
    with training_set(scaled, scaler.features) as dataset:
        (fit,) = dataset.fit([FitSpec(c)])
        (metrics,) = dataset.evaluate([fit], [None])
    if not metrics.pairs:
        log.warning(
            "no pair has features for both of its documents, so all weights are 0"
        )
    return RankModel(scaler, fit.weights), fit, metrics


@dataclass(frozen=True)
class FoldResult:
    """A fit on all folds but one, and its metrics on the held-out fold."""

    c: float
    fold: int
    fit: FitResult
    held_out: PairMetrics


@dataclass(frozen=True)
class GridSearch:
    """Cross-validation results for every C, and each C's refit on all folds."""

    features: tuple[str, ...]
    results: tuple[FoldResult, ...]
    refits: dict[float, FitResult]

    def mean_accuracy(self, c: float) -> float | None:
        accuracies = [
            r.held_out.accuracy for r in self.results if r.c == c and r.held_out.pairs
        ]
        # Round so that floating-point summation error cannot make equal means compare unequal.
        return round(fmean(accuracies), 14) if accuracies else None

    @property
    def best_c(self) -> float:
        """The C with the highest mean accuracy, with ties broken by the smallest C."""
        return min(self.refits, key=lambda c: (-(self.mean_accuracy(c) or 0.0), c))

    @property
    def best_fit(self) -> FitResult:
        return self.refits[self.best_c]

    def scores(self, spark: SparkSession) -> DataFrame:
        best_c = self.best_c
        total_rows = ROWS_PER_PAIR * sum(
            r.held_out.pairs for r in self.results if r.c == best_c
        )
        schema = build_schema(
            c=DOUBLE,
            fold=LONG,
            total_rows=LONG,
            held_out_rows=LONG,
            objective=DOUBLE,
            accuracy=DOUBLE,
            mean_accuracy=DOUBLE,
            best=BOOLEAN,
        )
        rows = (
            (
                result.c,
                result.fold,
                total_rows,
                ROWS_PER_PAIR * result.held_out.pairs,
                result.fit.objective,
                result.held_out.accuracy,
                self.mean_accuracy(result.c),
                result.c == best_c,
            )
            for result in self.results
        )
        return create_local_df(spark, rows, schema)

    def weights(self, spark: SparkSession) -> DataFrame:
        rows = (
            (result.c, result.fold, feature, weight)
            for result in self.results
            for feature, weight in zip(self.features, result.fit.weights, strict=True)
        )
        schema = build_schema(c=DOUBLE, fold=LONG, feature=STRING, weight=DOUBLE)
        return create_local_df(spark, rows, schema)


def cross_validate(
    dataset: TrainingSet, grid: Sequence[float] = C_GRID, folds: int = NUM_FOLDS
) -> GridSearch:
    """Cross-validate every C, using cells 0 to ``folds - 1`` as folds and ignoring other cells.

    Every C is refitted in the same passes over the data, which is cheaper than extra passes to
    refit only the best one.
    """
    all_folds = frozenset(range(folds))
    trials = [(c, fold) for c in grid for fold in range(folds)]
    fits = dataset.fit(
        [FitSpec(c, all_folds - {fold}) for c, fold in trials]
        + [FitSpec(c, all_folds) for c in grid]
    )
    fold_fits = fits[: len(trials)]
    refits = fits[len(trials) :]
    fold_metrics = dataset.evaluate(fold_fits, [{fold} for _, fold in trials])
    results = (
        FoldResult(*trial, *rest)
        for trial, *rest in zip(trials, fold_fits, fold_metrics, strict=True)
    )
    return GridSearch(
        dataset.features, tuple(results), dict(zip(grid, refits, strict=True))
    )


def run_ablation(
    scaled: DataFrame, features: Sequence[str], c: float = 1.0
) -> tuple[DataFrame, DataFrame]:
    """Refit without each field in turn, and return the scores and weights of every fit."""
    with training_set(scaled, features) as dataset:
        fits = dataset.fit(
            [FitSpec(c, without=excluded) for excluded in ABLATIONS.values()]
        )
        fit_metrics = dataset.evaluate(fits, [None] * len(fits))
    scores, weights = [], []
    for (name, excluded), fit, metrics in zip(
        ABLATIONS.items(), fits, fit_metrics, strict=True
    ):
        weight_rows = [
            (name, f, w) for f, w in zip(features, fit.weights) if f not in excluded
        ]
        row_count = ROWS_PER_PAIR * metrics.pairs
        scores.append(
            (name, len(weight_rows), row_count, fit.objective, metrics.accuracy)
        )
        weights += weight_rows
    score_schema = build_schema(
        left_out=STRING,
        features=LONG,
        training_rows=LONG,
        objective=DOUBLE,
        accuracy=DOUBLE,
    )
    weight_schema = build_schema(left_out=STRING, feature=STRING, weight=DOUBLE)
    spark = scaled.sparkSession
    return create_local_df(spark, scores, score_schema), create_local_df(
        spark, weights, weight_schema
    )


def fit_debiased(
    click_log: DataFrame,
    lookup: FeatureLookup,
    scaler: Scaler,
    curve: PositionCurve = DEFAULT_POSITION_CURVE,
) -> DataFrame:
    """Fit on logged clicks, using inverse propensity weighting to correct for position bias."""
    inverse_propensity = curve.inverse_rate(F.col("preferred_position"))
    preferences = skip_above_pairs(click_log, by_preference=True).groupBy(
        *PREFERENCE_COLUMNS
    )
    preferences = preferences.agg(
        F.count("*").alias("pairs"), F.sum(inverse_propensity).alias("votes")
    )
    scaled = scaler.scale_differences(lookup.differences(preferences)).drop(
        *PREFERENCE_COLUMNS
    )
    scaled, pair_count = materialize_with_aggregates(
        scaled, "weighted-pairs", F.sum("pairs")
    )
    with training_set(scaled, scaler.features) as dataset:
        (fit,) = dataset.fit([FitSpec()])
    rows = (
        (feature, scale, pair_count or 0, fit.objective, weight)
        for feature, scale, weight in zip(
            scaler.features, scaler.scales, fit.weights, strict=True
        )
    )
    schema = build_schema(
        feature=STRING, scale=DOUBLE, pairs=LONG, objective=DOUBLE, weight=DOUBLE
    )
    return create_local_df(click_log.sparkSession, rows, schema)


def backtest_weekly(
    click_log: DataFrame, lookup: FeatureLookup, scaler: Scaler
) -> DataFrame:
    """Run an expanding-window backtest: test each week after the first with a fit on all prior weeks."""
    day = F.col("preferred_shown_at").cast("date")
    monday = F.unix_date(day) - F.weekday(day)
    preferences = (
        skip_above_pairs(click_log, carry=["shown_at"], by_preference=True)
        .filter(day.isNotNull())
        .groupBy(*PREFERENCE_COLUMNS, monday.alias("cell"))
        .agg(F.count("*").alias("votes"))
    )
    scaled = scaler.scale_differences(lookup.differences(preferences)).drop(
        *PREFERENCE_COLUMNS
    )
    scaled = materialize(scaled, "weekly-pairs")
    weekly_counts = dict(
        sorted(collect_config_rows(scaled.groupBy("cell").sum("votes"), "weeks"))
    )
    test_weeks = list(weekly_counts)[1:]
    with training_set(scaled, scaler.features) as dataset:
        fits = dataset.fit(
            [FitSpec(cells=range(min(weekly_counts), week)) for week in test_weeks]
        )
        test_metrics = dataset.evaluate(fits, [{week} for week in test_weeks], EPSILON)

    rows = []
    for week, fit, metrics in zip(test_weeks, fits, test_metrics, strict=True):
        week_start = _EPOCH + timedelta(days=week)
        train_count = sum(
            count for train_week, count in weekly_counts.items() if train_week < week
        )
        rows += [
            (
                week_start,
                feature,
                train_count,
                metrics.pairs,
                fit.objective,
                weight,
                metrics.accuracy,
            )
            for feature, weight in zip(scaler.features, fit.weights, strict=True)
        ]
    schema = build_schema(
        week_start=DATE,
        feature=STRING,
        train_pairs=LONG,
        test_pairs=LONG,
        objective=DOUBLE,
        weight=DOUBLE,
        test_accuracy=DOUBLE,
    )
    return create_local_df(click_log.sparkSession, rows, schema)
