"""Queries that apply, explain and compare saved models."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.jobs import ranking as ranking_jobs
from skiprank.operators import evaluation, ranking
from skiprank.operators.bootstrap import mean_gain_interval
from skiprank.operators.concordance import kendall_tau
from skiprank.operators.differences import FeatureLookup
from skiprank.queries.tables import (
    load,
    create_output_dir,
    get_table_path,
    get_table_paths,
    load_saved_model,
)
from skiprank.sources.models import load_models, save_models


def rank_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's top 10 documents for each stored query."""
    input_paths = get_table_paths(data_dir, "rank_models", "feature_rows")
    return ranking_jobs.rank_with_saved_model(spark, *input_paths)


def rerank_all_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's rank change from the baseline to the current model."""
    return ranking.rank_changes(
        _features(spark, data_dir), load_saved_model(spark, data_dir)
    )


def interleave_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both balanced interleavings of each query's learned and baseline rankings."""
    input_paths = get_table_paths(data_dir, "rank_models", "feature_rows")
    return ranking_jobs.interleave_rankings(
        spark, *input_paths, create_output_dir(spark)
    )


def top_results_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn in each query's top 10 between the previous and current models."""
    previous_model = load_saved_model(spark, data_dir, "previous")
    current_model = load_saved_model(spark, data_dir)
    return ranking.top_k_churn(
        _features(spark, data_dir), previous_model, current_model
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each top result's score into per-feature contributions."""
    return ranking.explain_top_k(
        _features(spark, data_dir), load_saved_model(spark, data_dir)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the stored features using the current model's means and scales."""
    input_paths = get_table_paths(data_dir, "rank_models", "feature_rows")
    return ranking_jobs.standardize_features(spark, *input_paths)


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by signed weight after a save/load round trip."""
    model_dir = create_output_dir(spark)
    save_models(load_models(spark, get_table_path(data_dir, "rank_models")), model_dir)
    return ranking.rank_weights(load_models(spark, model_dir))


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b per query between the current model and baseline rankings."""
    return kendall_tau(
        load_saved_model(spark, data_dir).with_score(_features(spark, data_dir))
    )


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's predictions for both mirrored rows of each usable pair."""
    return evaluation.predict_pairs(
        _load_pair_differences(spark, data_dir), load_saved_model(spark, data_dir)
    )


def model_pair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compatible model's accuracy and hinge loss on the stored preference pairs."""
    input_paths = get_table_paths(
        data_dir, "rank_models", "stored_pairs", "feature_rows"
    )
    return ranking_jobs.compare_on_pairs(spark, *input_paths)


def click_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compatible model's MRR, mean click rank and NDCG on the logged clicks."""
    input_paths = get_table_paths(data_dir, "rank_models", "click_log", "feature_rows")
    return ranking_jobs.compare_on_clicks(spark, *input_paths)


def accuracy_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current model's mean per-query accuracy gain over baseline, with a 95% CI."""
    gains_df = evaluation.gain_per_query(
        _load_pair_differences(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return mean_gain_interval(gains_df)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feature_rows")


def _load_pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = FeatureLookup.of(_features(spark, data_dir))
    return lookup.differences(load(spark, data_dir, "stored_pairs"))
