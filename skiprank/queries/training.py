"""Queries that train and evaluate ranking models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.functions.text import last_word
from skiprank.jobs import end_to_end, training
from skiprank.learning import experiments
from skiprank.learning.svm import fit_per_group
from skiprank.model import Scaler
from skiprank.operators.differences import FeatureLookup
from skiprank.queries.tables import (
    load,
    create_output_dir,
    get_table_path,
    get_table_paths,
    load_saved_model,
)


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a cross-validated C and report its accuracy on held-out pairs."""
    return training.train_ranker(
        spark, *_get_training_input_paths(data_dir), create_output_dir(spark)
    )


def train_for_unseen_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cross-validated model on per-query features and evaluate it on held-out queries."""
    options = {"feature_scope": "query", "split_by": "query"}
    return training.train_ranker(
        spark, *_get_training_input_paths(data_dir), create_output_dir(spark), **options
    )


def ranksvm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all stored preference pairs and report its final objective value."""
    return training.fit_ranker(
        spark, *_get_training_input_paths(data_dir), create_output_dir(spark)
    )


def ranksvm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation accuracy for each value of C on each fold."""
    return training.choose_c(
        spark, *_get_training_input_paths(data_dir), create_output_dir(spark)
    )


def ranksvm_field_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the fit degrades when each text field is removed."""
    return training.ablate_fields(
        spark, *_get_training_input_paths(data_dir), create_output_dir(spark)
    )


def ranksvm_per_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per specimen, using a shared scaler so that the weights are comparable."""
    lookup = FeatureLookup.of(load(spark, data_dir, "feature_rows"))
    scaler, scaled_df = experiments.scale_pairs(
        load(spark, data_dir, "stored_pairs"), lookup
    )
    specimen_pairs_df = scaled_df.withColumn("specimen", last_word(F.lower("query")))
    return fit_per_group(specimen_pairs_df, scaler.features, "specimen")


def ranksvm_debiased_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the click log, upweighting lower-ranked clicks to correct position bias."""
    return experiments.fit_debiased(*_load_click_training_inputs(spark, data_dir))


def ranksvm_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model retrained every Monday, evaluating it on the week that follows."""
    return experiments.backtest_weekly(*_load_click_training_inputs(spark, data_dir))


def clicks_to_reranked_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the click log and use it to re-rank the worksheet candidates."""
    input_paths = get_table_paths(data_dir, "click_log", "feature_rows", "sheet_rows")
    phrases_path = get_table_path(data_dir, "code_phrases")
    return end_to_end.clicks_to_reranked_sheets(
        spark, *input_paths, create_output_dir(spark), phrases_path
    )


def catalog_to_trained_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate worksheets and re-rank them with a model trained on position-based labels."""
    input_paths = get_table_paths(data_dir, "query_vocab", "lab_catalog", "sheet_rows")
    phrases_path = get_table_path(data_dir, "code_phrases")
    return end_to_end.catalog_to_trained_ranker(
        spark, *input_paths, create_output_dir(spark), phrases_path
    )


def _get_training_input_paths(data_dir: str) -> list[str]:
    return get_table_paths(data_dir, "stored_pairs", "feature_rows")


def _load_click_training_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLookup, Scaler]:
    scaler = load_saved_model(spark, data_dir).scaler
    lookup = FeatureLookup.of(load(spark, data_dir, "feature_rows"), scaler.features)
    return load(spark, data_dir, "click_log"), lookup, scaler
