"""Consistency checks, train/test splits and feature differences for stored preference pairs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.jobs import preferences, training
from skiprank.learning.experiments import scale_pairs
from skiprank.operators import votes
from skiprank.operators.chains import shortest_chains
from skiprank.operators.cycles import find_cycle_groups
from skiprank.operators.differences import (
    SCOPES,
    FeatureLookup,
    first_per_document,
    mirror_pairs,
)
from skiprank.operators.evaluation import feature_agreement
from skiprank.operators.sampling import assign_folds, split_holdout
from skiprank.operators.sketches import feature_quantiles
from skiprank.plans.scratch import materialize
from skiprank.queries.tables import load, create_output_dir, get_table_paths
from skiprank.schemas import FEATURES, diff_name


def pair_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally duplicate and conflicting preferences into one outcome per query and document pair."""
    return votes.tally_votes(_load_pairs(spark, data_dir))


def preference_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's strength per query using only pairwise wins and losses."""
    input_paths = get_table_paths(data_dir, "stored_pairs")
    return preferences.estimate_strengths(spark, *input_paths, create_output_dir(spark))


def preference_cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of documents with cyclic preferences, which no ranking can fully satisfy."""
    return find_cycle_groups(votes.valid_preferences(_load_pairs(spark, data_dir)))


def implied_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the majority preferences, with shortest path lengths."""
    return shortest_chains(votes.majority_preferences(_load_pairs(spark, data_dir)))


def unresolved_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs excluded from training due to missing features, with the reason."""
    return _load_feature_lookup(spark, data_dir, features=()).unresolved(
        _load_pairs(spark, data_dir)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the preference pairs, assigning exactly 20% to the test set."""
    pairs_df = _load_pairs(spark, data_dir)
    return pairs_df.withColumn("split", split_holdout(pairs_df.select("pair_id")).side)


def query_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the preference pairs by query, holding out exactly 20% of queries for testing."""
    pairs_df = _load_pairs(spark, data_dir).select("pair_id", "query")
    return pairs_df.withColumn(
        "split", split_holdout(pairs_df.select("query").distinct()).side
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign mirrored training rows to five equal folds, keeping each pair in a single fold."""
    usable_pairs_df = _load_feature_lookup(spark, data_dir, features=()).differences(
        _load_pairs(spark, data_dir)
    )
    pair_ids_df = materialize(usable_pairs_df.select("pair_id"), "usable-pairs")
    return mirror_pairs(pair_ids_df, ()).withColumn("fold", assign_folds(pair_ids_df))


def build_difference_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two mirrored rows of unscaled feature differences per usable preference pair."""
    input_paths = get_table_paths(data_dir, "stored_pairs", "feature_rows")
    return preferences.build_difference_dataset(
        spark, *input_paths, create_output_dir(spark)
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale over the rows referenced by preference pairs."""
    input_paths = get_table_paths(data_dir, "stored_pairs", "feature_rows")
    return training.fit_scaler(spark, *input_paths, create_output_dir(spark))


def scaled_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mirrored, standardized training rows, joining features on query and document."""
    return _build_scaled_training_rows(spark, data_dir, "query")


def scaled_differences_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mirrored, standardized training rows using one feature row per document."""
    return _build_scaled_training_rows(spark, data_dir, "document")


def first_row_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feature rows across queries, keeping the first row per document."""
    return first_per_document(load(spark, data_dir, "feature_rows"))


def feature_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often users prefer the higher value of each feature, for both lookup scopes."""
    pairs_df = _load_pairs(spark, data_dir)
    features_df = load(spark, data_dir, "feature_rows")

    def compute_agreement(scope: str) -> DataFrame:
        differences_df = FeatureLookup.of(features_df, scope=scope).differences(
            pairs_df
        )
        return feature_agreement(differences_df, FEATURES).select(
            F.lit(scope).alias("scope"), "*"
        )

    return reduce(DataFrame.union, map(compute_agreement, SCOPES))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each stored feature."""
    return feature_quantiles(load(spark, data_dir, "feature_rows"))


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_pairs")


def _load_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    scope: str = "query",
) -> FeatureLookup:
    return FeatureLookup.of(load(spark, data_dir, "feature_rows"), features, scope)


def _build_scaled_training_rows(
    spark: SparkSession, data_dir: str, scope: str
) -> DataFrame:
    _, scaled_df = scale_pairs(
        _load_pairs(spark, data_dir), _load_feature_lookup(spark, data_dir, scope=scope)
    )
    return mirror_pairs(scaled_df, FEATURES).select(
        "pair_id", "label", *map(diff_name, FEATURES)
    )
