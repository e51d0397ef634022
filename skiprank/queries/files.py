"""Queries that ingest delivered CSV files and export ranking files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.jobs import data_folder, featurize, ingest, preferences, ranking
from skiprank.plans.groups import first_row_per_group
from skiprank.queries.tables import (
    load,
    create_output_dir,
    get_table_path,
    get_table_paths,
)
from skiprank.sources import file_formats
from skiprank.sources.csv_files import CsvFiles, filter_delivered_files
from skiprank.sources.models import load_models


def csv_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's record count, errors and whether a newer file supersedes it."""
    return ingest.audit_files(
        spark,
        get_table_path(data_dir, "csv_files"),
        create_output_dir(spark),
        table=True,
    )


def catalog_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entries of all catalog exports as raw strings."""
    return ingest.ingest_catalog_files(
        spark, get_table_path(data_dir, "csv_files"), create_output_dir(spark)
    )


def click_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all click log files as typed records with their query and position."""
    return ingest.ingest_click_files(
        spark, get_table_path(data_dir, "csv_files"), create_output_dir(spark)
    )


def pair_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all preference files, tagging each record as valid or with a rejection reason."""
    return ingest.ingest_pair_files(
        spark, get_table_path(data_dir, "csv_files"), create_output_dir(spark)
    )


def build_preference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pairs from click log files, preferring each click over results skipped above it."""
    files_path = get_table_path(data_dir, "csv_files")
    return preferences.build_preference_pairs(
        spark, files_path, create_output_dir(spark)
    )


def republish_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training set from each log's oldest file, then overwrite it using the latest."""
    click_files_df = filter_delivered_files(
        load(spark, data_dir, "csv_files"), file_formats.CLICK_FOLDER
    )
    output_dir = create_output_dir(spark)
    for sort_order in (F.asc, F.desc):
        versions_df = first_row_per_group(
            click_files_df,
            ["file_name"],
            [sort_order("modified_at"), sort_order("file_id")],
        )
        preferences.write_training_set(CsvFiles.from_contents(versions_df), output_dir)
    return preferences.read_training_set(spark, output_dir)


def feature_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the values of all feature files in long format, allowing for differing schemas."""
    return file_formats.feature_values(_open_feature_files(spark, data_dir))


def feature_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature files to identify fully numeric columns usable for training."""
    return file_formats.profile_columns(_open_feature_files(spark, data_dir)).drop(
        "place"
    )


def model_file_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved model can score each feature file and list missing features."""
    feature_files = _open_feature_files(spark, data_dir)
    return file_formats.check_model_compatibility(
        feature_files, load_models(spark, get_table_path(data_dir, "rank_models"))
    )


def rank_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 records per feature file, among those the current model can score."""
    input_paths = get_table_paths(data_dir, "rank_models", "csv_files")
    return ranking.rank_feature_files(spark, *input_paths, create_output_dir(spark))


def export_ranked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored features as one sorted CSV file per query and read them back."""
    features_path = get_table_path(data_dir, "feature_rows")
    return featurize.export_ranked_files(spark, features_path, create_output_dir(spark))


def publish_data_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a data folder from stored pairs, republish it from clicks and summarize by slug."""
    features_path, pairs_path, clicks_path = get_table_paths(
        data_dir, "feature_rows", "stored_pairs", "click_log"
    )
    output_dir = create_output_dir(spark)
    data_folder.write_data_folder(spark, features_path, output_dir, pairs=pairs_path)
    return data_folder.publish_data_folder(
        spark, features_path, output_dir, clicks=clicks_path
    )


def _open_feature_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.open(
        spark, get_table_path(data_dir, "csv_files"), file_formats.FEATURE_FOLDER
    )
