"""Jobs that derive preference pairs from rankings and clicks, and training rows from those pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.jobs.reporting import open_csv_files, quarantine_rows
from skiprank.learning.strengths import fit_strengths
from skiprank.operators.clicks import count_votes, skip_above_pairs
from skiprank.operators.differences import mirror_pairs
from skiprank.operators.votes import tally_votes
from skiprank.plans.scratch import materialize, run_concurrently
from skiprank.schemas import (
    CLICK_LOG,
    DOC_ID,
    DOUBLE,
    FEATURES,
    LONG,
    PREFERENCE_COLUMNS,
    STRING,
    diff_column,
    diff_name,
    build_schema,
)
from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.file_formats import CLICK_FOLDER, parse_click_records
from skiprank.sources.inputs import read_feature_lookup, read_pairs
from skiprank.sources.plain_files import write_csv_in_place
from skiprank.sources.tables import publish_table, read_table, replace_table

TRAINING_SET_SCHEMA = build_schema(
    file_name=STRING,
    preferred_position=LONG,
    not_preferred_position=LONG,
    label=LONG,
    query=STRING,
    **dict.fromkeys(map(diff_name, FEATURES), DOUBLE),
)


def build_preference_pairs(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Convert per-query click log files into the CSV table ``pairs``.

    Each clicked result is preferred over every result skipped above it. Files with no clicks are
    listed in ``files_without_clicks``, and files that cannot be parsed in ``broken_files``.
    """
    click_files = open_csv_files(spark, files, CLICK_FOLDER, output)
    impressions = parse_click_records(click_files).select(
        "file_id", "position", "query", DOC_ID, "clicked"
    )
    impressions = materialize(impressions, "shown")
    pairs = skip_above_pairs(impressions, "file_id")
    run_concurrently(
        spark,
        lambda: _report_files_without_clicks(click_files, impressions, output),
        lambda: write_csv_in_place(
            pairs.select(*PREFERENCE_COLUMNS, "label"), f"{output}/pairs", "pairs"
        ),
    )
    return pairs


def publish_training_set(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Convert click log files and their logged features into plain CSV training rows.

    The CSV files are written directly to the output folder under fixed names, so any tool can read
    them, and a rerun overwrites them. Files without clicks, malformed files and pairs with a missing
    feature are listed under ``_reports``. Returns the rows read back from the output folder.
    """
    click_files = open_csv_files(spark, files, CLICK_FOLDER, f"{output}/_reports")
    write_training_set(click_files, output)
    return read_training_set(spark, output)


def write_training_set(click_files: CsvFiles, output: str) -> None:
    """Write the mirrored, unscaled feature differences of every skip-above pair."""
    feature_values = F.array(*FEATURES).cast("array<double>").alias("values")
    columns = (
        "file_id",
        "file_name",
        "position",
        "query",
        DOC_ID,
        "clicked",
        feature_values,
    )
    impressions = materialize(
        parse_click_records(click_files, "file_name").select(*columns), "shown"
    )
    _report_files_without_clicks(click_files, impressions, f"{output}/_reports")

    differences = F.zip_with(
        "preferred_values", "not_preferred_values", lambda a, b: a - b
    )
    pairs = skip_above_pairs(impressions, "file_id", ["file_name", "values"]).select(
        F.col("preferred_file_name").alias("file_name"),
        "preferred_position",
        "not_preferred_position",
        "query",
        differences.alias("differences"),
    )
    pairs = materialize(pairs, "pairs")
    has_null_feature = F.exists("differences", F.isnull)
    skipped_pairs = pairs.filter(has_null_feature).drop("differences")
    quarantine_rows(
        skipped_pairs, f"{output}/_reports/skipped_pairs", "pairs lack a feature"
    )
    diff_columns = {
        diff_name(feature): F.get("differences", i)
        for i, feature in enumerate(FEATURES)
    }
    training_rows = mirror_pairs(
        pairs.filter(~has_null_feature).withColumns(diff_columns), FEATURES
    )
    write_csv_in_place(
        training_rows.select(*TRAINING_SET_SCHEMA.names), output, "training-rows"
    )


def read_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training rows from all CSV files under the folder."""
    return read_table(spark, folder, TRAINING_SET_SCHEMA).fillna("", ["query"])


def pair_click_log(spark: SparkSession, clicks: str, output: str) -> DataFrame:
    """Convert a click log with multiple result lists per query into the table ``pairs``."""
    return replace_table(
        skip_above_pairs(read_table(spark, clicks, CLICK_LOG)), f"{output}/pairs"
    )


def build_difference_dataset(
    spark: SparkSession, pairs: str, features: str, output: str
) -> DataFrame:
    """Write each preference's mirrored, unscaled feature differences as CSV ``training_rows``.

    Preferences without features go to ``skipped_pairs``, and are counted in ``skipped_queries``
    if their whole query has none. CSV records that fail type casting go to ``rejected_values``.
    """
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    lookup = read_feature_lookup(spark, features)
    matched_pairs, unmatched_pairs = lookup.differences_and_unresolved(preferences)

    def report_skipped() -> None:
        quarantined = quarantine_rows(
            unmatched_pairs, f"{output}/skipped_pairs", "pairs have no features"
        )
        unknown_queries = quarantined.filter(
            F.col("reason") == "unknown_query"
        ).groupBy("query")
        unknown_queries = unknown_queries.agg(F.count("*").alias("pairs"))
        quarantine_rows(
            unknown_queries, f"{output}/skipped_queries", "queries have no features"
        )

    diff_columns = list(map(diff_column, lookup.features))
    training_rows = mirror_pairs(matched_pairs, lookup.features)
    csv_rows = training_rows.select(*diff_columns, "label")
    folder = f"{output}/training_rows"
    run_concurrently(
        spark,
        report_skipped,
        lambda: write_csv_in_place(csv_rows, folder, "training-rows"),
    )
    return training_rows.select("pair_id", "label", "query", *diff_columns)


def clicks_to_training_rows(
    spark: SparkSession, clicks: str, features: str, output: str
) -> DataFrame:
    """Write a click log's distinct preferences, mirrored and with vote counts, to ``training_rows``."""
    click_log = read_table(spark, clicks, CLICK_LOG)
    lookup = read_feature_lookup(spark, features)
    votes = count_votes(skip_above_pairs(click_log, by_preference=True))
    rows = mirror_pairs(lookup.differences(votes), lookup.features)
    rows = rows.select(
        *PREFERENCE_COLUMNS, "label", "votes", *map(diff_column, lookup.features)
    )
    return publish_table(rows, f"{output}/training_rows")


def estimate_strengths(spark: SparkSession, pairs: str, output: str) -> DataFrame:
    """Fit a strength per query and document from pairwise wins and losses, and write ``strengths``.

    Queries whose fit did not converge are listed in ``unsettled_queries``.
    """
    tallies = tally_votes(read_pairs(spark, pairs, f"{output}/rejected_values"))
    strengths = publish_table(fit_strengths(tallies), f"{output}/strengths")
    unconverged = strengths.filter(~F.col("settled")).select("query").distinct()
    quarantine_rows(
        unconverged, f"{output}/unsettled_queries", "queries have unsettled strengths"
    )
    return strengths.drop("settled")


def _report_files_without_clicks(
    click_files: CsvFiles, impressions: DataFrame, output: str
) -> None:
    with_clicks = impressions.filter("clicked").select("file_id").distinct()
    without_clicks = click_files.headers.select("file_id", "file_name").join(
        with_clicks, "file_id", "left_anti"
    )
    quarantine_rows(
        without_clicks, f"{output}/files_without_clicks", "files have no clicks"
    )
