"""Export rankings, preference pairs and training rows as plain CSV for non-Spark consumers.

    feature_rankings/<slug>.csv          one ranking per file, top result first
    pairs/pairs-00000.csv                query, both documents and label
    differences/differences-00000.csv    query, the nine feature differences and label
    _reports/                            excluded records, as Parquet

Rankings are keyed by file name. When queries share a slug, only the one that sorts last is
published, and the pairs of all those queries are looked up in its ranking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.labels import is_safe_file_name, slug, slug_file_name
from skiprank.functions.numbers import total
from skiprank.functions.text import or_empty
from skiprank.jobs.featurize import RANKING_SCHEMA
from skiprank.jobs.reporting import quarantine_rows
from skiprank.operators.clicks import skip_above_pairs
from skiprank.operators.differences import FeatureLookup, mirror_pairs
from skiprank.operators.ranking import rank
from skiprank.plans.groups import with_group_stats
from skiprank.plans.scratch import materialize, run_concurrently
from skiprank.plans.sizing import prepare_lookup_table
from skiprank.schemas import (
    BASELINE_SCORE,
    CLICK_LOG,
    DOC_ID,
    DOUBLE,
    FEATURES,
    LONG,
    PREFERENCE_TYPES,
    STRING,
    diff_column,
    diff_name,
    build_schema,
)
from skiprank.sources.csv_tables import ORIGIN_COLUMN
from skiprank.sources.inputs import read_feature_rows
from skiprank.sources.plain_files import write_csv_in_place
from skiprank.sources.ranked_files import publish_rankings, read_rankings
from skiprank.sources.tables import read_table

LABELLED_PAIRS_SCHEMA = build_schema(**PREFERENCE_TYPES, label=LONG)
DIFFERENCES_SCHEMA = build_schema(
    query=STRING, **dict.fromkeys(map(diff_name, FEATURES), DOUBLE), label=LONG
)


def publish_data_folder(
    spark: SparkSession,
    features: str,
    output: str,
    pairs: str | None = None,
    clicks: str | None = None,
) -> DataFrame:
    """Publish ``feature_rankings``, ``pairs`` and ``differences`` as plain CSV at fixed paths.

    Preferences come from either stored pairs or a click log. A rerun overwrites the previous run's
    records and leaves other files untouched. Skipped pairs and queries dropped because of a slug
    collision are listed under ``_reports``. Returns a per-slug summary of the output.
    """
    write_data_folder(spark, features, output, pairs, clicks)
    return summarize_data_folder(spark, output)


def write_data_folder(
    spark: SparkSession,
    features: str,
    output: str,
    pairs: str | None = None,
    clicks: str | None = None,
) -> None:
    """Write the outputs of ``publish_data_folder`` without reading them back for a summary."""
    if bool(pairs) == bool(clicks):
        raise InputError("give either stored pairs or a click log")
    reports_dir = f"{output}/_reports"
    feature_rows = read_feature_rows(spark, features)
    preferences = _load_preferences(
        spark, pairs, clicks, f"{reports_dir}/rejected_values"
    )
    collisions = _find_slug_collisions(feature_rows)
    collisions = quarantine_rows(
        collisions, f"{reports_dir}/displaced_queries", "queries share another's slug"
    )
    deduplicated = feature_rows.join(
        prepare_lookup_table(collisions.select("query"), "displaced"),
        "query",
        "left_anti",
    )

    def write_rankings() -> None:
        ranked = rank(deduplicated, position=BASELINE_SCORE).select(
            *RANKING_SCHEMA.names
        )
        publish_rankings(ranked, f"{output}/feature_rankings", slug_file_name("query"))

    def write_differences() -> None:
        pairs_by_slug = preferences.withColumns(
            {"asked": F.col("query"), "query": slug("query")}
        )
        lookup = FeatureLookup.of(deduplicated.withColumn("query", slug("query")))
        matched, unmatched = (
            df.withColumn("query", F.col("asked")).drop("asked")
            for df in lookup.differences_and_unresolved(pairs_by_slug)
        )
        quarantine_rows(
            unmatched, f"{reports_dir}/skipped_pairs", "pairs have no features"
        )
        training_rows = mirror_pairs(matched, FEATURES).select(
            *DIFFERENCES_SCHEMA.names
        )
        write_csv_in_place(training_rows, f"{output}/differences", "differences")

    def write_pairs() -> None:
        write_csv_in_place(preferences, f"{output}/pairs", "pairs")

    run_concurrently(spark, write_rankings, write_pairs, write_differences)


def summarize_data_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return each slug's ranking file, top document and record counts in the three outputs.

    ``diff_total`` is the sum of the slug's absolute feature differences. ``file_name`` is null if
    the slug is not a safe file name.
    """
    slug_col = slug(or_empty("query")).alias("slug")
    row_count = F.count("*")
    abs_diff_sum = total(F.abs(diff_column(feature)) for feature in FEATURES)
    rankings, pairs, differences = run_concurrently(
        spark,
        lambda: read_rankings(spark, f"{path}/feature_rankings", RANKING_SCHEMA[:3]),
        lambda: read_table(spark, f"{path}/pairs", LABELLED_PAIRS_SCHEMA[:1]),
        lambda: read_table(spark, f"{path}/differences", DIFFERENCES_SCHEMA),
    )
    rankings = rankings.groupBy(slug_col).agg(
        F.min(f"{ORIGIN_COLUMN}.file_name").alias("file_name"),
        F.min_by(DOC_ID, f"{ORIGIN_COLUMN}.record_no").alias("top_doc_id"),
        row_count.alias("documents"),
    )
    diff_aggs = row_count.alias("training_rows"), F.sum(abs_diff_sum).alias(
        "diff_total"
    )
    return (
        rankings.join(
            pairs.groupBy(slug_col).agg(row_count.alias("pairs")), "slug", "full"
        )
        .join(differences.groupBy(slug_col).agg(*diff_aggs), "slug", "full")
        .withColumn("file_name", F.when(is_safe_file_name("slug"), F.col("file_name")))
        .fillna(0)
    )


def _load_preferences(
    spark: SparkSession, pairs: str | None, clicks: str | None, rejects_path: str
) -> DataFrame:
    if clicks:
        click_pairs = skip_above_pairs(
            read_table(spark, clicks, CLICK_LOG, rejects=rejects_path)
        )
        return materialize(click_pairs.select(*LABELLED_PAIRS_SCHEMA.names), "pairs")
    stored = read_table(spark, pairs, LABELLED_PAIRS_SCHEMA, ["label"], rejects_path)
    return (
        stored
        if "label" in stored.columns
        else stored.withColumn("label", F.lit(1).cast(LONG))
    )


def _find_slug_collisions(features: DataFrame) -> DataFrame:
    queries = features.select("query").distinct().withColumn("slug", slug("query"))
    with_max_query = with_group_stats(
        queries, ["slug"], "query", {"displaced_by": F.max("query")}
    )
    return with_max_query.filter(F.col("query") != F.col("displaced_by"))
