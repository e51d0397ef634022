"""End-to-end pipelines that train and apply a ranker from observed clicks or a catalog alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.functions.draws import DEFAULT_SEED
from skiprank.jobs.featurize import rank_sheets
from skiprank.jobs.stages import Stages
from skiprank.jobs.training import TrainingConfig, train
from skiprank.jobs.worksheets import build_validated_outline, build_expansion
from skiprank.learning.experiments import fit_model
from skiprank.model import RankModel, Scaler
from skiprank.operators.clicks import count_votes, skip_above_pairs
from skiprank.operators.codes import CodeBook
from skiprank.operators.differences import FeatureLookup, mirror_pairs
from skiprank.operators.matching import MAX_MATCHES
from skiprank.operators.query_sets import MAX_QUERIES
from skiprank.operators.ranking import sheet_order
from skiprank.operators.sampling import simulate_clicks
from skiprank.plans.groups import GroupKey
from skiprank.plans.sizing import repartition_if_large
from skiprank.schemas import (
    CATALOG,
    CLICK_LOG,
    DOC_ID,
    FEATURES,
    PREFERENCE_COLUMNS,
    SCORE,
    SHEET_ROWS,
    VOCABULARY,
)
from skiprank.sources.inputs import read_code_book, read_feature_rows, with_pair_ids
from skiprank.sources.tables import publish_table, read_table


def clicks_to_reranked_sheets(
    spark: SparkSession,
    clicks: str,
    features: str,
    sheets: str,
    output: str,
    code_phrases: str | None = None,
    c: float = 1.0,
) -> DataFrame:
    """Train a model on a click log and use it to re-rank the candidates in new worksheets.

    The stages are ``pairs``, ``training_rows``, ``model``, ``sheet_features`` and ``ranking``. A
    rerun with the same inputs and settings resumes from the first incomplete stage.
    """
    click_log = read_table(spark, clicks, CLICK_LOG)
    lookup = FeatureLookup.of(read_feature_rows(spark, features))
    sheet_rows = read_table(spark, sheets, SHEET_ROWS)
    codes = read_code_book(spark, code_phrases)
    stages = Stages(spark, output, [clicks, features, sheets, code_phrases], c=c)

    def train_model() -> RankModel:
        scaler = Scaler.fit(lookup.named_by(pairs).rows, FEATURES)
        scaled = scaler.scale_differences(training_rows.filter(F.col("label") == 1))
        return fit_model(scaler, scaled, c)[0]

    def build_training_rows() -> DataFrame:
        votes = count_votes(
            repartition_if_large(pairs, pairs.count(), *PREFERENCE_COLUMNS)
        )
        return mirror_pairs(lookup.differences(votes), FEATURES)

    pairs = stages.table("pairs", lambda: skip_above_pairs(click_log))
    training_rows = stages.table("training_rows", build_training_rows)
    model = stages.model(train_model)
    featurized = _featurize(stages, sheet_rows, codes, output)
    return stages.table("ranking", lambda: _rerank(featurized, model))


def catalog_to_trained_ranker(
    spark: SparkSession,
    vocabulary: str,
    catalog: str,
    sheets: str,
    output: str,
    code_phrases: str | None = None,
    max_queries: int = MAX_QUERIES,
    max_matches: int = MAX_MATCHES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a ranker from simulated clicks and use it to re-rank the generated sheets.

    The stages are ``sheets``, ``sheet_features``, ``pairs``, ``model`` and ``ranking``. Simulated
    clicks depend only on position, so the model validates the pipeline but does not learn relevance.
    """
    terms = read_table(spark, vocabulary, VOCABULARY)
    entries = read_table(spark, catalog, CATALOG)
    existing_sheets = read_table(spark, sheets, SHEET_ROWS)
    codes = read_code_book(spark, code_phrases)
    params = {"max_queries": max_queries, "max_matches": max_matches, "seed": seed}
    stages = Stages(
        spark, output, [vocabulary, catalog, sheets, code_phrases], **params
    )

    def train_model() -> RankModel:
        result = train(
            pairs, FeatureLookup.of(simulated_clicks), TrainingConfig(seed=seed)
        )
        test_accuracy = F.lit(result.test_accuracy).cast("double")
        cv_scores = result.search.scores(spark).withColumn(
            "test_accuracy", test_accuracy
        )
        publish_table(cv_scores, f"{output}/cv_scores")
        return result.model

    new_sheets = stages.table(
        "sheets",
        lambda: build_expansion(terms, entries, existing_sheets, **params).sheet_rows,
    )
    simulated_clicks = simulate_clicks(
        _featurize(stages, new_sheets, codes, output), seed=seed
    )
    pairs = stages.table(
        "pairs", lambda: with_pair_ids(skip_above_pairs(simulated_clicks, "sheet_id"))
    )
    model = stages.model(train_model)
    simulated_clicks = simulated_clicks.withColumnRenamed("clicked", "flagged")
    return stages.table("ranking", lambda: _rerank(simulated_clicks, model, "flagged"))


def _featurize(
    stages: Stages, sheet_rows: DataFrame, codes: CodeBook, output: str
) -> DataFrame:
    def build_features() -> DataFrame:
        return rank_sheets(
            sheet_rows, build_validated_outline(sheet_rows, output), codes
        )

    return stages.table("sheet_features", build_features)


def _rerank(
    featurized: DataFrame, model: RankModel, *passthrough_cols: str
) -> DataFrame:
    baseline_position = F.col("position").alias("baseline_position")
    scored = model.with_score(featurized).select(
        "sheet_id",
        "row_no",
        "query",
        DOC_ID,
        baseline_position,
        *passthrough_cols,
        SCORE,
    )
    return GroupKey.measure(scored, "sheet_id").with_position(
        scored, sheet_order(SCORE)
    )
