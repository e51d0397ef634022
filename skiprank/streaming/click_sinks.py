"""Sinks that incrementally aggregate the click stream from each batch's new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.functions.numbers import pairwise_accuracy
from skiprank.model import RankModel
from skiprank.operators.clicks import skip_above_pairs
from skiprank.operators.differences import FeatureLookup
from skiprank.plans.scratch import materialize
from skiprank.schemas import (
    BASELINE_SCORE,
    CLICK_LOG,
    DATE,
    DOUBLE,
    LONG,
    PREFERENCE_COLUMNS,
    PREFERENCE_TYPES,
    STRING,
    UTC_TIME,
    diff_name,
    require_columns,
    build_schema,
)
from skiprank.streaming.click_archive import ClickArchive, ListArchive
from skiprank.streaming.stored_table import StoredTable


class DailyClickRates:
    """Click-through rates by impression date and query. Late rows are counted separately."""

    input_schema = CLICK_LOG

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._archive = ClickArchive(spark, folder)
        schema = build_schema(
            shown_day=DATE,
            query=STRING,
            shown=LONG,
            clicks=LONG,
            click_rate=DOUBLE,
            late_rows=LONG,
        )
        self._table = StoredTable(
            spark, f"{folder}/rates", schema, ["query"], day="shown_day"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("late")
        new_df = self._archive.land(batch_df, batch_id).filter(
            F.col("batch_id") == batch_id
        )
        counts_df = new_df.dropna(subset=["shown_at", "clicked"]).select(
            F.col("shown_at").cast(DATE).alias("shown_day"),
            "query",
            (~is_late).cast(LONG).alias("shown"),
            (~is_late & F.col("clicked")).cast(LONG).alias("clicks"),
            is_late.cast(LONG).alias("late_rows"),
        )
        self._table.upsert(batch_id, self._summed(counts_df), self._summed)

    def result(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _summed(counts_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in ("shown", "clicks", "late_rows")
        )
        daily_df = counts_df.groupBy("shown_day", "query").agg(*agg_exprs)
        return daily_df.withColumn("click_rate", F.try_divide("clicks", "shown"))


class PreferenceVotes:
    """Vote count and latest ``logged_at`` timestamp for each preference pair."""

    input_schema = CLICK_LOG

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._archive = ListArchive(spark, folder)
        schema = build_schema(**PREFERENCE_TYPES, votes=LONG, last_logged_at=UTC_TIME)
        self._table = StoredTable(spark, f"{folder}/votes", schema, PREFERENCE_COLUMNS)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_at = F.greatest("preferred_logged_at", "not_preferred_logged_at")
        votes_df = _get_new_pairs(
            self._archive, batch_df, batch_id, "logged_at"
        ).select(
            *PREFERENCE_COLUMNS,
            F.lit(1).alias("votes"),
            logged_at.alias("last_logged_at"),
        )
        self._table.upsert(batch_id, self._summed(votes_df), self._summed, by_key=True)

    def result(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _summed(votes_df: DataFrame) -> DataFrame:
        return votes_df.groupBy(*PREFERENCE_COLUMNS).agg(
            F.sum("votes").alias("votes"),
            F.max("last_logged_at").alias("last_logged_at"),
        )


class ModelMonitor:
    """Pairwise accuracy of a model and the baseline, by impression date."""

    input_schema = CLICK_LOG

    def __init__(
        self, spark: SparkSession, folder: str, features: DataFrame, model: RankModel
    ):
        self.folder = folder
        self._features, self._model = features, model
        self._needed = list(dict.fromkeys([*model.features, BASELINE_SCORE]))
        require_columns(features, self._needed, "the feature input")
        self._archive = ListArchive(spark, folder)
        # Credits are multiples of 0.5, so their floating-point sums are exact in any order.
        schema = build_schema(
            shown_day=DATE, pairs=LONG, model_credit=DOUBLE, baseline_credit=DOUBLE
        )
        self._table = StoredTable(
            spark, f"{folder}/days", schema, ["shown_day"], day="shown_day"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        shown_day = F.col("preferred_shown_at").cast(DATE)
        pair_count = F.col("pairs")
        preferences_df = (
            _get_new_pairs(self._archive, batch_df, batch_id, "shown_at")
            .filter(shown_day.isNotNull())
            .groupBy(*PREFERENCE_COLUMNS, shown_day.alias("shown_day"))
            .agg(F.count("*").alias("pairs"))
        )
        preferences_df = materialize(preferences_df, "preferences")
        lookup = FeatureLookup.for_batch(self._features, self._needed, preferences_df)
        credits_df = lookup.differences(preferences_df).withColumns(
            {
                "model_credit": pair_count * pairwise_accuracy(self._model.margin()),
                "baseline_credit": pair_count
                * pairwise_accuracy(F.col(diff_name(BASELINE_SCORE))),
            }
        )
        self._table.upsert(batch_id, self._summed(credits_df), self._summed)

    def result(self) -> DataFrame:
        accuracy_cols = (
            (F.col(f"{ranker}_credit") / F.col("pairs")).alias(f"{ranker}_accuracy")
            for ranker in ("model", "baseline")
        )
        return self._table.read().select("shown_day", "pairs", *accuracy_cols)

    @staticmethod
    def _summed(credits_df: DataFrame) -> DataFrame:
        metric_names = "pairs", "model_credit", "baseline_credit"
        return credits_df.groupBy("shown_day").agg(
            *(F.sum(name).alias(name) for name in metric_names)
        )


def _get_new_pairs(
    archive: ListArchive, batch_df: DataFrame, batch_id: int, extra_column: str
) -> DataFrame:
    """Archive the batch and return the preference pairs whose last row arrived in it."""
    pairs_df = skip_above_pairs(
        archive.land(batch_df, batch_id),
        carry=["batch_id", extra_column],
        by_preference=True,
    )
    return pairs_df.filter(
        F.greatest("preferred_batch_id", "not_preferred_batch_id") == batch_id
    )
