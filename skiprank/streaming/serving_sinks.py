"""Streaming sinks in which incoming rows replace stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.model import RankModel
from skiprank.operators.clicks import skip_above_pairs
from skiprank.operators.ranking import TOP_K, leaders
from skiprank.plans.groups import first_row_per_group
from skiprank.plans.scratch import materialize
from skiprank.schemas import (
    DELIVERED_FILES,
    DOC_ID,
    DOUBLE,
    FEATURE_TYPES,
    LONG,
    PREFERENCE_TYPES,
    SCORE,
    STRING,
    UTC_TIME,
    build_schema,
)
from skiprank.sources.csv_files import CsvFiles, filter_delivered_files
from skiprank.sources.file_formats import CLICK_FOLDER, parse_click_records
from skiprank.streaming.stored_table import StoredTable

_VERSION_COLUMNS = ["file_name", "modified_at", "file_id"]


class TopResults:
    """Running top-k documents per query. Evicted rows cannot re-enter, so they are not stored."""

    def __init__(
        self, spark: SparkSession, folder: str, model: RankModel, k: int = TOP_K
    ):
        self.folder = folder
        feature_types = {
            name: FEATURE_TYPES.get(name, DOUBLE) for name in model.features
        }
        self.input_schema = build_schema(
            query=STRING, loinc_num=STRING, **feature_types
        )
        self._model, self._k = model, k
        schema = build_schema(
            query=STRING, position=LONG, loinc_num=STRING, ranking_score=DOUBLE
        )
        self._table = StoredTable(spark, f"{folder}/top_results", schema, ["query"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._model.with_score(batch_df).select("query", DOC_ID, SCORE)
        self._table.upsert(batch_id, scored_df, lambda df: leaders(df, self._k))

    def result(self) -> DataFrame:
        return self._table.read()


class NewestFilePairs:
    """Preference pairs from the latest version of each click log file.

    Each file name also has one marker row with no pair, which records its version. The marker
    prevents a late older version from replacing a newer one that had no clicks.
    """

    input_schema = DELIVERED_FILES

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = build_schema(
            file_name=STRING,
            preferred_position=LONG,
            not_preferred_position=LONG,
            file_id=LONG,
            **PREFERENCE_TYPES,
            label=LONG,
            modified_at=UTC_TIME,
        )
        self._table = StoredTable(spark, f"{folder}/pairs", schema, ["file_name"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = filter_delivered_files(batch_df, CLICK_FOLDER)
        versions_df = _get_latest_versions(files_df.select(*_VERSION_COLUMNS))
        records_df = parse_click_records(CsvFiles.from_contents(files_df)).join(
            versions_df, "file_id"
        )
        impressions_df = records_df.select(
            *_VERSION_COLUMNS, "position", "query", DOC_ID, "clicked"
        )
        pairs_df = skip_above_pairs(
            materialize(impressions_df, "shown"),
            "file_id",
            ["file_name", "modified_at"],
        )
        pairs_df = pairs_df.withColumnsRenamed(
            {f"preferred_{name}": name for name in _VERSION_COLUMNS}
        )
        pairs_df = pairs_df.drop(
            *(f"not_preferred_{name}" for name in _VERSION_COLUMNS)
        )
        updates_df = pairs_df.unionByName(versions_df, allowMissingColumns=True)
        self._table.upsert(batch_id, updates_df, self._of_newest_version)

    def result(self) -> DataFrame:
        return self._table.read().filter(F.isnotnull("label")).drop("modified_at")

    @staticmethod
    def _of_newest_version(df: DataFrame) -> DataFrame:
        versions_df = df.filter(F.isnull("label")).select(*_VERSION_COLUMNS)
        return df.join(
            _get_latest_versions(versions_df), _VERSION_COLUMNS, "left_semi"
        ).distinct()


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return first_row_per_group(
        versions_df, ["file_name"], [F.desc("modified_at"), F.desc("file_id")]
    )
