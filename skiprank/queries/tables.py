"""Loaders for the standard tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skiprank import schemas
from skiprank.model import RankModel
from skiprank.operators.codes import CodeBook
from skiprank.plans.scratch import new_scratch_path
from skiprank.schemas import LONG, STRING, build_schema
from skiprank.sources.models import CURRENT_MODEL, load_model
from skiprank.sources.tables import read_table

SCHEMAS = {
    "lab_catalog": schemas.CATALOG,
    "catalog_revisions": schemas.REVISIONS,
    "sheet_rows": schemas.SHEET_ROWS,
    "csv_files": schemas.DELIVERED_FILES,
    "feature_rows": schemas.FEATURE_ROWS,
    "stored_pairs": schemas.PAIRS,
    "click_log": schemas.CLICK_LOG,
    "query_vocab": schemas.VOCABULARY,
    "code_phrases": schemas.CODE_PHRASES,
    "search_queries": schemas.SEARCH_QUERIES,
    "rank_models": schemas.NAMED_MODELS,
    "documents": build_schema(doc_id=LONG, text=STRING),
    "benchmark": build_schema(item_id=LONG, text=STRING),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def get_table_paths(data_dir: str, *table_names: str) -> list[str]:
    return [get_table_path(data_dir, table_name) for table_name in table_names]


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, get_table_path(data_dir, table_name), SCHEMAS[table_name])


def load_code_book(spark: SparkSession, data_dir: str) -> CodeBook:
    return CodeBook.from_table(load(spark, data_dir, "code_phrases"))


def load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> RankModel:
    return load_model(spark, get_table_path(data_dir, "rank_models"), model_name)


def create_output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "output")
