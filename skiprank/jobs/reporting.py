"""Helpers that quarantine and log the input a job rejects."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.tables import publish_table

log = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, folder: str, description: str) -> DataFrame:
    """Publish rejected rows to ``folder``, and log the row count."""
    observation = Observation()
    published = publish_table(
        df.observe(observation, F.count("*").alias("rows")), folder
    )
    log.info("%d %s, listed in %s", observation.get["rows"], description, folder)
    return published


def open_csv_files(
    spark: SparkSession, path: str, delivery_folder: str, output: str
) -> CsvFiles:
    """Open CSV files, and quarantine those that cannot be parsed in ``broken_files``."""
    files = CsvFiles.open(spark, path, delivery_folder)
    quarantine_rows(files.broken, f"{output}/broken_files", "files have broken quoting")
    return files
