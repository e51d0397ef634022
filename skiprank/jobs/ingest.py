"""Jobs that ingest delivered files and catalog revisions into tables.

``files`` is a directory of CSV files, or a Parquet table with one delivered file per row.
Files with malformed quoting are quarantined in ``broken_files``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.labels import CSV_EXTENSION
from skiprank.jobs.reporting import open_csv_files, quarantine_rows
from skiprank.operators.upkeep import latest_revisions, apply_revisions
from skiprank.schemas import CATALOG, DELIVERED_FILES, DOC_ID, REVISIONS
from skiprank.sources import file_formats as formats
from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.csv_tables import ORIGIN_COLUMN, CsvTable
from skiprank.sources.listing import list_files
from skiprank.sources.snapshots import resolve_current_path, resolve_input
from skiprank.sources.tables import publish_table, read_table


def audit_files(
    spark: SparkSession, files: str, output: str, table: bool = False
) -> DataFrame:
    """Report each delivered file's record count, errors and superseding file in ``audit``.

    Directories are scanned recursively, and subdirectory names determine the expected file type.
    A directory may contain any format, so set ``table`` to read a Parquet table of deliveries.
    """
    if table:
        deliveries = read_table(spark, files, DELIVERED_FILES)
        parsed = CsvFiles.from_contents(
            deliveries.filter(F.col("file_name").endswith(CSV_EXTENSION))
        )
    else:
        deliveries = list_files(spark, files).files
        parsed = CsvFiles.from_folder(spark, files)
    quarantine_rows(
        parsed.broken, f"{output}/broken_files", "files have broken quoting"
    )
    return publish_table(
        formats.audit_deliveries(deliveries, parsed), f"{output}/audit"
    )


def ingest_catalog_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load catalog exports into ``catalog``; records without an id go to ``rejected``."""
    records = formats.parse_catalog_records(
        open_csv_files(spark, files, formats.CATALOG_FOLDER, output)
    )
    quarantine_rows(
        records.filter(F.isnull(DOC_ID)), f"{output}/rejected", "records have no id"
    )
    return publish_table(records.filter(F.isnotnull(DOC_ID)), f"{output}/catalog")


def load_catalog_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Load one catalog export of any size into ``catalog``, allowing unescaped quotes such as 5".

    A quote starts a quoted field only as its first character; ``bare_quotes`` counts the others.
    Records without an id go to ``rejected``, and fields beyond the header to ``rejected_values``.
    """
    if resolve_input(spark, export)[1] != "csv":
        raise InputError(f"input {export} holds no CSV file")
    table = CsvTable.read(spark, export, CATALOG)
    quarantine_rows(
        table.rejects, f"{output}/rejected_values", "records have surplus fields"
    )
    missing_id_rows = table.rows.filter(F.isnull(DOC_ID)).select(
        f"{ORIGIN_COLUMN}.*", *CATALOG.names
    )
    quarantine_rows(missing_id_rows, f"{output}/rejected", "records have no id")
    entries = table.rows.filter(F.isnotnull(DOC_ID)).select(
        *CATALOG.names, f"{ORIGIN_COLUMN}.bare_quotes"
    )
    return publish_table(entries, f"{output}/catalog")


def ingest_click_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load per-query click logs into the typed ``clicks`` table, adding query and position."""
    records = formats.parse_click_records(
        open_csv_files(spark, files, formats.CLICK_FOLDER, output)
    )
    return publish_table(records, f"{output}/clicks")


def ingest_pair_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load preference files into ``pairs``; invalid training records go to ``quarantine``."""
    records = formats.parse_pair_records(
        open_csv_files(spark, files, formats.PAIR_FOLDER, output)
    )
    is_valid = F.col("status") == "ok"
    invalid_records = quarantine_rows(
        records.filter(~is_valid),
        f"{output}/quarantine",
        "records are unfit for training",
    )
    return publish_table(records.filter(is_valid), f"{output}/pairs").union(
        invalid_records
    )


def ingest_feature_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load feature files with varying schemas into the long-format ``feature_values`` table."""
    values = formats.feature_values(
        open_csv_files(spark, files, formats.FEATURE_FOLDER, output)
    )
    return publish_table(values, f"{output}/feature_values")


def upsert_catalog(
    spark: SparkSession, catalog: str, revisions: str, output: str
) -> DataFrame:
    """Merge a revision feed into the stored ``catalog`` table.

    The latest revision of each entry, including deletes, is persisted in ``decisions`` across runs.
    Feeds can therefore arrive out of order, overlap or be replayed.
    """
    entries = read_table(spark, catalog, CATALOG)
    feed = read_table(spark, revisions, REVISIONS)
    quarantine_rows(
        feed.filter(F.isnull(DOC_ID)).distinct(),
        f"{output}/rejected",
        "revisions have no id",
    )
    decisions_path = f"{output}/decisions"
    if resolve_current_path(spark, decisions_path):
        feed = feed.union(read_table(spark, decisions_path, REVISIONS))
    latest = publish_table(latest_revisions(feed), decisions_path)
    return publish_table(apply_revisions(entries, latest), f"{output}/catalog")
