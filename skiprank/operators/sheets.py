"""Worksheets stored as a table of raw rows: a query banner, a header row, then document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions import labels
from skiprank.functions.text import text_array
from skiprank.operators.containment import containment_join
from skiprank.plans.groups import GroupKey, first_row_per_group, with_ordinal
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import fits_broadcast, shuffled, prepare_for_skew_join
from skiprank.schemas import DOC_ID, DOCUMENT_COLUMNS

# The query banner, a blank row and the column header.
HEADER_ROWS = 3


def outline(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's ``query``, ``header_row`` and ``status`` ('ok' if it is usable)."""
    first_cell = F.col("first_cell")
    row_no = F.col("row_no")
    status = (
        F.when(F.isnull("query"), "no_query")
        .when(F.isnull("header_row"), "no_header")
        .when(F.col("last_filled_row") == F.col("header_row"), "no_candidates")
        .otherwise("ok")
    )
    return (
        sheet_rows.select("sheet_id", "row_no", _first_cell().alias("first_cell"))
        .groupBy("sheet_id")
        .agg(
            labels.query_from_banner(F.min_by(first_cell, row_no)).alias("query"),
            F.min(F.when(F.lower(first_cell).contains(DOC_ID), row_no)).alias(
                "header_row"
            ),
            F.max(F.when(first_cell != "", row_no)).alias("last_filled_row"),
        )
        .select("sheet_id", "query", "header_row", status.alias("status"))
    )


def find_unusable_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets in an outline that yield no candidates, with the reason."""
    return sheets.filter(F.col("status") != "ok").withColumnRenamed("status", "reason")


def latest_per_slug(sheets: DataFrame) -> DataFrame:
    """Deduplicate usable sheets by query slug (file name), keeping the highest ``sheet_id``."""
    usable_sheets = sheets.filter(F.col("status") == "ok").withColumn(
        "slug", labels.slug("query")
    )
    return first_row_per_group(usable_sheets, ["slug"], [F.desc("sheet_id")]).drop(
        "slug"
    )


def candidates(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Extract documents from the usable ``sheets``. Cells are read by position, not by header."""
    usable_sheets = sheets.filter(F.col("status") == "ok")
    cells = (
        F.get("cells", index).alias(name) for index, name in enumerate(DOCUMENT_COLUMNS)
    )
    return (
        sheet_rows.select("sheet_id", "row_no", "cells")
        .filter(_first_cell() != "")
        .join(usable_sheets, "sheet_id")
        .filter(F.col("row_no") > F.col("header_row"))
        .select("sheet_id", "row_no", "query", *cells)
    )


def audit_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the outline with counts of candidate, dropped, duplicate and ragged data rows."""
    group_key = GroupKey.measure(sheet_rows, "sheet_id")
    sheets = materialize(outline(sheet_rows), "outline")
    is_ragged = F.size("cells") != len(DOCUMENT_COLUMNS)
    rows = sheet_rows.select(
        "sheet_id",
        "row_no",
        F.nullif(_first_cell(), F.lit("")).alias("id"),
        is_ragged.alias("ragged"),
    )
    has_id = F.isnotnull("id")
    count_exprs = {
        "candidates": F.when(has_id, F.col("rows")),
        "dropped_rows": F.when(~has_id, F.col("rows")),
        "repeated_ids": F.when(has_id, F.col("rows") - 1),
        "ragged_rows": F.when(has_id, F.col("ragged")),
    }
    sheet_counts = (
        group_key.join(rows, sheets, "row_no")
        .filter(F.col("row_no") > F.col("header_row"))
        .groupBy("sheet_id", "id")
        .agg(F.count("*").alias("rows"), F.count_if("ragged").alias("ragged"))
        .groupBy("sheet_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
    )
    return (
        sheets.join(sheet_counts, "sheet_id", "left")
        .fillna(0, list(count_exprs))
        .select("sheet_id", "query", "header_row", *count_exprs, "status")
    )


def build_sheets(documents: DataFrame, sheet_id_offset: int = 0) -> DataFrame:
    """Build one sheet per query in ``documents``, listing its distinct candidates in ID order."""
    sheets = materialize(
        _assign_sheet_ids(documents.select("query").distinct(), sheet_id_offset),
        "sheets",
    )
    group_key = GroupKey.measure(documents, "query")
    sheet_documents = group_key.join(
        group_key.gather(documents).distinct(), sheets, DOC_ID
    )
    return _build_sheet_rows(sheets, group_key.with_position(sheet_documents, [DOC_ID]))


def build_shared_pool_sheets(
    queries: DataFrame,
    pool: DataFrame,
    sheet_id_offset: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Build one sheet for each of the distinct ``queries``, all listing the same document ``pool``.

    ``at_most`` is a known upper bound on both row counts, used to number small tables faster.
    """
    sheets = _assign_sheet_ids(queries, sheet_id_offset, at_most)
    sheets, can_broadcast, num_sheets = materialize_with_aggregates(
        sheets, "sheets", fits_broadcast(sheets), F.count("*")
    )
    sheet_ids = F.sequence(
        F.lit(sheet_id_offset + 1).cast("long"), F.lit(sheet_id_offset + num_sheets)
    )
    numbered_documents = with_ordinal(pool, [DOC_ID], "position", at_most)
    numbered_documents = numbered_documents.withColumn("sheet_id", F.explode(sheet_ids))
    sheet_lookup = F.broadcast(sheets) if can_broadcast else shuffled(sheets)
    return _build_sheet_rows(sheets, numbered_documents.join(sheet_lookup, "sheet_id"))


def as_cell_columns(sheet_rows: DataFrame) -> DataFrame:
    """Flatten the ``cells`` array of generated sheet rows into one column per cell."""
    cells = (
        F.get("cells", i).alias(f"cell_{i + 1}") for i in range(len(DOCUMENT_COLUMNS))
    )
    return sheet_rows.select("query", "row_no", "sheet_name", *cells)


def with_covering_sheet(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``covered_by``: the first original sheet whose name contains the row's ``sheet_name``.

    Matching is case-insensitive. ``sheets`` may be raw sheet rows or one row per sheet.
    """
    original_sheets = (
        sheets.filter("original")
        .groupBy(F.lower("sheet_name").alias("_original"))
        .agg(F.min("sheet_id").alias("covered_by"))
    )
    keyed_rows = rows.withColumn("_name", F.lower("sheet_name"))
    names = keyed_rows.select("_name").distinct()
    matches = (
        containment_join(
            original_sheets, "_original", names, "_name", labels.MAX_SHEET_NAME_LENGTH
        )
        .groupBy("_name")
        .agg(F.min("covered_by").alias("covered_by"))
    )
    return keyed_rows.join(prepare_for_skew_join(matches), "_name", "left").drop(
        "_name"
    )


def uncovered_queries(queries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the queries that match no original sheet, with the sheet name each would get."""
    named_queries = queries.withColumn("sheet_name", labels.sheet_name("query"))
    return (
        with_covering_sheet(named_queries, sheet_rows)
        .filter(F.isnull("covered_by"))
        .drop("covered_by")
    )


def merge_decisions(sheet_rows: DataFrame) -> DataFrame:
    """Flag the sheets a merge keeps: all originals, plus added sheets that no original covers."""
    sheets = sheet_rows.groupBy("sheet_id", "sheet_name", "original")
    sheets = materialize(sheets.agg(F.count("*").alias("row_count")), "sheets")
    added_sheets = with_covering_sheet(sheets.filter(~F.col("original")), sheets)
    all_sheets = sheets.filter("original").unionByName(
        added_sheets, allowMissingColumns=True
    )
    return all_sheets.withColumn("kept", F.isnull("covered_by"))


def _first_cell() -> Column:
    return F.get("cells", 0)


def _assign_sheet_ids(
    queries: DataFrame, sheet_id_offset: int, at_most: int | None = None
) -> DataFrame:
    numbered_queries = with_ordinal(queries, ["query"], at_most=at_most)
    return numbered_queries.select(
        "query", (F.col("ordinal") + sheet_id_offset).alias("sheet_id")
    )


def _build_sheet_rows(sheets: DataFrame, numbered_documents: DataFrame) -> DataFrame:
    blank_cells = [F.lit("")] * len(DOCUMENT_COLUMNS)
    header_cells = F.array(
        F.array(labels.format_query_header("query"), *blank_cells[1:]),
        F.array(*blank_cells),
        text_array(DOCUMENT_COLUMNS),
    )
    header_rows = sheets.select(
        "sheet_id", "query", F.posexplode(header_cells).alias("above", "cells")
    )
    data_rows = numbered_documents.select(
        "sheet_id",
        "query",
        F.col("position") + (HEADER_ROWS - 1),
        F.array(*DOCUMENT_COLUMNS),
    )
    return header_rows.union(data_rows).select(
        "sheet_id",
        (F.col("above") + 1).alias("row_no"),
        labels.sheet_name("query").alias("sheet_name"),
        F.lit(False).alias("original"),
        "cells",
        "query",
    )
