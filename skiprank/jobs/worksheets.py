"""Jobs that build, merge and ingest candidate worksheets."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.functions.draws import DEFAULT_SEED
from skiprank.jobs.reporting import quarantine_rows
from skiprank.operators import matching
from skiprank.operators import sheets as worksheets
from skiprank.operators.matching import MAX_MATCHES, SPELLED_OUT_SPECIMENS, SpecimenRule
from skiprank.operators.query_sets import MAX_QUERIES, Vocabulary, count_by_last_word
from skiprank.plans.scratch import (
    materialize,
    materialize_with_aggregates,
    run_concurrently,
)
from skiprank.plans.sizing import prepare_for_skew_join
from skiprank.schemas import (
    CATALOG,
    DOCUMENT_COLUMNS,
    DOCUMENT_TYPES,
    SHEET_ROWS,
    STRING,
    VOCABULARY,
    conform_to_schema,
    build_schema,
)
from skiprank.sources.inputs import read_features
from skiprank.sources.tables import publish_table, read_table, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpansionResult:
    """The sampled queries, the size of their candidate pool, and the rows of the new sheets."""

    chosen: DataFrame
    pool_size: int
    sheet_rows: DataFrame


def build_expansion(
    vocabulary: DataFrame,
    catalog: DataFrame,
    sheet_rows: DataFrame,
    max_queries: int,
    max_matches: int,
    seed: int,
    shared_pool: bool = True,
    rule: SpecimenRule = SPELLED_OUT_SPECIMENS,
) -> ExpansionResult:
    """Sample queries and their matching entries, and build sheets for queries with no original sheet."""
    queries = Vocabulary(vocabulary).choose(max_queries, seed)
    queries, query_count = materialize_with_aggregates(
        queries, "chosen-queries", F.count("*")
    )

    def sample_entries() -> tuple[DataFrame, DataFrame, int]:
        matches = matching.cap(
            matching.match(queries, catalog, rule), "query", max_matches, seed
        )
        matches = materialize(
            matches.select("query", *DOCUMENT_COLUMNS), "drawn-entries"
        )
        return matches, *materialize_with_aggregates(
            matches.drop("query").distinct(), "pool", F.count("*")
        )

    def find_new_queries() -> DataFrame:
        return materialize(
            worksheets.uncovered_queries(queries, sheet_rows).select("query"), "new"
        )

    (matches, pool, pool_size), new_queries, max_sheet_id = run_concurrently(
        queries.sparkSession,
        sample_entries,
        find_new_queries,
        lambda: sheet_rows.agg(F.max("sheet_id")).first()[0] or 0,
    )
    if shared_pool:
        new_sheets = worksheets.build_shared_pool_sheets(
            new_queries, pool, max_sheet_id, max(query_count, pool_size)
        )
    else:
        new_sheets = worksheets.build_sheets(
            matches.join(new_queries, "query", "left_semi"), max_sheet_id
        )
    return ExpansionResult(queries, pool_size, new_sheets)


def expand_dataset(
    spark: SparkSession,
    vocabulary: str,
    catalog: str,
    sheets: str,
    output: str,
    max_queries: int = MAX_QUERIES,
    max_matches: int = MAX_MATCHES,
    seed: int = DEFAULT_SEED,
    shared_pool: bool = True,
    specimen_filter: bool = True,
) -> DataFrame:
    """Expand the query set from a vocabulary, and write ``sheets`` for the new queries.

    With a shared pool, every sheet lists the entries sampled for all queries, so that it contains
    both relevant and irrelevant candidates; otherwise it lists only its own query's entries. The
    specimen filter keeps only entries whose system field names a specimen in full. ``report``
    counts the sampled queries by last word.
    """
    expansion = build_expansion(
        read_table(spark, vocabulary, VOCABULARY),
        read_table(spark, catalog, CATALOG),
        read_table(spark, sheets, SHEET_ROWS),
        max_queries,
        max_matches,
        seed,
        shared_pool,
        SPELLED_OUT_SPECIMENS if specimen_filter else SpecimenRule(required_words=None),
    )
    report = count_by_last_word(expansion.chosen)
    report = report.withColumn("pool_size", F.lit(expansion.pool_size).cast("long"))
    log.info("the pool holds %d entries", expansion.pool_size)
    _, published = run_concurrently(
        spark,
        lambda: replace_table(report, f"{output}/report"),
        lambda: replace_table(expansion.sheet_rows, f"{output}/sheets"),
    )
    return published


def lay_out_sheets(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Write each stored query's candidates to ``sheets``, for review or to recompute features."""
    schema = build_schema(query=STRING, **DOCUMENT_TYPES)
    documents = conform_to_schema(
        read_features(spark, features), schema, f"input {features}"
    )
    return replace_table(worksheets.build_sheets(documents), f"{output}/sheets")


def merge_workbooks(
    spark: SparkSession, sheets: str, output: str, more_sheets: str | None = None
) -> DataFrame:
    """Write the original sheets, and any added sheets they do not already cover, to ``sheets``.

    ``more_sheets``, such as the output of an expansion, adds the sheets whose ids are not in the
    first input. Returns ``decisions``, which records whether each sheet was kept.
    """
    sheet_rows = read_table(spark, sheets, SHEET_ROWS)
    if more_sheets:
        existing_ids = prepare_for_skew_join(sheet_rows.select("sheet_id").distinct())
        extra_rows = read_table(spark, more_sheets, SHEET_ROWS)
        sheet_rows = sheet_rows.union(
            extra_rows.join(existing_ids, "sheet_id", "left_anti")
        )
    decisions = publish_table(
        worksheets.merge_decisions(sheet_rows), f"{output}/decisions"
    )
    dropped_sheets = decisions.filter(~F.col("kept"))
    publish_table(
        sheet_rows.join(dropped_sheets, "sheet_id", "left_anti"), f"{output}/sheets"
    )
    return decisions


def ingest_sheets(spark: SparkSession, sheets: str, output: str) -> DataFrame:
    """Parse raw sheet rows into ``candidates``; invalid sheets go to ``rejected_sheets``."""
    sheet_rows = read_table(spark, sheets, SHEET_ROWS)
    candidates = worksheets.candidates(
        sheet_rows, build_validated_outline(sheet_rows, output)
    )
    return replace_table(candidates, f"{output}/candidates")


def build_validated_outline(sheet_rows: DataFrame, output: str) -> DataFrame:
    """Build the sheet outline, and quarantine invalid sheets with their rejection reason."""
    outline = materialize(worksheets.outline(sheet_rows), "outline")
    quarantine_rows(
        worksheets.find_unusable_sheets(outline),
        f"{output}/rejected_sheets",
        "sheets are unusable",
    )
    return outline
