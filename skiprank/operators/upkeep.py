"""Incremental updates to the catalog and the feature store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.functions.labels import slug
from skiprank.functions.text import or_empty
from skiprank.operators.codes import CodeBook
from skiprank.operators.differences import named_documents
from skiprank.operators.features import CandidateLists
from skiprank.operators.ranking import sheet_order
from skiprank.plans.groups import first_row_per_group
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import (
    prepare_lookup_table,
    shuffled,
    prepare_for_skew_join,
    union_all,
)
from skiprank.schemas import (
    BASELINE_SCORE,
    DOC_ID,
    DOCUMENT_COLUMNS,
    FEATURE_ROWS,
    TEXT_FIELDS,
)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each document's latest revision. Safe to reapply to its output plus new revisions."""
    latest_first = [F.desc("revised_at"), F.desc("revision_id")]
    return first_row_per_group(
        revisions.filter(F.isnotnull(DOC_ID)), [DOC_ID], latest_first
    )


def apply_revisions(catalog: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert or delete catalog entries given their latest revisions, and add ``revision_id``."""
    unchanged_rows = catalog.select(*DOCUMENT_COLUMNS).join(
        revisions, DOC_ID, "left_anti"
    )
    upserts = revisions.filter(~F.col("withdrawn")).select(
        *DOCUMENT_COLUMNS, "revision_id"
    )
    return unchanged_rows.unionByName(upserts, allowMissingColumns=True)


def find_stale_lists(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the queries with a candidate that was changed in or removed from the catalog.

    Term weights are fitted per list, so one such candidate invalidates the whole list's features.
    """
    texts = F.array(*map(or_empty, TEXT_FIELDS))
    stored_texts = features.select("query", DOC_ID, texts.alias("stored")).distinct()
    return (
        stored_texts.join(
            shuffled(catalog.select(DOC_ID, texts.alias("current"))), DOC_ID, "left"
        )
        .groupBy("query")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("stored") != F.col("current")).alias("changed"),
            F.count_if(F.isnull("current")).alias("removed"),
        )
        .filter(F.col("changed") + F.col("removed") > 0)
    )


def repair_lists(
    store: DataFrame, pairs: DataFrame, catalog: DataFrame, codebook: CodeBook
) -> DataFrame:
    """Return current features for each query's stored and paired documents found in the catalog.

    ``added`` flags documents that appear only in ``pairs``. A list that gains one, or is stale, is
    fully ``recomputed`` from the catalog text; all other lists keep their stored rows.
    """
    key_cols = ["query", DOC_ID]
    required_keys = store.select(*key_cols, F.lit(False).alias("added")).union(
        named_documents(pairs, ["query"]).withColumn("added", F.lit(True))
    )
    required_keys = required_keys.groupBy(*key_cols).agg(
        F.every("added").alias("added")
    )
    documents = materialize(
        required_keys.join(shuffled(catalog.select(*DOCUMENT_COLUMNS)), DOC_ID),
        "due-lists",
    )
    stale_queries = (
        find_stale_lists(store, catalog)
        .select("query")
        .union(documents.filter("added").select("query"))
    )
    stale_queries = prepare_lookup_table(stale_queries.distinct(), "outdated-lists")

    candidates = documents.join(stale_queries, "query", "left_semi").withColumn(
        "list", F.col("query")
    )
    recomputed_rows = CandidateLists(
        candidates, "list", DOC_ID, codebook
    ).with_features()
    unchanged_rows = (
        store.join(stale_queries, "query", "left_anti")
        .distinct()
        .withColumn("added", F.lit(False))
    )
    return union_all(
        rows.select(
            *FEATURE_ROWS.names,
            "added",
            F.lit(rows is recomputed_rows).alias("recomputed")
        )
        for rows in (unchanged_rows, recomputed_rows)
    )


def deduplicate_documents(features: DataFrame) -> DataFrame:
    """Deduplicate documents within each sheet, keeping the best-ranked row."""
    return first_row_per_group(
        features, ["sheet_id", DOC_ID], sheet_order(BASELINE_SCORE)
    )


def upsert_lists(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert lists into the store by query slug, replacing each matching list in full."""
    updates = materialize(updates.select(*FEATURE_ROWS.names), "fresh-lists")
    updated_slugs = updates.select(slug("query").alias("slug")).distinct()
    unchanged_rows = (
        store.withColumn("slug", slug("query"))
        .join(prepare_for_skew_join(updated_slugs), "slug", "left_anti")
        .select(*FEATURE_ROWS.names, F.lit(False).alias("refreshed"))
        .distinct()
    )
    return unchanged_rows.unionByName(updates.withColumn("refreshed", F.lit(True)))
