"""An inverted index of the catalog, updated from a stream of revisions.

Postings are bucketed by catalog entry, so a revision touches one file regardless of how many terms
it changes, and sorted by term, so a search reads only the pages containing its terms. Document
frequencies change with every revision and are therefore computed at read time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.filesystem import StoragePath
from skiprank.functions.numbers import idf
from skiprank.functions.text import tokens
from skiprank.operators.codes import CodeBook, combined_text
from skiprank.operators.upkeep import latest_revisions
from skiprank.plans.groups import with_group_stats
from skiprank.plans.sizing import repartition_across_cores
from skiprank.schemas import (
    BOOLEAN,
    DOC_ID,
    LONG,
    REVISIONS,
    STRING,
    UTC_TIME,
    build_schema,
)
from skiprank.streaming.stored_table import StoredTable

_VERSION_TYPES = {"revised_at": UTC_TIME, "revision_id": LONG}
_POSTINGS_SCHEMA = build_schema(
    term=STRING, loinc_num=STRING, **_VERSION_TYPES, withdrawn=BOOLEAN, tf=LONG
)
_INITIAL_BATCH_ID = -1
_INITIALIZED_MARKER = "_catalog_indexed"


class CatalogIndex:
    """Maintains an ``index`` table of postings and a ``rejected`` table of revisions without an id.

    Each entry also has a sentinel row with a null term that records its latest revision. For a
    withdrawn entry it acts as a tombstone, preventing a stale revision from restoring the entry.
    """

    input_schema = REVISIONS

    def __init__(self, spark: SparkSession, folder: str, code_book: CodeBook):
        self.folder = folder
        self._codes = code_book
        self._started = StoragePath(spark, f"{folder}/{_INITIALIZED_MARKER}")
        self._index = _open_index_table(spark, folder)
        self._rejected = StoredTable(
            spark, f"{folder}/rejected", REVISIONS, ["revision_id"]
        )

    def start_from(self, catalog_df: DataFrame) -> None:
        """Bootstrap the index from the unrevised catalog, unless it is already initialized."""
        if self._started.exists():
            return
        defaults = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _VERSION_TYPES.items()
        }
        defaults["withdrawn"] = F.lit(False)
        entries_df = repartition_across_cores(catalog_df, DOC_ID).withColumns(defaults)
        self._index.upsert(
            _INITIAL_BATCH_ID, self._postings(entries_df), lambda postings: postings
        )
        self._started.create()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rejected.upsert(
            batch_id, batch_df.filter(F.isnull(DOC_ID)), lambda df: df.distinct()
        )
        self._index.upsert(
            batch_id,
            self._postings(latest_revisions(batch_df)),
            _filter_latest_revision,
        )

    def result(self, terms: Sequence[str] | None = None) -> DataFrame:
        """Return postings with ``tf``, ``df`` and ``idf``, optionally filtered to ``terms``."""
        index_df, term = self._index.read(), F.col("term")
        postings = index_df.filter(
            term.isNotNull() if terms is None else term.isin(*terms)
        )
        postings = postings.select("term", DOC_ID, "tf")
        frequencies_df = with_group_stats(
            postings, ["term"], DOC_ID, {"df": F.count("*")}
        )
        return frequencies_df.withColumn(
            "idf", idf("df", F.lit(_count_active_entries(index_df)))
        )

    def _postings(self, entries_df: DataFrame) -> DataFrame:
        entry_tokens = tokens(F.when(~F.col("withdrawn"), combined_text()))
        term = F.explode(F.array_append(entry_tokens, F.lit(None).cast(STRING))).alias(
            "term"
        )
        terms_df = self._codes.spell_out(entries_df).select(
            term, DOC_ID, *_VERSION_TYPES, "withdrawn"
        )
        return terms_df.groupBy(*terms_df.columns).agg(F.count("term").alias("tf"))


def load_postings(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return a ``CatalogIndex``'s postings (``doc_id``, ``term``, ``tf``) and active entry count."""
    if not StoragePath(spark, f"{folder}/{_INITIALIZED_MARKER}").exists():
        raise InputError(f"input {folder} holds no finished index of a catalog")
    index_df = _open_index_table(spark, folder).read()
    postings = index_df.filter(F.isnotnull("term")).select(
        F.col(DOC_ID).alias("doc_id"), "term", "tf"
    )
    return postings, _count_active_entries(index_df)


def _open_index_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/index", _POSTINGS_SCHEMA, [DOC_ID], order=["term"]
    )


def _count_active_entries(index_df: DataFrame) -> int:
    return index_df.filter(F.isnull("term") & ~F.col("withdrawn")).count()


def _filter_latest_revision(postings: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy(DOC_ID).orderBy(
        *map(F.desc_nulls_last, _VERSION_TYPES)
    )
    ranked_df = postings.withColumn("_age", F.rank().over(latest_first))
    return ranked_df.filter(F.col("_age") == 1).drop("_age").distinct()
