"""Convert preference pairs into feature differences for training a ranking SVM."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.numbers import normalize_negative_zero
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import prepare_lookup_table, shuffled, prepare_for_skew_join
from skiprank.schemas import (
    DOC_ID,
    FEATURES,
    NOT_PREFERRED,
    PREFERRED,
    diff_column,
    diff_name,
    quoted,
    require_columns,
)

SCOPES = ("query", "document")


@dataclass(frozen=True)
class FeatureLookup:
    """Lookup table of ``features``, keyed by document and the ``context`` columns of a pair.

    Both sides of each join are shuffled on a key that includes the document ID, so a skewed query
    is spread across partitions and adaptive query execution (AQE) can split a skewed document.
    """

    rows: DataFrame
    features: tuple[str, ...]
    context: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, scope: str = "query"
    ) -> Self:
        """Build a lookup keyed by query and document, or by document alone in scope 'document'.

        Scope 'document' uses each document's first query in sort order. Rows with a missing value
        are treated as having no features.
        """
        if scope not in SCOPES:
            raise InputError(
                f"the feature scope must be one of {SCOPES}, not {scope!r}"
            )
        require_columns(df, ["query", DOC_ID, *features], "the feature input")
        columns = ["query", DOC_ID, *map(quoted, features)]
        complete_rows = df.select(columns).dropna(subset=columns)
        if scope == "query":
            return cls(complete_rows.distinct(), tuple(features), ("query",))
        first_rows = first_per_document(complete_rows, features).drop(
            "query", "queries"
        )
        return cls(materialize(first_rows, "documents"), tuple(features), ())

    @classmethod
    def for_batch(
        cls, df: DataFrame, features: Sequence[str], pairs: DataFrame
    ) -> Self:
        """Build a lookup for a small batch of pairs.

        If their IDs can be broadcast, ``df`` is filtered without a shuffle.
        """
        doc_keys = prepare_lookup_table(
            named_documents(pairs, ["query"]), "named-documents"
        )
        return cls.of(df.join(doc_keys, doc_keys.columns, "left_semi"), features)

    def named_by(self, pairs: DataFrame) -> Self:
        """Filter the lookup to documents referenced by either side of a pair."""
        doc_keys = named_documents(pairs, self.context)
        return replace(
            self, rows=self.rows.join(shuffled(doc_keys), doc_keys.columns, "left_semi")
        )

    def differences(self, pairs: DataFrame) -> DataFrame:
        """Compute preferred minus non-preferred features for pairs where both documents match."""
        return self._looked_up(pairs, "inner").drop("reason")

    def unresolved(self, pairs: DataFrame) -> DataFrame:
        """Return the unmatched pairs that ``differences`` drops, with a ``reason`` column."""
        return self._skipped(self._looked_up(pairs, "left"), pairs.columns)

    def differences_and_unresolved(
        self, pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the results of ``differences`` and ``unresolved`` from a single lookup."""
        joined = materialize(self._looked_up(pairs, "left"), "looked-up-pairs")
        matched = joined.filter(F.isnull("reason")).drop("reason")
        return matched, self._skipped(joined, pairs.columns)

    def _looked_up(self, pairs: DataFrame, how: str) -> DataFrame:
        feature_cols = (
            F.col(quoted(feature)).cast("double") for feature in self.features
        )
        lookup = self.rows.select(*self.context, DOC_ID, F.lit(True), *feature_cols)
        joined = pairs
        indices = range(len(self.features))
        for side in (PREFERRED, NOT_PREFERRED):
            join_keys = [*self.context, side]
            side_features = lookup.toDF(
                *join_keys, f"has_{side}", *(f"{side}_{i}" for i in indices)
            )
            joined = joined.join(shuffled(side_features), join_keys, how)
        differences = (
            (F.col(f"{PREFERRED}_{i}") - F.col(f"{NOT_PREFERRED}_{i}")).alias(
                diff_name(feature)
            )
            for i, feature in enumerate(self.features)
        )
        preferred_missing, other_missing = (
            F.isnull(f"has_{c}") for c in (PREFERRED, NOT_PREFERRED)
        )
        reason = (
            F.when(preferred_missing & other_missing, "both_unknown")
            .when(preferred_missing, "preferred_unknown")
            .when(other_missing, "not_preferred_unknown")
        )
        return joined.select(*pairs.columns, *differences, reason.alias("reason"))

    def _skipped(self, joined: DataFrame, columns: Sequence[str]) -> DataFrame:
        unmatched = joined.filter(F.isnotnull("reason"))
        reason = F.col("reason")
        if self.context:
            known_queries = (
                self.rows.select("query").distinct().withColumn("_known", F.lit(True))
            )
            unmatched = unmatched.join(
                prepare_for_skew_join(known_queries), "query", "left"
            )
            reason = F.when(F.isnull("_known"), "unknown_query").otherwise(reason)
        return unmatched.select(*columns, reason.alias("reason"))


def first_per_document(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each document's first row in query order, with its query count as ``queries``."""
    features = list(map(quoted, features))
    return (
        df.select(DOC_ID, "query", *features)
        .distinct()
        .groupBy(DOC_ID)
        .agg(
            F.min(F.struct("query", *features)).alias("first"),
            F.count("*").alias("queries"),
        )
        .select(DOC_ID, "first.*", "queries")
        .select(DOC_ID, "query", "queries", *features)
    )


def mirror_pairs(differences: DataFrame, features: Sequence[str]) -> DataFrame:
    """Emit two rows per pair: the original with ``label`` 1 and its negation with ``label`` -1."""
    labelled = differences.withColumn(
        "label", F.explode(F.lit([1, -1]).cast("array<bigint>"))
    )
    signed_diffs = {
        diff_name(f): normalize_negative_zero(F.col("label") * diff_column(f))
        for f in features
    }
    return labelled.withColumns(signed_diffs)


def named_documents(pairs: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    """Return the distinct documents on either side of ``pairs``, with their ``context_cols``."""
    doc_id = F.explode(F.array(PREFERRED, NOT_PREFERRED)).alias(DOC_ID)
    return pairs.select(*context_cols, doc_id).distinct()
