"""Any number of named models stored as a DataFrame, to be joined with the rows they score."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.numbers import total
from skiprank.functions.text import text_array
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.schemas import MODEL, diff_column

# Approximate number of models that each task applies to its rows.
MODELS_PER_TILE = 100


@dataclass(frozen=True)
class ModelTable:
    """Models split into the ``count`` that need only ``features`` and the ``refused`` remainder.

    ``vectors`` has one row per usable ``model``: its ordered ``terms``, each with its feature index
    in ``place``, and its ``slopes``, which are weight divided by scale for each of ``features``.
    ``refused`` lists each rejected ``model`` with its ``missing_features``.
    """

    features: tuple[str, ...]
    vectors: DataFrame
    count: int
    refused: DataFrame

    @classmethod
    def of(cls, models: DataFrame, features: Sequence[str]) -> Self:
        """Build from one row per model and feature. Raises ``InputError`` for a malformed model."""
        feature_idx = (
            F.array_position(text_array(features), F.col("feature")) - 1
        ).cast("int")
        term = F.struct(
            "ordinal", "feature", feature_idx.alias("place"), "mean", "scale", "weight"
        )
        is_invalid = F.greatest(*map(F.isnull, ["model", *MODEL.names])) | (
            F.col("scale") <= 0
        )
        grouped = models.groupBy("model").agg(
            F.sort_array(F.collect_list(term)).alias("terms"),
            F.bool_or(is_invalid).alias("unfit"),
        )
        missing = F.array_except("terms.feature", text_array(features))
        has_duplicates = F.size(F.array_distinct("terms.feature")) < F.size("terms")
        malformed = F.min(F.when(F.col("unfit") | has_duplicates, F.struct("model")))
        is_usable = F.size(missing) == 0
        grouped = grouped.withColumn(
            "slopes", F.array(*map(_unscaled_weight, range(len(features))))
        )
        materialized, malformed, count = materialize_with_aggregates(
            grouped, "models", malformed, F.count_if(is_usable)
        )
        if malformed:
            reason = (
                "lacks a value, repeats a feature or has a scale that is not positive"
            )
            raise InputError(f"model {malformed.model!r} {reason}")
        missing_names = F.array_join(missing, ", ").alias("missing_features")
        vectors = materialized.filter(is_usable).select("model", "terms", "slopes")
        return cls(
            tuple(features),
            vectors,
            count,
            materialized.filter(~is_usable).select("model", missing_names),
        )

    @property
    def stripes(self) -> int:
        """The number of partitions to split the models into, so that each task gets only one."""
        return max(1, math.ceil(self.count / MODELS_PER_TILE))

    def margin(self) -> Column:
        """Return the preferred document's score minus the other's, using the row's ``slopes``."""
        return total(
            F.get("slopes", i) * diff_column(f) for i, f in enumerate(self.features)
        )

    @staticmethod
    def score(terms: Column, values: Column) -> Column:
        """Compute a model's score from a document's array of values, ordered as ``features``."""

        def add_term(acc: Column, term: Column) -> Column:
            return (
                acc
                + term.weight * (F.get(values, term.place) - term["mean"]) / term.scale
            )

        return F.aggregate(terms, F.lit(0.0), add_term)


def _unscaled_weight(place: int) -> Column:
    term = F.get(F.filter("terms", lambda term: term.place == place), 0)
    return F.coalesce(F.try_divide(term.weight, term.scale), F.lit(0.0))
