"""A linear ranking model and its feature scaler, with parameters applied as Spark literals."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.numbers import total, snap_to_zero
from skiprank.plans.sizing import create_local_df
from skiprank.schemas import (
    MODEL,
    SCALER,
    SCORE,
    diff_column,
    diff_name,
    quoted,
    require_columns,
)

# Features with a smaller standard deviation are treated as constant and left unscaled.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature, in order. ``fit`` sets ``documents`` to the row count."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    documents: int | None = field(default=None, compare=False)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute means and population standard deviations, or 0 and 1 for an empty input."""
        names = list(map(quoted, features))
        # Check the range: merging partial aggregates can give a large constant a tiny stddev.
        stddev_exprs = [
            F.when(F.max(name) > F.min(name), F.stddev_pop(name)) for name in names
        ]
        num_documents, means, stddevs = df.agg(
            F.count("*"),
            F.array(*map(F.avg, names)).cast("array<double>"),
            F.array(*stddev_exprs),
        ).first()
        scales = (std if std and std >= _MIN_STDDEV else 1.0 for std in stddevs)
        return cls(
            tuple(features),
            tuple(m or 0.0 for m in means),
            tuple(scales),
            num_documents,
        )

    @classmethod
    def from_rows(cls, rows: Sequence[Row], source_name: str) -> Self:
        """Build a scaler from the rows of its table, in any order."""
        if not rows:
            raise InputError(f"{source_name} has no features")
        if any(row[name] is None for row in rows for name in SCALER.names):
            raise InputError(
                f"{source_name} lacks a feature's name, ordinal, mean or scale"
            )
        if any(row.scale <= 0 for row in rows) or len(
            {row.feature for row in rows}
        ) < len(rows):
            raise InputError(
                f"{source_name} repeats a feature or has a scale that is not positive"
            )
        ordered = sorted(
            (row.ordinal, row.feature, row.mean, row.scale) for row in rows
        )
        _, features, means, scales = zip(*ordered, strict=True)
        return cls(features, means, scales)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace every feature with ``(value - mean) / scale``."""
        require_columns(df, self.features, "the input of the scaler")
        params = zip(self.features, self.means, self.scales, strict=True)
        return df.withColumns(
            {f: (F.col(quoted(f)) - mean) / scale for f, mean, scale in params}
        )

    def scale_differences(self, differences: DataFrame) -> DataFrame:
        """Convert raw feature differences to standardized ones. The means cancel out."""
        params = zip(self.features, self.scales, strict=True)
        scaled = {
            diff_name(f): snap_to_zero(diff_column(f) / scale) for f, scale in params
        }
        return differences.withColumns(scaled)

    def rows(self) -> list[tuple]:
        ordinals = range(1, len(self.features) + 1)
        return list(zip(self.features, ordinals, self.means, self.scales, strict=True))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.rows(), SCALER)


@dataclass(frozen=True)
class RankModel:
    """One weight per standardized feature. There is no intercept, as it cannot affect ranking."""

    scaler: Scaler
    weights: tuple[float, ...]

    @classmethod
    def from_rows(cls, rows: Sequence[Row], source_name: str) -> Self:
        """Build a model from the rows of its table, in any order."""
        scaler = Scaler.from_rows(rows, source_name)
        weights = {row.feature: row.weight for row in rows}
        if None in weights.values():
            raise InputError(f"{source_name} lacks a feature's weight")
        return cls(scaler, tuple(weights[feature] for feature in scaler.features))

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to a document's score."""
        return {
            f: w * (F.col(quoted(f)) - mean) / scale
            for f, _, mean, scale, w in self.rows()
        }

    def score(self) -> Column:
        return total(self.contributions().values())

    def with_score(self, df: DataFrame, name: str = SCORE) -> DataFrame:
        """Score every row, raising an error if the input is missing a model feature."""
        require_columns(df, self.features, "the input of the model")
        return df.withColumn(name, self.score())

    def margin(self) -> Column:
        """Return the preferred document's score minus the other's, from raw feature differences."""
        return total(w * diff_column(f) / scale for f, _, _, scale, w in self.rows())

    def rows(self) -> list[tuple]:
        return [
            (*row, w) for row, w in zip(self.scaler.rows(), self.weights, strict=True)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.rows(), MODEL)
