"""PCA whitening of embeddings: principal components scaled to unit variance, from exact sums.

Vectors are quantised, so their sums and products are integers that accumulate without rounding.
The scatter matrix is therefore independent of row order and partitioning, and loses no precision
when the mean is much larger than the spread. Only that matrix is collected to the driver;
``spectrum`` computes its eigendecomposition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.llm.spectrum import leading_eigenpairs
from skiprank.plans.scratch import materialize

# The driver and each task hold a square matrix of up to this order in memory.
MAX_DIMENSIONS = 4096

# A double represents the sum of 2**13 products of two 20-bit limbs exactly.
_LIMB_BITS, _BLOCK_ROWS = 20, 2**13
# Tasks emit partial sums as digits of this width, leaving headroom for Spark to sum them as longs.
_DIGIT_BITS = 32
# Spark's widest exact numeric type.
_DEVIATION_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Quantiser:
    """Maps each embedding entry c to the integer ``floor(scale * c) + offset``."""

    scale: float = 64
    offset: int = 0

    def vector(self, dimensions: int) -> Column:
        """Quantise the truncated or zero-padded ``embedding``; null if invalid or overflowing."""
        padded = F.concat(
            _embedding_as_doubles(), F.array_repeat(F.lit(0.0), dimensions)
        )
        entries = F.slice(padded, 1, dimensions)
        quantised = F.transform(
            entries, lambda entry: F.floor(entry * self.scale) + self.offset
        )
        return F.when(is_valid_embedding() & ~self.overflows(), quantised)

    def overflows(self) -> Column:
        """Check whether an entry is so large that a difference of two could overflow 64 bits."""
        max_abs = F.greatest(
            F.array_max(_embedding_as_doubles()),
            -F.array_min(_embedding_as_doubles()),
            F.lit(0.0),
        )
        return max_abs * abs(self.scale) + abs(self.offset) >= 2.0**62


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` distinct quantised vectors.

    ``sums`` holds their per-dimension totals. Each row of ``components`` is a unit eigenvector of
    their population covariance (divisor ``count``). ``variances`` are the eigenvalues in descending
    order, and ``explained`` their fractions of the trace. ``identity_error`` is the largest
    absolute difference between the whitened covariance and the identity, over all training vectors.
    """

    quantiser: Quantiser
    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: tuple[float, ...]
    explained: tuple[float, ...]
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls, df: DataFrame, components: int = 16, quantiser: Quantiser = Quantiser()
    ) -> Self:
        """Fit on the ``embedding`` column of all rows; no other column is read.

        Vectors that are null or contain a null or non-finite entry are skipped. The rest are
        zero-padded and deduplicated. Zero-variance directions cannot be scaled and are dropped, so
        there may be fewer components than requested: none for an empty input or a single vector.
        Repeated eigenvalues get an orthonormal basis of their eigenspace. Raises ``InputError`` if
        an entry exceeds 62 bits or a vector is longer than ``MAX_DIMENSIONS``.
        """
        valid_df = df.filter(is_valid_embedding())
        max_length = F.coalesce(F.max(F.size("embedding")), F.lit(0))
        dimensions, overflows = valid_df.agg(
            max_length, F.bool_or(quantiser.overflows())
        ).first()
        if overflows or dimensions > MAX_DIMENSIONS:
            raise InputError(
                f"an embedding exceeds 62 bits an entry or {MAX_DIMENSIONS} entries"
            )
        vectors = valid_df.select(quantiser.vector(dimensions).alias("vector"))
        vectors = materialize(vectors.distinct(), "distinct-vectors")

        moments = exact_moments(vectors, dimensions)
        count, sums = moments[0, 0], moments[0, 1:]
        scatter = count * moments[1:, 1:] - np.outer(sums, sums)
        eigenvalues, eigenvectors = leading_eigenpairs(
            df.sparkSession, scatter, components
        )
        variances = tuple(float(eigenvalue / count**2) for eigenvalue in eigenvalues)
        explained = tuple(
            float(eigenvalue / scatter.trace()) for eigenvalue in eigenvalues
        )
        fitted = cls(quantiser, count, tuple(sums), eigenvectors, variances, explained)
        if not eigenvalues:
            return fitted
        whitened = vectors.select(
            fitted._measures(F.col("vector")).whitened.alias("whitened")
        )
        covariance = _covariance(whitened, len(eigenvalues))
        return replace(
            fitted,
            identity_error=float(np.abs(covariance - np.eye(len(eigenvalues))).max()),
        )

    def with_whitened(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` and ``deviation`` columns.

        The deviation is the squared distance from the mean, times ``count ** 2``. That overflows a
        long on large training sets, so it is an exact decimal, and null only beyond 38 digits.

        All rows are preserved, including duplicates, with no shuffle. Both columns are null for
        embeddings that ``fit`` would skip or reject. Entries beyond the fitted dimensions are
        ignored.
        """
        outputs = self._measures(self.quantiser.vector(len(self.sums)))
        return df.withColumns(
            {name: outputs[name] for name in ("whitened", "deviation")}
        )

    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the quotient and remainder of each dimension's sum divided by ``count``."""
        divmods = [divmod(total, self.count) for total in self.sums]
        return tuple(np.array(divmods, np.int64).reshape(-1, 2).T)

    def _measures(self, vector: Column) -> Column:
        count, (quotient, remainder) = self.count, self._mean()
        fraction = remainder / max(count, 1)
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf(
            f"whitened array<double>, deviation decimal({_DEVIATION_TYPE.precision}, 0)"
        )
        def whiten(vectors: pa.Array) -> pa.Array:
            # Centre in integer arithmetic first, so a large mean costs no floating-point precision.
            centred = _to_matrix(vectors.drop_null(), len(quotient)) - quotient
            offsets = np.arange(len(centred) + 1, dtype=np.int32) * projection.shape[1]
            whitened = pa.ListArray.from_arrays(
                offsets, ((centred - fraction) @ projection).ravel()
            )
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            columns = whitened.take(indices), _sum_squared_deviations(
                centred, count, remainder
            ).take(indices)
            return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

        return whiten(vector)


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-null and all its entries are non-null and finite."""
    # With no match, array_contains returns null rather than false if the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(_embedding_as_doubles(), c)
        for c in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def exact_moments(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the outer products of ``(1, *vector)`` as arbitrary-precision Python integers."""
    matrix_size = dimensions + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = map(_exact_gram_matrix, _blocks(batches, dimensions))
        sums = sum(products, np.zeros((matrix_size, matrix_size), object))
        row, column = np.triu_indices(matrix_size)
        for position, digits in enumerate(
            _split_digits(sums[row, column], _DIGIT_BITS)
        ):
            cells = {"row": row, "column": column, "place": np.full(len(row), position)}
            yield pa.record_batch({**cells, "digit": digits.astype(np.int64)})

    digits = vectors.mapInArrow(
        sum_partition, "row long, column long, place long, digit long"
    )
    digit_sums = digits.groupBy("row", "column", "place").sum("digit").toArrow()
    row, column, position, digit = (values.to_numpy() for values in digit_sums.columns)
    upper = np.zeros((matrix_size, matrix_size), object)
    np.add.at(
        upper,
        (row, column),
        digit.astype(object) << (position * _DIGIT_BITS).astype(object),
    )
    return upper + np.triu(upper, 1).T


def _covariance(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the covariance of double vectors. Requires at least one row and a near-zero mean."""
    matrix_size = dimensions + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = (block.T @ block for block in _blocks(batches, dimensions))
        sums = sum(products, np.zeros((matrix_size, matrix_size)))
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(cells.collect())]).reshape(
        matrix_size, matrix_size
    )
    means = sums / sums[0, 0]
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def _sum_squared_deviations(
    centred: np.ndarray, count: int, remainder: np.ndarray
) -> pa.Array:
    """Return the exact sum of ``(count * centred - remainder) ** 2`` for each row.

    The square is expanded so that the sums across dimensions usually fit in 64 bits.
    """
    max_abs = int(np.abs(centred).max(initial=0))
    if max_abs * max(max_abs, count) * len(remainder) >= 2**63:
        centred = centred.astype(object)
    squares, products = (
        (centred * other).sum(axis=1).astype(object) for other in (centred, remainder)
    )
    sums = count * (count * squares - 2 * products) + sum(
        value**2 for value in remainder.tolist()
    )
    return pa.array(
        np.where(sums < 10**_DEVIATION_TYPE.precision, sums, None).tolist(),
        _DEVIATION_TYPE,
    )


def _embedding_as_doubles() -> Column:
    return F.col("embedding").cast("array<double>")


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of up to ``_BLOCK_ROWS`` rows with a leading column of ones."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = _to_matrix(batch.column(0)[start : start + _BLOCK_ROWS], dimensions)
            yield np.insert(block, 0, 1, axis=1)


def _exact_gram_matrix(block: np.ndarray) -> np.ndarray:
    """Compute ``block.T @ block`` exactly, using fast floating-point products of its limbs."""
    limbs = [limb.astype(np.float64) for limb in _split_digits(block, _LIMB_BITS)]
    return sum(
        (left.T @ right).astype(np.int64).astype(object) << _LIMB_BITS * (i + j)
        for (i, left), (j, right) in product(enumerate(limbs), repeat=2)
    )


def _split_digits(numbers: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield base ``2 ** bits`` digits, least significant first, each with its number's sign."""
    signs = np.sign(numbers)
    remaining = np.abs(numbers)
    while remaining.any():
        yield signs * (remaining & (2**bits - 1))
        remaining = remaining >> bits
