"""Leading eigenvalues and eigenvectors of an integer scatter matrix, using exact arithmetic.

The characteristic polynomial is computed modulo many primes by reduction to Hessenberg form
(Cohen, "A Course in Computational Algebraic Number Theory", 1993), then reconstructed with the
Chinese remainder theorem. Its roots are isolated using only integer arithmetic, and each root's
null space is computed by inverse iteration in high-precision decimals. The primes, roots and null
spaces are distributed across Spark tasks. The number of primes grows with the matrix dimension n,
so the total cost is O(n^4).
"""

import decimal
import math
import pickle
import random
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from skiprank.plans.limits import core_count

# Root precision in bits. Roots that agree in the first 128 bits share a null space.
_ROOT_BITS = 192
_ROOT_TOLERANCE = Fraction(1, 2**128)
_GUARD_DIGITS = 100
_INVERSE_ITERATIONS = 3


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return the ``count`` largest positive eigenvalues, descending, and their unit eigenvectors.

    ``matrix`` must be a symmetric positive semidefinite matrix of Python integers. Eigenvectors are
    returned as rows, and those of a repeated eigenvalue are orthonormal. Each vector's
    largest-magnitude entry is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    while polynomial[-1] == 0:
        polynomial.pop()
    ranks = range(1, min(count, len(polynomial) - 1) + 1)
    roots = _parallel_map(spark, partial(nth_largest_root, polynomial), ranks)
    clusters = []
    for root in roots:
        if not clusters or clusters[-1][-1] - root > root * _ROOT_TOLERANCE:
            clusters.append([])
        clusters[-1].append(root)
    eigenspaces = _parallel_map(
        spark, lambda cluster: null_space(matrix, cluster[0], len(cluster)), clusters
    )
    return roots, np.vstack([np.zeros((0, len(matrix))), *eigenspaces])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(t * I - matrix)``, highest degree first.

    Each coefficient is a sum of principal minors, and in a semidefinite matrix each minor is at
    most the product of its diagonal (Hadamard's inequality). This bound sets the number of primes.
    """
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes, modulus, candidates = [], 1, _large_primes()
    while modulus <= bound:
        primes.append(next(candidates))
        modulus *= primes[-1]
    residues = _parallel_map(
        spark,
        lambda p: _hessenberg_charpoly(_reduce_to_hessenberg(matrix, p), p),
        primes,
    )
    combined = sum(
        remainders.astype(object)
        * (modulus // prime * pow(modulus // prime, -1, prime))
        for prime, remainders in zip(primes, residues, strict=True)
    )
    return list((combined + modulus // 2) % modulus - modulus // 2)


def nth_largest_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Return the ``rank``-th largest root of a monic polynomial, counting multiplicity.

    All roots must be real and positive. Descartes' rule of signs then gives the exact number of
    roots above any point, so bisection can locate a root by rank. Once the root is isolated, only
    the sign of the polynomial itself is needed.
    """
    low = Fraction(0)
    high = Fraction(2 ** abs(polynomial[1]).bit_length())
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while (high - low) * 2**_ROOT_BITS > low:
        mid = (low + high) / 2
        terms = _taylor_terms(polynomial, mid)
        if roots_above_low - roots_above_high == 1:
            roots_above_mid = (
                roots_above_low
                if next(terms) * (-1) ** roots_above_low > 0
                else roots_above_high
            )
        else:
            roots_above_mid = sum(
                a != b for a, b in pairwise(term > 0 for term in terms if term)
            )
        if roots_above_mid >= rank:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return high


def null_space(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """Find ``count`` orthonormal null vectors (rows) of ``matrix - root * I`` by inverse iteration."""
    size = len(matrix)
    trace_ratio = math.ceil(matrix.trace() / root)
    rng = random.Random(0)
    with decimal.localcontext(prec=_GUARD_DIGITS + math.ceil(math.log10(trace_ratio))):
        # Perturb the root so that the shifted matrix is nonsingular even when the root is exact.
        perturbed_root = root * (1 + Fraction(1, 3 * 2**_ROOT_BITS))
        shift = decimal.Decimal(perturbed_root.numerator) / perturbed_root.denominator
        solve = _make_lu_solver(matrix - shift * np.eye(size, dtype=object))
        basis = []
        for _ in range(count):
            vector = np.array([decimal.Decimal(rng.gauss()) for _ in range(size)])
            for _ in range(_INVERSE_ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= (vector @ basis_vector) * basis_vector
                vector /= (vector @ vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return np.array(basis, np.float64)


def _parallel_map(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item on the executors and collect the results in order.

    The items and results scale with the matrix size, not with the dataset size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (i for batch in batches for i in batch["id"].to_pylist()):
            yield pa.record_batch(
                {"id": [index], "value": [pickle.dumps(func(items[index]))]}
            )

    indices = spark.range(
        len(items), numPartitions=max(1, min(len(items), core_count(spark)))
    )
    results = indices.mapInArrow(map_partition, "id long, value binary").collect()
    return [pickle.loads(value) for _, value in sorted(results)]


def _large_primes() -> Iterator[int]:
    """Yield primes in descending order, below 2**31 so a product of two residues fits in int64."""
    divisors = np.arange(3, math.isqrt(2**31) + 1, 2)
    return (
        number for number in range(2**31 - 1, 2**30, -2) if (number % divisors).all()
    )


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return an upper Hessenberg matrix that is similar to ``matrix`` modulo ``prime``."""
    reduced = (matrix % prime).astype(np.int64)
    for row in range(1, len(reduced) - 1):
        nonzero = np.flatnonzero(reduced[row:, row - 1])
        if not len(nonzero):
            continue
        swap = [row, row + nonzero[0]]
        reduced[swap] = reduced[swap[::-1]]
        reduced[:, swap] = reduced[:, swap[::-1]]
        below = slice(row + 1, None)
        factors = (
            reduced[below, row - 1] * pow(int(reduced[row, row - 1]), -1, prime) % prime
        )
        reduced[below] = (reduced[below] - np.outer(factors, reduced[row])) % prime
        reduced[:, row] += (reduced[:, below] * factors % prime).sum(axis=1)
        reduced[:, row] %= prime
    return reduced


def _hessenberg_charpoly(hessenberg: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial of a Hessenberg matrix modulo ``prime``.

    Each leading block's polynomial is derived from those of the smaller blocks by cofactor
    expansion along its last column.
    """
    size = len(hessenberg)
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    block_polys[0, -1] = 1
    subdiagonal_products = np.ones(size, np.int64)
    for col in range(size):
        subdiagonal_products[:col] *= hessenberg[col, col - 1]
        subdiagonal_products %= prime
        weights = (subdiagonal_products * hessenberg[:, col] % prime)[: col + 1, None]
        expansion = (weights * block_polys[: col + 1] % prime).sum(axis=0)
        block_polys[col + 1] = (np.roll(block_polys[col], -1) - expansion) % prime
    return block_polys[-1]


def _taylor_terms(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield integers with the same signs as the polynomial and its derivatives at a dyadic point."""
    bits = point.denominator.bit_length() - 1
    numerator = point.numerator
    terms = [coefficient << bits * i for i, coefficient in enumerate(polynomial)]
    while terms:
        terms = list(accumulate(terms, lambda acc, term: acc * numerator + term))
        yield terms.pop()


def _make_lu_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a decimal matrix in place with partial pivoting and return a reusable solver."""
    size = len(matrix)
    permutation = np.arange(len(matrix))
    for col in range(size):
        swap = [col, col + np.abs(matrix[col:, col]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        trailing = slice(col + 1, None)
        matrix[trailing, col] /= matrix[col, col]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, col], matrix[col, trailing]
        )

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for row in range(size):
            solution[row] -= matrix[row, :row].dot(solution[:row])
        for row in reversed(range(size)):
            solution[row] -= matrix[row, row + 1 :].dot(solution[row + 1 :])
            solution[row] /= matrix[row, row]
        return solution

    return solve
