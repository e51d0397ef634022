"""Tests that exact PCA whitening matches reference results, even beyond double precision."""

import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from skiprank.errors import InputError
from skiprank.llm import queries
from skiprank.llm.spectrum import (
    characteristic_polynomial,
    leading_eigenpairs,
    nth_largest_root,
)
from skiprank.llm.whitening import Quantiser, Whitening, exact_moments
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.eye(len(matrix), dtype=object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients


def run_query(spark, rows, folder):
    make_df(spark, rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return queries.whitened_embeddings(spark, str(folder))


def assert_matches_numpy(result_df, vectors, num_components):
    """Compare the result with NumPy PCA. ``vectors`` are the valid embeddings, ordered by ID."""
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    unique_x = np.unique(x, axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(unique_x.T, bias=True))
    variance_ratios = eigvals[::-1][:num_components] / eigvals.sum()
    eigvals = eigvals[::-1][:num_components]
    eigvecs = eigvecs[:, ::-1][:, :num_components]
    expected = (x - unique_x.mean(axis=0)) @ eigvecs / np.sqrt(eigvals)

    pdf = result_df.orderBy("component", "vec_id").toPandas()
    actual = {
        name: pdf[name].to_numpy().reshape(num_components, len(x)).T for name in pdf
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-8)
    np.testing.assert_allclose(
        actual["explained"], np.tile(variance_ratios, (len(x), 1))
    )
    assert (actual["component"] == np.arange(1, num_components + 1)).all()
    assert (
        actual["deviation"].T
        == ((len(unique_x) * x - unique_x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert set(pdf.n) == {len(unique_x)} and pdf.identity_error.max() < 1e-10


@pytest.mark.parametrize(
    "size, limit, filled", [(1, 9, 1), (7, 2, 0.25), (12, 10**15, 1)]
)
def test_characteristic_polynomial_is_exact(spark, size, limit, filled):
    rng = np.random.default_rng(size)
    rows = rng.integers(-limit, limit, (9, size)) * (rng.random((9, size)) < filled)
    scatter = rows.T.astype(object) @ rows.astype(object)
    assert characteristic_polynomial(
        spark, scatter
    ) == reference_characteristic_polynomial(scatter)


def test_nth_largest_root_handles_repeated_close_and_irrational_roots():
    roots = [10**30 + 1, 10**30, 7, 7, 7, 1]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    assert [nth_largest_root(polynomial, rank) for rank in range(1, 7)] == roots
    assert abs((2 - nth_largest_root([1, -4, 2], 2)) ** 2 - 2) < Fraction(1, 10**55)


def test_eigenpairs_are_resolved_beyond_double_precision(spark):
    matrix = np.array([[10**25 + 9, 12], [12, 10**25 + 16]], object)
    eigvals, eigvecs = leading_eigenpairs(spark, matrix, 2)
    assert eigvals == [10**25 + 25, 10**25] and eigvecs.tolist() == [
        [0.6, 0.8],
        [0.8, -0.6],
    ]


def test_moments_are_exact_beyond_64_bits_regardless_of_partitioning(spark):
    rows = np.random.default_rng(1).integers(-(2**62), 2**62, (9000, 3))
    vectors_df = make_df(spark, [(row,) for row in rows.tolist()], "vector array<long>")
    augmented = np.insert(rows, 0, 1, axis=1).astype(object)
    for df in (vectors_df, vectors_df.repartition(5)):
        assert (exact_moments(df, 3) == augmented.T @ augmented).all()


def test_edge_case_rows_match_numpy(spark, tmp_path):
    valid = np.random.default_rng(2).normal(size=(40, 4)).tolist()
    valid = [[*vector, 0.0] for vector in valid + valid[:1] * 30]
    invalid = [None, [1.0, None], [math.nan] * 5, [-math.inf] * 9]
    rows = [(None, valid[3]), *enumerate(valid), (70, [1.0]), (71, []), (71, [])]
    result_df = run_query(spark, rows + list(enumerate(invalid, 100)), tmp_path)
    assert_matches_numpy(
        result_df, [valid[3], *valid, [1, 0, 0, 0, 0], [0] * 5, [0] * 5], 4
    )


def test_whitening_handles_repeated_eigenvalues_and_large_mean(spark):
    vertices = [
        (2.0**50 + sign * axis).tolist() for axis in np.eye(6) for sign in (1, -1)
    ]
    rows = [(n, vector, "clashes", 0) for n, vector in enumerate([*vertices, None])]
    vectors_df = make_df(spark, rows, f"{SCHEMA}, whitened string, vector int")
    model = Whitening.fit(vectors_df, components=4, quantiser=Quantiser(scale=1))
    *whitened, missing = (
        row.whitened for row in model.with_whitened(vectors_df).collect()
    )
    assert (
        missing is None
        and model.explained == (1 / 6,) * 4
        and model.identity_error < 1e-12
    )
    np.testing.assert_allclose(
        np.cov(np.transpose(whitened), bias=True), np.eye(4), atol=1e-12
    )
    assert (
        collect_sorted_tuples(model.with_whitened(vectors_df), "deviation")
        == [(None,)] + [(144,)] * 12
    )


def test_deviations_are_exact_for_large_sample_count(spark):
    count = 10**12 + 1
    sums = (3 * 10**12 + 77, -(10**13) - 5)
    model = Whitening(
        Quantiser(scale=1), count, sums, np.eye(2), (1.0, 1.0), (0.5, 0.5)
    )
    vectors = [[3.0, -10.0], [-40.0, 25.0], [9e6, 1.0], [1e15, 0.0]]
    exact = [
        sum((count * int(x) - s) ** 2 for x, s in zip(v, sums, strict=True))
        for v in vectors
    ]
    expected = [(n, value if value < 10**38 else None) for n, value in enumerate(exact)]
    for size in (2, 4):
        result_df = model.with_whitened(
            make_df(spark, list(enumerate(vectors[:size])), SCHEMA)
        )
        assert (
            collect_sorted_tuples(result_df, "vec_id", "deviation") == expected[:size]
        )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("measure(") == 1
    )


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert (
        collect_sorted_tuples(run_query(spark, list(enumerate(vectors)), tmp_path))
        == []
    )


def test_long_overflow_uses_large_deviation_and_oversized_input_raises(spark, tmp_path):
    result_df = run_query(spark, [(1, [1e12]), (2, [-1e12])], tmp_path)
    assert collect_sorted_tuples(result_df, "deviation", "whitened") == [
        (None, -1.0),
        (None, 1.0),
    ]
    assert (
        collect_sorted_tuples(result_df, "large_deviation")
        == [((128 * 10**12) ** 2,)] * 2
    )
    with pytest.raises(InputError, match="62 bits"):
        Whitening.fit(make_df(spark, [(1, [1e30])], SCHEMA))


def test_whitened_embeddings_query_matches_numpy(spark, tables):
    vectors = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    result_df = queries.whitened_embeddings(spark, tables)
    assert dict(result_df.dtypes)["component"] == "int"
    assert_matches_numpy(result_df, vectors.to_pylist(), 16)
