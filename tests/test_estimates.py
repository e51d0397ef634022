"""Tests that sketch and bootstrap estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skiprank.operators.bootstrap import mean_gain_interval
from skiprank.operators.sketches import heavy_queries
from skiprank.queries import clicks, models, pairs
from skiprank.queries.models_sql import GAIN_PER_QUERY
from tests.support import connect_duckdb, make_df, collect_sorted_tuples


@pytest.fixture(params=["tables", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    features_pdf = (
        connect_duckdb(folder).sql("SELECT DISTINCT * FROM feature_rows").df()
    )
    rows = collect_sorted_tuples(pairs.approx_feature_quantiles(spark, folder))
    assert len({row[:2] for row in rows}) == len(rows) == 9 * 6
    for feature, percent, count, value in rows:
        values = features_pdf[feature]
        assert count == len(values) and (values == value).any()
        assert (
            (values < value).mean() - 0.002
            <= percent / 100
            <= (values <= value).mean() + 0.002
        )


def test_approx_daily_reach_is_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT coalesce(day, 'all'), count(DISTINCT query), count(DISTINCT loinc_num),
            count(DISTINCT (query, loinc_num))
        FROM (SELECT *, logged_at::DATE::VARCHAR AS day FROM click_log) GROUP BY ROLLUP (day)"""
    )
    estimates = {
        p: counts
        for p, *counts in collect_sorted_tuples(
            clicks.approx_daily_reach(spark, folder)
        )
    }
    assert estimates == {
        p: pytest.approx(n, rel=0.05, abs=2) for p, *n in exact.fetchall()
    }


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact = dict(
        connect_duckdb(folder)
        .sql("SELECT query, count(*) FROM click_log GROUP BY 1")
        .fetchall()
    )
    total = sum(exact.values())
    heavy_hitters = collect_sorted_tuples(clicks.approx_heavy_queries(spark, folder))
    assert {row[0] for row in heavy_hitters} >= {
        q for q, count in exact.items() if count >= 0.01 * total
    }
    for query, total_rows, estimate in heavy_hitters:
        assert total_rows == total and exact[query] >= 0.008 * total
        assert abs(estimate - exact[query]) <= 0.001 * total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    query = F.when(row_id % 100 == 0, "heavy").when(row_id % 128 == 1, "light")
    log_df = spark.range(400_000).select(
        query.otherwise(row_id.cast("string")).alias("query")
    )
    assert collect_sorted_tuples(heavy_queries(log_df)) == [
        ("heavy", 400_000, pytest.approx(4000, abs=400))
    ]


def test_confidence_interval_matches_numpy_bootstrap(spark, folder):
    gains = connect_duckdb(folder).sql(GAIN_PER_QUERY).df().gain.to_numpy()
    means = np.random.default_rng(9).choice(gains, (40_000, len(gains))).mean(axis=1)
    bounds = np.percentile(means, [1, 4.5, 95.5, 99])
    (row,) = models.accuracy_gain_interval(spark, folder).collect()
    assert (row.queries, row.mean_gain) == (len(gains), pytest.approx(gains.mean()))
    assert (
        bounds[0] <= row.lower_bound <= bounds[1]
        and bounds[2] <= row.upper_bound <= bounds[3]
    )


@pytest.mark.parametrize(
    ("gains", "expected"),
    [
        ([], (0, None, None, None)),
        ([0.25], (1, 0.25, 0.25, 0.25)),
        ([-1.0, 1.0], (2, 0, -1, 1)),
    ],
)
def test_confidence_interval_handles_small_samples(spark, gains, expected):
    gains_df = make_df(spark, [(gain,) for gain in gains], "gain double")
    assert collect_sorted_tuples(mean_gain_interval(gains_df)) == [expected]
