"""Samples and splits are correctly sized, unbiased and independent of input order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.operators.sampling import assign_folds, split_holdout, sample_by_position
from skiprank.queries import clicks, pairs
from skiprank.queries.files_sql import EXPORT_RANKED_FILES
from skiprank.queries.pairs_sql import BUILD_DIFFERENCE_DATASET
from tests.support import connect_duckdb, sort_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("count", "tested"), [(0, 0), (1, 1), (5, 1), (15, 3), (637, 128)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, count, tested):
    keys_df = spark.range(count)
    holdout = split_holdout(keys_df)
    assert (holdout.train_size, holdout.test_size) == (count - tested, tested)
    assert keys_df.filter(holdout.is_test).count() == tested


def test_holdout_depends_on_seed_but_not_row_order_or_key_magnitude(spark, any_plan):
    def collect_test_ids(df, seed):
        return {
            row.id for row in df.filter(split_holdout(df, seed=seed).is_test).collect()
        }

    keys_df = spark.range(200_000)
    baseline_ids = collect_test_ids(keys_df, 42)
    assert len(baseline_ids) == 40_000
    assert sum(baseline_ids) / len(baseline_ids) == pytest.approx(100_000, rel=0.02)
    assert (
        collect_test_ids(keys_df.orderBy(F.desc("id")).repartition(3), 42)
        == baseline_ids
    )
    assert len(collect_test_ids(keys_df, 43) & baseline_ids) == pytest.approx(
        8000, rel=0.1
    )


def test_holdout_rejects_out_of_range_fraction(spark):
    with pytest.raises(InputError, match="between 0 and 1"):
        split_holdout(spark.range(3), share=1.5)


@pytest.mark.parametrize("count", [3, 1003])
def test_fold_sizes_differ_by_at_most_one(spark, count):
    keys_df = spark.range(count)
    fold_sizes = Counter(
        row[0] for row in keys_df.select(assign_folds(keys_df)).collect()
    )
    assert [fold_sizes[fold] for fold in range(5)] == [
        len(range(f, count, 5)) for f in range(5)
    ]


def test_train_test_split_keeps_every_pair(spark, odd):
    split_df = pairs.train_test_split(spark, odd)
    stored_pairs = connect_duckdb(odd).sql("FROM stored_pairs").fetchall()
    assert collect_sorted_tuples(split_df.drop("split")) == sort_rows(stored_pairs)
    assert split_df.filter("split = 'test'").count() == math.ceil(len(stored_pairs) / 5)


def test_query_holdout_has_disjoint_train_and_test_queries(spark, odd):
    split_df = pairs.query_holdout_split(spark, odd)
    assignments = collect_sorted_tuples(split_df.select("query", "split").distinct())
    assert len(assignments) == len(dict(assignments))
    assert Counter(split for _, split in assignments)["test"] == math.ceil(
        len(assignments) / 5
    )
    assert [(split_df.count(),)] == connect_duckdb(odd).sql(
        "SELECT count(*) FROM stored_pairs"
    ).fetchall()


def test_both_rows_of_each_usable_pair_share_a_fold(spark, odd):
    rows = collect_sorted_tuples(pairs.cv_folds(spark, odd))
    expected = (
        connect_duckdb(odd)
        .sql(f"SELECT pair_id, label FROM ({BUILD_DIFFERENCE_DATASET})")
        .fetchall()
    )
    assert [row[:2] for row in rows] == sorted(expected)
    fold_sizes = Counter(
        fold for _, fold in {(pair_id, fold) for pair_id, _, fold in rows}
    )
    assert fold_sizes.total() == len(rows) / 2 and sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_sampling_rate_matches_probability_for_each_position(spark):
    num_queries = 4000
    ranked_df = spark.range(30 * num_queries).select(
        F.floor(F.col("id") / 30).cast("string").alias("query"),
        (F.col("id") % 30 + 1).alias("position"),
        F.lit("same").alias("loinc_num"),
    )
    counts = (
        sample_by_position(ranked_df)
        .groupBy("position")
        .agg(F.count_if("sampled"))
        .collect()
    )
    for position, num_sampled in counts:
        p = 0.8 / position if position <= 20 else 0.0
        assert abs(num_sampled - num_queries * p) <= 4 * math.sqrt(
            num_queries * p * (1 - p)
        )


def test_position_weighted_sample_is_drawn_from_baseline_ranking(spark, odd):
    sample_df = clicks.position_weighted_sample(spark, odd)
    ranking = connect_duckdb(odd).sql(
        f"SELECT query, loinc_num, position FROM ({EXPORT_RANKED_FILES})"
    )
    expected = [
        (*row, 0.8 / row[2] if row[2] <= 20 else 0.0) for row in ranking.fetchall()
    ]
    assert collect_sorted_tuples(sample_df.drop("sampled")) == sorted(expected)
    assert sample_df.filter("sampled AND position > 20").isEmpty()
