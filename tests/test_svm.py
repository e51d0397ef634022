"""Check each SVM fit against a bound from an independent solver, using rows built by DuckDB."""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors

from skiprank import queries
from skiprank.errors import InputError
from skiprank.jobs import training as jobs
from skiprank.learning.hinge import HingeOptimizer, compute_trial_sums
from skiprank.learning.svm import FitSpec, training_set
from skiprank.queries import shared_sql, streams, training
from skiprank.queries.pairs_sql import (
    FIRST_ROW_PER_DOCUMENT,
    SCALED_DIFFERENCES,
    SCALER_STATS,
)
from skiprank.queries.tables import get_table_paths, load_saved_model
from skiprank.schemas import DOUBLE, FEATURES, PAIRS, STRING, diff_name, build_schema
from skiprank.sources.models import load_model
from tests.support import connect_duckdb, published, collect_sorted_tuples, write_table
from tests.svm_bounds import accuracy, assert_near_minimum, lower_bound, objective

DIFF_COLUMNS = [diff_name(feature) for feature in FEATURES]
TWO_FEATURES_SCHEMA = build_schema(
    query=STRING, loinc_num=STRING, good=DOUBLE, noise=DOUBLE
)


def run_descent(x, cost):
    optimizer = HingeOptimizer(cost, np.zeros(x.shape[1]))
    while not optimizer.done:
        optimizer.advance(compute_trial_sums(x, np.ones(len(x)), optimizer.trials))
    assert optimizer.proved
    return optimizer


def load_training_rows(folder):
    join_sql = f"FROM ({SCALED_DIFFERENCES}) d JOIN stored_pairs USING (pair_id) WHERE d.label = 1"
    return connect_duckdb(folder).sql(join_sql).df()


def load_scaled_rows(spark, folder, pairs_relation):
    rows = connect_duckdb(folder).sql(
        f"""WITH {shared_sql.LOG_PAIRS_CTES}, {shared_sql.STORED_FEATURES_CTES}
        SELECT p.*, {shared_sql.MIRRORED_DIFFERENCES}
        FROM {shared_sql.pair_features_join_sql(pairs_relation)}, {shared_sql.SIGN_VALUES} WHERE sign = 1"""
    )
    rows = rows.df()
    return (
        rows,
        rows[DIFF_COLUMNS].to_numpy() / load_saved_model(spark, folder).scaler.scales,
    )


def extract_weights(fit):
    return fit.set_index("feature").weight.reindex(FEATURES, fill_value=0.0).to_numpy()


def get_training_input_paths(folder):
    return get_table_paths(folder, "stored_pairs", "feature_rows")


@pytest.mark.parametrize(
    ("cost", "weights"), [(0.1, [0.2, 0.1, 0]), (200, [0.4, 0.2, 0])]
)
def test_single_pair_fit_matches_analytic_optimum(cost, weights):
    optimizer = run_descent(np.array([[2.0, 1.0, 0.0]]), cost)
    assert (
        optimizer.weights == pytest.approx(weights, abs=0.02)
        and optimizer.weights[2] == 0
    )


@given(
    st.integers(0, 2**32),
    st.integers(0, 200),
    st.floats(-2, 9),
    st.sampled_from([0, 0.1, 3]),
)
@hypothesis_settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_converges_on_separable_collinear_and_badly_scaled_rows(
    seed, num_rows, log_cost, noise
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(num_rows, 6)).round(1) * 10 ** rng.uniform(-2, 2, 6)
    x[:, 1] = x[:, 0]
    x *= np.sign(x @ rng.normal(size=6) + noise * rng.normal(size=num_rows))[:, None]
    optimizer = run_descent(x, 10**log_cost)
    assert optimizer.objective == pytest.approx(
        objective(x, optimizer.weights, 10**log_cost)
    )
    assert optimizer.lower_bound <= optimizer.objective * (1 + 1e-9)


def test_converges_on_collinear_features_at_trillion_pair_scale():
    x = np.outer([1, 1, 1, 1, -1], np.random.default_rng(0).normal(size=9))
    assert run_descent(x, 2e14).objective == pytest.approx(2 * 2e14, rel=0.002)


def test_fit_is_at_least_as_good_as_mllib(spark, odd):
    x = load_training_rows(odd)[DIFF_COLUMNS].to_numpy()
    mirrored_rows = [
        (label, Vectors.dense(row * (2 * label - 1)))
        for row in x
        for label in (1.0, 0.0)
    ]
    svc = LinearSVC(
        regParam=1 / (2 * len(x)), fitIntercept=False, standardization=False
    )
    training_df = spark.createDataFrame(mirrored_rows, ["label", "features"]).coalesce(
        1
    )
    mllib_model = svc.setMaxIter(30).fit(training_df)
    optimizer = run_descent(x, 2.0)
    mllib_objective = objective(x, mllib_model.coefficients.toArray(), 2.0)
    assert (
        optimizer.lower_bound <= mllib_objective
        and optimizer.objective <= 1.002 * mllib_objective
    )


@pytest.mark.parametrize("folder", ["tables", "odd"])
def test_fit_on_all_pairs_is_near_optimal(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    fit = jobs.fit_ranker(
        spark, *get_training_input_paths(folder), str(tmp_path)
    ).toPandas()
    x = load_training_rows(folder)[DIFF_COLUMNS].to_numpy()
    assert_near_minimum(x, extract_weights(fit), 2.0, fit.objective)
    assert set(fit.training_rows) == {2 * len(x)}
    assert extract_weights(fit)[FEATURES.index("property_similarity")] == 0
    scaler_stats = connect_duckdb(folder).sql(SCALER_STATS).df().sort_values("ordinal")
    np.testing.assert_allclose(fit[["mean", "scale"]], scaler_stats[["mean", "scale"]])
    assert load_model(spark, f"{tmp_path}/model").weights == tuple(fit.weight)


def test_fit_is_unchanged_after_cache_eviction(spark, odd):
    training_df = spark.createDataFrame(
        pa.Table.from_pandas(load_training_rows(odd)[DIFF_COLUMNS])
    )
    with training_set(training_df, FEATURES) as dataset:
        (before,) = dataset.fit([FitSpec()])
        spark.catalog.clearCache()
        (after,) = dataset.fit([FitSpec()])
    assert after.weights == pytest.approx(before.weights)


def test_grid_search_is_reproducible_from_its_outputs(spark, odd, tmp_path):
    scores = jobs.choose_c(
        spark, *get_training_input_paths(odd), str(tmp_path)
    ).toPandas()
    rows = load_training_rows(odd).merge(
        published(spark, tmp_path / "folds").toPandas()
    )
    x = rows[DIFF_COLUMNS].to_numpy()
    fits = published(spark, tmp_path / "fold_weights").toPandas().groupby(["c", "fold"])
    assert len(scores) == 20 and set(scores.total_rows) == {2 * len(x)}
    for score in scores.itertuples():
        weights = extract_weights(fits.get_group((score.c, score.fold)))
        is_held_out = rows.fold == score.fold
        assert_near_minimum(x[~is_held_out], weights, 2 * score.c, score.objective)
        assert score.held_out_rows == 2 * is_held_out.sum()
        assert score.accuracy == pytest.approx(accuracy(x[is_held_out], weights))
    mean_accuracies = scores.groupby("c").accuracy.mean()
    assert list(scores.mean_accuracy) == pytest.approx(list(mean_accuracies[scores.c]))
    assert list(scores.c[scores.best]) == [mean_accuracies.round(12).idxmax()] * 5
    refit_weights = np.array(load_model(spark, f"{tmp_path}/model").weights)
    assert_near_minimum(x, refit_weights, 2 * mean_accuracies.round(12).idxmax())


def test_each_ablation_is_optimal_on_remaining_features(spark, odd, tmp_path):
    scores = jobs.ablate_fields(
        spark, *get_training_input_paths(odd), str(tmp_path)
    ).toPandas()
    fits = published(spark, tmp_path / "weights").toPandas().groupby("left_out")
    x = load_training_rows(odd)[DIFF_COLUMNS].to_numpy()
    assert list(scores.features) == [9, 7, 7, 7, 7, 8]
    for score in scores.itertuples():
        feature_mask = np.array([score.left_out not in feature for feature in FEATURES])
        weights = extract_weights(fits.get_group(score.left_out))
        assert not weights[~feature_mask].any()
        assert_near_minimum(x * feature_mask, weights, 2.0, score.objective)
        assert score.accuracy == pytest.approx(accuracy(x, weights))


def test_fits_one_model_per_specimen(spark, any_plan, odd):
    fits = training.ranksvm_per_specimen(spark, odd).toPandas().groupby("specimen")
    rows = load_training_rows(odd)
    rows_by_specimen = rows.groupby(
        rows["query"].map(lambda query: ["", *query.lower().split()][-1])
    )
    assert set(fits.groups) == set(rows_by_specimen.groups) and "" in fits.groups
    for specimen, fit in fits:
        x = rows_by_specimen.get_group(specimen)[DIFF_COLUMNS].to_numpy()
        assert list(fit.training_rows) == [2 * len(x)] * 9
        assert_near_minimum(x, extract_weights(fit), 2.0, fit.objective)
        assert not extract_weights(fit)[~x.any(axis=0)].any()


def test_debiased_fit_upweights_lower_ranked_clicks(spark, odd):
    fit = training.ranksvm_debiased_clicks(spark, odd).toPandas()
    rows, x = load_scaled_rows(spark, odd, "log_pairs")
    costs = 2 * np.minimum(rows.preferred_position.to_numpy(), 20) / 0.8
    assert set(fit.pairs) == {len(x)}
    assert_near_minimum(x, extract_weights(fit), costs, fit.objective)


def test_weekly_backtest_trains_on_preceding_weeks(spark, odd):
    fits = training.ranksvm_weekly_backtest(spark, odd).toPandas().groupby("week_start")
    rows, x = load_scaled_rows(
        spark, odd, "(FROM log_pairs WHERE shown_at IS NOT NULL)"
    )
    weeks = np.array([ts.date() - timedelta(days=ts.weekday()) for ts in rows.shown_at])
    assert sorted(fits.groups) == sorted(set(weeks))[1:]
    for week, fit in fits:
        x_train = x[weeks < week]
        x_test = x[weeks == week]
        weights = extract_weights(fit)
        assert (set(fit.train_pairs), set(fit.test_pairs)) == (
            {len(x_train)},
            {len(x_test)},
        )
        assert_near_minimum(x_train, weights, 2.0, fit.objective)
        assert list(fit.test_accuracy) == pytest.approx(
            [accuracy(x_test, weights, 1e-9)] * 9
        )


def test_online_ranker_reaches_near_minimum_hinge_loss(spark, odd):
    fit = streams.stream_online_ranker(spark, odd).toPandas()
    _, x = load_scaled_rows(spark, odd, "stored_pairs")
    mean_hinge = np.maximum(0, 1 - x @ extract_weights(fit)).mean()
    assert set(fit.pairs) == {len(x)} and fit.mean_hinge[0] == pytest.approx(mean_hinge)
    assert mean_hinge <= lower_bound(x, 1e4) / (1e4 * len(x)) + 0.02


def test_training_uses_one_row_per_document_without_test_set_leakage(
    spark, odd, tmp_path
):
    fit = jobs.train_ranker(
        spark, *get_training_input_paths(odd), str(tmp_path)
    ).toPandas()
    assert list(fit.weight) == sorted(fit.weight, reverse=True)
    model = load_model(spark, f"{tmp_path}/model")
    weights = np.array(model.weights)
    assert list(weights) == list(extract_weights(fit))

    pairs = connect_duckdb(odd).sql("FROM stored_pairs").df().set_index("pair_id")
    documents = (
        connect_duckdb(odd)
        .sql(FIRST_ROW_PER_DOCUMENT)
        .df()
        .set_index("loinc_num")[list(FEATURES)]
    )
    assert (fit.test_pairs[0], fit.train_pairs[0]) == (
        math.ceil(len(pairs) / 5),
        len(pairs) * 4 // 5,
    )
    split_by_pair_id = dict(
        collect_sorted_tuples(
            queries.pairs.train_test_split(spark, odd), "pair_id", "split"
        )
    )
    is_train = pairs.index.map(split_by_pair_id) == "train"
    train_doc_ids = {
        *pairs[is_train].preferred_doc_id,
        *pairs[is_train].not_preferred_doc_id,
    }
    np.testing.assert_allclose(
        model.scaler.means, documents[documents.index.isin(train_doc_ids)].mean()
    )

    pair_features = (
        documents.reindex(pairs[doc_id_column]).to_numpy()
        for doc_id_column in PAIRS.names[2:]
    )
    x = (np.subtract(*pair_features) / model.scaler.scales).round(12)
    has_features = ~np.isnan(x).any(axis=1)
    training_df = published(spark, tmp_path / "training_rows")
    expected = [
        (i, label)
        for i in sorted(pairs.index[is_train & has_features])
        for label in (-1, 1)
    ]
    assert collect_sorted_tuples(training_df, "pair_id", "label") == expected
    assert collect_sorted_tuples(training_df.groupBy("fold").sum("label")) == [
        (f, 0) for f in range(5)
    ]
    assert_near_minimum(x[is_train & has_features], weights, 2 * fit.best_c[0])
    assert fit.test_accuracy[0] == pytest.approx(
        accuracy(x[~is_train & has_features], weights)
    )
    assert published(spark, tmp_path / "cv_scores").count() == 20


def test_recovers_synthetic_ranking_on_unseen_queries(spark, tmp_path):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(20, 12, 2))
    features = [
        (f"q{q}", f"d{d}", *values[q, d].tolist()) for q in range(20) for d in range(12)
    ]
    pairs = [
        (
            f"q{q}",
            *(f"d{d}" for d in sorted([i, i + 1], key=lambda d: -values[q, d, 0])),
        )
        for q in range(20)
        for i in range(11)
    ]
    fit_rows = jobs.train_ranker(
        spark,
        write_table(
            tmp_path / "p.parquet", [(n, *pair) for n, pair in enumerate(pairs)], PAIRS
        ),
        write_table(tmp_path / "f.parquet", features, TWO_FEATURES_SCHEMA),
        str(tmp_path / "out"),
        feature_scope="query",
        split_by="query",
    ).collect()
    assert [row.feature for row in fit_rows] == ["good", "noise"]
    assert (fit_rows[0].train_pairs, fit_rows[0].test_pairs) == (16 * 11, 4 * 11)
    assert fit_rows[0].test_accuracy > 0.95 and fit_rows[0].weight > 10 * abs(
        fit_rows[1].weight
    )
    folds = collect_sorted_tuples(
        published(spark, tmp_path / "out/training_rows"), "pair_id", "fold"
    )
    assert len({(pairs[pair_id][0], fold) for pair_id, fold in folds}) == 16


def test_training_without_valid_pairs_raises_and_writes_no_output(spark, tmp_path):
    pairs_path = write_table(
        tmp_path / "p.parquet", [(n, "q", "a", None) for n in range(9)], PAIRS
    )
    features_path = write_table(
        tmp_path / "f.parquet", [("q", "a", 1.0, 2.0)], TWO_FEATURES_SCHEMA
    )
    with pytest.raises(InputError, match="no training pair"):
        jobs.train_ranker(spark, pairs_path, features_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
