"""Tests for comparing many models in one plan and interleaving rankings for online evaluation."""

import random
import shutil

import pytest

from skiprank.errors import InputError
from skiprank.jobs.ranking import compare_on_pairs, interleave_rankings
from skiprank.model_table import ModelTable
from skiprank.queries import models
from skiprank.queries.tables import get_table_path, get_table_paths
from skiprank.schemas import FEATURES, NAMED_MODELS
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    published,
    get_reference_sql,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def many_models(odd, tmp_path_factory):
    """Return a directory of edge-case tables and 1,200 random models on feature subsets."""
    table_dir = tmp_path_factory.mktemp("models")
    rng = random.Random(6)
    for name in ("stored_pairs", "feature_rows", "click_log"):
        shutil.copy(get_table_path(odd, name), table_dir)
    rows = [
        (
            f"m{model_index}",
            feature,
            ordinal,
            rng.random(),
            0.5 + rng.random(),
            rng.gauss(),
        )
        for model_index in range(1200)
        for ordinal, feature in enumerate(rng.sample(FEATURES, 1 + model_index % 9), 1)
    ]
    write_table(get_table_path(table_dir, "rank_models"), rows, NAMED_MODELS)
    return str(table_dir)


@pytest.mark.parametrize(
    "query", [models.model_pair_accuracy, models.click_rank_metrics]
)
def test_scores_1200_models_without_collecting_to_driver(
    spark, many_models, monkeypatch, query
):
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    result_df = query(spark, many_models)
    assert_tables_equal(
        result_df.toArrow(),
        connect_duckdb(many_models).sql(get_reference_sql(query)).to_arrow_table(),
    )
    assert len(result_df._jdf.queryExecution().analyzed().toString().splitlines()) < 200


def test_rejected_models_are_reported_with_missing_features(spark, odd, tmp_path):
    inputs = get_table_paths(odd, "rank_models", "stored_pairs", "feature_rows")
    compare_on_pairs(spark, *inputs, str(tmp_path))
    assert collect_sorted_tuples(published(spark, tmp_path / "refused_models")) == [
        ("legacy", "name_length")
    ]


@pytest.mark.parametrize("second", [("a", 1.0, 1.0), ("b", 0.0, 1.0), ("b", 1.0, None)])
def test_malformed_model_error_includes_model_name(spark, second):
    rows = [("m", "a", 1, 0.0, 1.0, 1.0), ("m", second[0], 2, 0.0, *second[1:])]
    with pytest.raises(
        InputError, match="model 'm' lacks a value, repeats a feature or"
    ):
        ModelTable.of(make_df(spark, rows, NAMED_MODELS), ["a", "b"])


def test_interleaving_matches_round_robin_reference(spark, odd, tmp_path):
    inputs = *get_table_paths(odd, "rank_models", "feature_rows"), str(tmp_path)
    interleaved_pdf = (
        interleave_rankings(spark, *inputs).toPandas().sort_values("position")
    )
    for (_, leader), group in interleaved_pdf.groupby(["query", "leader"]):
        ranker_order, expected = (
            sorted(["learned", "baseline"], key=lambda name: name != leader),
            {},
        )
        rankings = (
            group.sort_values(f"{name}_position").loinc_num for name in ranker_order
        )
        for doc_ids in zip(*rankings, strict=True):
            for doc_id, name in zip(doc_ids, ranker_order, strict=True):
                expected.setdefault(doc_id, name)
        assert list(zip(group.loinc_num, group.source, strict=True)) == list(
            expected.items()
        )
    assert (
        published(spark, tmp_path / "interleaved").count() == len(interleaved_pdf) > 0
    )
    with pytest.raises(InputError, match="name_length"):
        interleave_rankings(spark, *inputs, model_name="legacy")
