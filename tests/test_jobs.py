"""Integration tests for job chaining, resuming after an interruption and the CLI."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from skiprank import cli
from skiprank.errors import InputError
from skiprank.jobs import end_to_end
from skiprank.jobs.featurize import refresh_feature_store, repair_feature_store
from skiprank.jobs.ingest import upsert_catalog
from skiprank.jobs.ranking import (
    compare_on_pairs,
    rank_with_saved_model,
    standardize_features,
)
from skiprank.jobs.stages import Stages
from skiprank.model_table import ModelTable
from skiprank.queries import shared_sql
from skiprank.queries.catalog_sql import CATALOG_UPSERT
from skiprank.queries.clicks_sql import CLICKS_TO_TRAINING_ROWS
from skiprank.queries.files import model_file_compatibility
from skiprank.queries.models import feature_weights
from skiprank.queries.sheets_sql import BUILD_FEATURE_RANKINGS
from skiprank.queries.tables import get_table_path, get_table_paths
from skiprank.schemas import (
    DOUBLE,
    FEATURE_ROWS,
    FEATURES,
    LONG,
    NAMED_MODELS,
    PAIRS,
    STRING,
    VOCABULARY,
    diff_name,
    build_schema,
)
from skiprank.sources.inputs import read_pairs
from skiprank.sources.models import load_model, load_models
from skiprank.sources.snapshots import resolve_current_path, snapshots
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    published,
    collect_sorted_tuples,
    write_table,
)
from tests.svm_bounds import assert_near_minimum


def run(command, **options):
    flags = [
        arg for name, value in options.items() for arg in (f"--{name}", str(value))
    ]
    return cli.main(["--show", "0", command, *flags])


def assert_ranked_by(model, ranking_pdf, features_pdf):
    """Assert that the ranking contains the feature rows, scored by the model and in score order."""
    joined_pdf = ranking_pdf.merge(
        features_pdf, on=["sheet_id", "row_no", "query", "loinc_num"]
    )
    assert len(joined_pdf) == len(ranking_pdf) == len(features_pdf)
    assert list(joined_pdf.baseline_position) == list(joined_pdf.position_y)
    scores = (
        (joined_pdf[list(FEATURES)] - model.scaler.means)
        / model.scaler.scales
        @ model.weights
    )
    np.testing.assert_allclose(joined_pdf.ranking_score, scores, atol=1e-9)
    joined_pdf["worse"] = -joined_pdf.ranking_score.round(9)
    sorted_pdf = joined_pdf.sort_values(["worse", "loinc_num", "row_no"])
    assert list(sorted_pdf.position_x) == list(
        sorted_pdf.groupby("sheet_id").cumcount() + 1
    )


def test_each_stage_reads_upstream_output(spark, odd, tmp_path):
    out = tmp_path
    assert (
        run(
            "build-feature-rankings",
            sheets=get_table_path(odd, "sheet_rows"),
            output=out,
        )
        == 0
    )
    # Simulate a click on every third result.
    (out / "click_logs").mkdir()
    for query, impressions in (
        published(spark, out / "features").toPandas().groupby("query")
    ):
        if query.replace(" ", "").isalnum():
            impressions = impressions.sort_values("position").assign(
                clicked=impressions.position % 3 == 2
            )
            impressions.to_csv(
                out / f"click_logs/{query.replace(' ', '_')}.csv", index=False
            )
    assert run("build-preference-pairs", files=out / "click_logs", output=out) == 0
    assert run("ingest-click-files", files=out / "click_logs", output=out) == 0
    training_inputs = {"pairs": out / "pairs", "features": out / "rankings"}
    assert run("build-difference-dataset", **training_inputs, output=out / "raw") == 0
    assert run("train-ranker", **training_inputs, grid=1, output=out) == 0
    serving_inputs = {"model": out / "model", "features": out / "features"}
    assert run("rank-with-saved-model", **serving_inputs, output=out) == 0

    reasons = {
        reason
        for (reason,) in collect_sorted_tuples(
            published(spark, out / "rejected_sheets"), "reason"
        )
    }
    assert reasons == {"no_query", "no_header", "no_candidates"}
    clicks_df = published(spark, out / "clicks")
    assert clicks_df.dropna(subset=[*FEATURES, "clicked"]).count() == clicks_df.count()
    assert published(spark, out / "raw/skipped_pairs").isEmpty()
    training_df = spark.read.csv(
        resolve_current_path(spark, f"{out}/raw/training_rows"), header=True
    )
    assert training_df.columns == [*map(diff_name, FEATURES), "label"]
    assert training_df.count() == 2 * read_pairs(spark, f"{out}/pairs").count() > 0
    assert load_model(spark, f"{out}/model").features == FEATURES
    query_dfs = [
        published(spark, out / name).select("query") for name in ("features", "ranking")
    ]
    assert collect_sorted_tuples(query_dfs[0].distinct()) == collect_sorted_tuples(
        query_dfs[1].distinct()
    )


def test_cli_reports_invalid_input_in_one_line(spark, odd, tmp_path, capsys):
    assert run("build-preference-pairs", files=tmp_path / "none", output=tmp_path) == 2
    assert f"error: input {tmp_path}/none does not exist" in capsys.readouterr().err
    assert run("query", name="nonsense", tables=odd) == 2
    assert cli.main(["query", "--name", "unmapped_codes", "--tables", odd]) == 0
    assert "bld^pack" in capsys.readouterr().out


def test_every_command_supports_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "train-ranker" in cli.build_parser().format_help()


def test_clicks_to_reranked_sheets_resumes_from_interrupted_stage(
    spark, odd, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    inputs = get_table_paths(odd, "click_log", "feature_rows", "sheet_rows")
    arguments = spark, *inputs, str(tmp_path), get_table_path(odd, "code_phrases")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(end_to_end, "rank_sheets", raise_interrupt)
        end_to_end.clicks_to_reranked_sheets(*arguments)
    ranking_pdf = end_to_end.clicks_to_reranked_sheets(*arguments).toPandas()
    stages = "pairs", "training_rows", "model", "sheet_features", "ranking"
    assert [len(snapshots(spark, f"{tmp_path}/{stage}")) for stage in stages] == [1] * 5

    model = load_model(spark, f"{tmp_path}/model")
    assert_ranked_by(
        model, ranking_pdf, connect_duckdb(odd).sql(BUILD_FEATURE_RANKINGS).df()
    )
    positives_pdf = (
        connect_duckdb(odd)
        .sql(f"FROM ({CLICKS_TO_TRAINING_ROWS}) WHERE label = 1")
        .df()
    )
    x = (
        positives_pdf[[diff_name(feature) for feature in FEATURES]].to_numpy()
        / model.scaler.scales
    )
    assert_near_minimum(
        x, np.array(model.weights), 2.0 * positives_pdf.votes.to_numpy()
    )
    paired_features = connect_duckdb(odd).sql(
        f"""WITH {shared_sql.LOG_PAIRS_CTES}, {shared_sql.STORED_FEATURES_CTES} FROM stored f WHERE EXISTS (
            FROM log_pairs p
            WHERE p.query = f.query AND loinc_num IN (preferred_doc_id, not_preferred_doc_id))"""
    )
    np.testing.assert_allclose(
        model.scaler.means, paired_features.df()[list(FEATURES)].mean()
    )


def test_bootstraps_ranker_from_catalog(spark, odd, tmp_path):
    inputs = get_table_paths(odd, "query_vocab", "lab_catalog", "sheet_rows")
    ranking_pdf = end_to_end.catalog_to_trained_ranker(
        spark, *inputs, str(tmp_path)
    ).toPandas()
    features_pdf = published(spark, tmp_path / "sheet_features").toPandas()
    assert_ranked_by(load_model(spark, f"{tmp_path}/model"), ranking_pdf, features_pdf)

    # The k-th flagged row of a sheet, at position p, is preferred over p - k rows.
    flagged_pdf = ranking_pdf[ranking_pdf.flagged].sort_values("baseline_position")
    pair_counts = (
        flagged_pdf.baseline_position - flagged_pdf.groupby("sheet_id").cumcount() - 1
    )
    assert published(spark, tmp_path / "pairs").count() == pair_counts.sum()
    # Every preference pair inverts the baseline order, a pattern the model must be able to learn.
    assert published(spark, tmp_path / "cv_scores").first().test_accuracy > 0.7

    end_to_end.catalog_to_trained_ranker(spark, *inputs, str(tmp_path))
    assert len(snapshots(spark, f"{tmp_path}/ranking")) == 1


def test_stage_cache_is_reused_only_for_same_inputs_and_settings(spark, tmp_path):
    source_path = write_table(tmp_path / "in.parquet", [("a", "b")], VOCABULARY)

    def run_stage(num_rows, **settings):
        cache = Stages(spark, f"{tmp_path}/out", [source_path, None], **settings)
        return cache.table("numbers", lambda: spark.range(num_rows)).count()

    assert [run_stage(1, seed=1), run_stage(2, seed=1), run_stage(3, seed=2)] == [
        1,
        1,
        3,
    ]
    write_table(source_path, [("a", "longer")], VOCABULARY)
    assert run_stage(4, seed=2) == 4


def test_upsert_handles_out_of_order_and_duplicate_revisions(spark, odd, tmp_path):
    catalog_path, revisions_path = get_table_paths(
        odd, "lab_catalog", "catalog_revisions"
    )
    revisions_desc = pq.read_table(revisions_path).sort_by(
        [("revised_at", "descending")]
    )
    for batch_id, batch in enumerate([revisions_desc[:15], revisions_desc[10:]]):
        pq.write_table(batch, tmp_path / f"{batch_id}.parquet")
        upserted_df = upsert_catalog(
            spark, catalog_path, f"{tmp_path}/{batch_id}.parquet", f"{tmp_path}/out"
        )
    assert_tables_equal(
        upserted_df.toArrow(), connect_duckdb(odd).sql(CATALOG_UPSERT).to_arrow_table()
    )


def test_refresh_feature_store_is_idempotent(spark, odd, tmp_path):
    arguments = (
        spark,
        *get_table_paths(odd, "feature_rows", "sheet_rows"),
        str(tmp_path),
    )
    first_run = refresh_feature_store(*arguments).toArrow()
    assert_tables_equal(refresh_feature_store(*arguments).toArrow(), first_run)


def test_full_ranking_preserves_columns_and_requires_all_features(spark, odd):
    models_path, features_path = get_table_paths(odd, "rank_models", "feature_rows")
    full_df = rank_with_saved_model(spark, models_path, features_path, full=True)
    features_df = spark.read.parquet(features_path).distinct()
    assert collect_sorted_tuples(
        full_df.drop("ranking_score", "position")
    ) == collect_sorted_tuples(features_df)
    top_k_df = rank_with_saved_model(spark, models_path, features_path, k=2)
    assert collect_sorted_tuples(top_k_df) == collect_sorted_tuples(
        full_df.where("position <= 2"), *top_k_df.columns
    )
    with pytest.raises(InputError, match="name_length"):
        rank_with_saved_model(spark, models_path, features_path, model_name="legacy")


def test_saved_scaler_standardizes_unseen_rows(spark, tmp_path):
    rows = [("q", "a", 1, 5.0), ("q", "b", 3, 5.0), ("q", "unpaired", 9, 7.0)]
    schema = build_schema(query=STRING, loinc_num=STRING, varied=LONG, constant=DOUBLE)
    features_path = write_table(tmp_path / "f.parquet", rows, schema)
    pairs_path = write_table(
        tmp_path / "p.parquet", [(1, "q", "a", "b"), (2, "q", "a", None)], PAIRS
    )
    assert (
        run("fit-scaler", pairs=pairs_path, features=features_path, output=tmp_path)
        == 0
    )
    scaled_df = standardize_features(spark, f"{tmp_path}/scaler", features_path)
    assert collect_sorted_tuples(scaled_df, "varied", "constant") == [
        (-1, 0),
        (1, 0),
        (7, 2),
    ]
    with pytest.raises(InputError, match="lacks the column.* constant"):
        missing_column_path = write_table(tmp_path / "g.parquet", [], schema[:3])
        standardize_features(spark, f"{tmp_path}/scaler", missing_column_path)


def test_repair_feature_store_is_idempotent(spark, odd, tmp_path):
    inputs = get_table_paths(
        odd, "feature_rows", "stored_pairs", "lab_catalog", "catalog_revisions"
    )
    first_df = repair_feature_store(spark, *inputs, str(tmp_path))
    second_df = repair_feature_store(spark, *inputs, str(tmp_path))
    assert collect_sorted_tuples(
        second_df, *FEATURE_ROWS.names
    ) == collect_sorted_tuples(first_df, *FEATURE_ROWS.names)
    assert (
        second_df.where("recomputed").isEmpty()
        and not first_df.where("added").isEmpty()
    )
    stored_keys = set(collect_sorted_tuples(first_df, "query", "loinc_num"))
    pairs = collect_sorted_tuples(read_pairs(spark, inputs[1]))
    unmatched_ids = [
        (pair_id,)
        for pair_id, query, *doc_ids in pairs
        if any((query, d) not in stored_keys for d in doc_ids)
    ]
    assert (
        collect_sorted_tuples(published(spark, tmp_path / "skipped_pairs"), "pair_id")
        == unmatched_ids
    )


def test_accepts_arbitrary_feature_names_and_reports_unknown_queries(spark, tmp_path):
    csv_rows = "".join(f"d{n},{n},{n % 3}\n" for n in range(12))
    (tmp_path / "q.csv").write_text(f"loinc_num,bm25.v2,odd `name`\n{csv_rows}")
    pairs = [(n, "q", f"d{n + 1}", f"d{n}") for n in range(11)] + [
        (11, "unseen", "d1", "d0")
    ]
    options = {"pairs": write_table(tmp_path / "p.parquet", pairs, PAIRS)}
    options |= {"features": tmp_path / "q.csv", "output": tmp_path / "out"}
    assert (
        run("build-difference-dataset", **options)
        == run("train-ranker", **options, grid=1)
        == 0
    )
    assert collect_sorted_tuples(
        published(spark, tmp_path / "out/skipped_queries")
    ) == [("unseen", 1)]
    top_k_df = rank_with_saved_model(
        spark, f"{tmp_path}/out/model", f"{tmp_path}/q.csv", k=1
    )
    assert collect_sorted_tuples(top_k_df, "loinc_num") == [("d11",)]


def test_model_file_compatibility_plan_does_not_grow_with_model_count(
    spark, odd, tmp_path
):
    missing_features = {f"model{n}": [f"z{n}", "absent"] for n in range(250)}
    rows = [
        (m, f, i, 0.0, 1.0, 1.0)
        for m, names in missing_features.items()
        for i, f in enumerate(names)
    ]
    write_table(get_table_path(tmp_path, "rank_models"), rows[::-1], NAMED_MODELS)
    spark.read.parquet(get_table_path(odd, "csv_files")).write.parquet(
        get_table_path(tmp_path, "csv_files")
    )
    result_df = model_file_compatibility(spark, str(tmp_path))
    file_ids = collect_sorted_tuples(result_df.select("file_id").distinct())
    expected = [
        (m, file_id, ",".join(names))
        for m, names in missing_features.items()
        for (file_id,) in file_ids
    ]
    assert file_ids and collect_sorted_tuples(
        result_df, "model", "file_id", "missing_features"
    ) == sorted(expected)

    def count_plan_lines(df):
        return df._jdf.queryExecution().analyzed().toString().count("\n")

    assert count_plan_lines(result_df) <= count_plan_lines(
        model_file_compatibility(spark, odd)
    )


def test_lists_many_models_and_reports_rejected_ones_by_name(
    spark, odd, tmp_path, caplog
):
    rows = [
        (f"m{n}", f, i, 0.0, 1.0, n - i)
        for n in range(1200)
        for i, f in enumerate(FEATURES)
    ]
    write_table(get_table_path(tmp_path, "rank_models"), rows, NAMED_MODELS)
    weight_ranks = collect_sorted_tuples(
        feature_weights(spark, str(tmp_path)), "model", "feature", "weight_rank"
    )
    assert weight_ranks == sorted(
        (model, feature, ordinal + 1) for model, feature, ordinal, *_ in rows
    )
    models_df = load_models(spark, get_table_path(tmp_path, "rank_models"))
    assert ModelTable.of(models_df, FEATURES).count == 1200
    with pytest.raises(InputError, match="'m' .* lacks a feature's scale"):
        null_scale_rows = [("m", "a", 1, 0.0, None, 1.0)]
        load_models(
            spark, write_table(tmp_path / "m.parquet", null_scale_rows, NAMED_MODELS)
        )

    compare_on_pairs(
        spark, *get_table_paths(odd, "rank_models", "stored_pairs", "feature_rows")
    )
    assert "model 'legacy' is refused: the features lack name_length" in caplog.text
