"""Every query with reference SQL matches its DuckDB result and uses a scalable physical plan."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from skiprank import queries
from skiprank.plans.scratch import scratch_scope
from skiprank.queries.tables import SCHEMAS, get_table_path
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    connect_duckdb,
    settings,
    get_reference_sql,
    write_table,
)

QUERIES_WITH_SQL = {
    name: query
    for name, query in queries.get_queries_by_name().items()
    if get_reference_sql(query)
}
# Queries that switch to a different plan when a group or a join input is large.
SIZE_AWARE_QUERIES = [
    "baseline_without_names",
    "build_feature_rankings",
    "build_preference_pairs",
    "cascade_click_estimates",
    "catalog_search",
    "catalog_search_reranked",
    "click_list_audit",
    "click_log_pairs",
    "click_rank_metrics",
    "document_click_lift",
    "export_ranked_files",
    "interleave_rankings",
    "long_text_search",
    "match_candidates",
    "merge_workbooks",
    "model_pair_accuracy",
    "pair_counts",
    "position_bias_estimate",
    "publish_data_folder",
    "rank_agreement",
    "refresh_feature_store",
    "repair_feature_store",
    "republish_training_set",
    "rerank_all_candidates",
    "sheet_audit",
    "sheet_layout",
    "stream_click_files_upsert",
    "stream_model_monitor",
    "stream_preference_votes",
    "tfidf_weights",
    "top_results_churn",
]
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark, name, folder):
    with scratch_scope(spark):
        result_df = QUERIES_WITH_SQL[name](spark, folder)
        assert_tables_equal(
            result_df.toArrow(),
            connect_duckdb(folder)
            .sql(get_reference_sql(QUERIES_WITH_SQL[name]))
            .to_arrow_table(),
        )
    assert_scalable_plan(result_df)


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]


def check_queries_concurrently(request, spark, query_names, folder):
    """Check the selected queries concurrently, since one query on small tables leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    selected_names = [
        name
        for name in query_names
        if any(t.callspec.params["name"] == name for t in tests)
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, name, folder) for name in selected_names
        }


@pytest.fixture(scope="module")
def standard_runs(request, session, tables):
    """Check queries on the standard tables, including the plan of every intermediate write."""

    def get_checked_writer(df):
        assert_scalable_plan(df)
        return DataFrameWriter(df)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(type(session.range(0)), "write", property(get_checked_writer))
        return check_queries_concurrently(request, session, QUERIES_WITH_SQL, tables)


@pytest.fixture(scope="module")
def odd_runs(request, session, odd):
    return check_queries_concurrently(request, session, QUERIES_WITH_SQL, odd)


@pytest.fixture(scope="module")
def empty_runs(request, session, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_table(get_table_path(folder, name), [], schema)
    shutil.copy(get_table_path(odd, "rank_models"), folder)
    return check_queries_concurrently(request, session, QUERIES_WITH_SQL, str(folder))


@pytest.fixture(scope="module")
def large_plan_runs(request, session, odd):
    with settings(session, LARGE_DATA_SETTINGS):
        return check_queries_concurrently(request, session, SIZE_AWARE_QUERIES, odd)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_standard_tables(standard_runs, name):
    standard_runs[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(odd_runs, name):
    odd_runs[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(empty_runs, name):
    empty_runs[name].result()


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_matches_sql_with_large_data_plans(large_plan_runs, name):
    large_plan_runs[name].result()
