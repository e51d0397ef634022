"""Tests for text features and the quality guarantee of approximate search."""

import math
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skiprank.operators.codes import (
    STANDARD_CODES,
    CodeBook,
    count_unknown_codes,
    normalized_texts,
)
from skiprank.operators.features import CandidateLists, numeric_feature_names
from skiprank.operators.ranking import ranking_order
from skiprank.operators.search import TextSearch
from skiprank.plans.limits import GROUP_ROWS
from skiprank.queries.search import approx_catalog_search
from skiprank.queries.search_sql import CATALOG_SEARCH, CATALOG_SIMILARITIES
from skiprank.queries.tables import load
from skiprank.schemas import BASELINE_SCORE, LONG, STRING, TEXT_FIELDS, build_schema
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    settings,
    collect_sorted_tuples,
)


def test_term_counts_and_similarities_match_known_values(spark):
    texts = ["glucose blood", "glucose glucose urine", "sodium blood", "C"]
    rows = [(1, row_id, "glucose in blood", text) for row_id, text in enumerate(texts)]
    candidates_df = make_df(
        spark, rows, "list long, row long, query string, component string"
    )
    null_string = F.lit(None).cast("string")
    candidates_df = candidates_df.withColumns(
        dict.fromkeys(["long_common_name", "system", "property"], null_string)
    )
    features_df = CandidateLists(
        candidates_df, "list", "row", STANDARD_CODES
    ).with_features()
    columns = features_df.orderBy("row").toArrow().to_pydict()
    # 'in' matches 'urine' as a substring. 'C' yields no tokens but is still part of the corpus.
    assert columns["component_query_terms_count"] == [2, 2, 1, 0]
    expected = pytest.approx(
        [0.687647791718, 0.389629155609, 0.270568733007, 0.0], abs=1e-12
    )
    assert columns["component_similarity"] == expected
    assert columns["ranking_score_baseline"] == expected
    assert columns["system_similarity"] == [0.0] * 4


def test_corpus_includes_empty_and_duplicate_texts(spark, any_plan):
    systems = ["Bld"] * 13 + ["Ser/Plas"] * 50 + ["Bld^BPU", "", " ", None]
    rows = [
        (1, n, "glucose in blood", "", "", system, "")
        for n, system in enumerate(systems)
    ]
    schema = build_schema(
        list=LONG, row=LONG, query=STRING, **dict.fromkeys(TEXT_FIELDS, STRING)
    )
    lists = CandidateLists(make_df(spark, rows, schema), "list", "row", STANDARD_CODES)
    # Of 68 documents (including the query), 14 contain 'blood'; the other two query tokens
    # appear only in the query.
    common_idf = math.log(69 / 15) + 1
    rare_idf = math.log(69 / 2) + 1
    expected = [common_idf / math.hypot(common_idf, rare_idf, rare_idf)] * 13 + [
        0.0
    ] * 54
    scored = collect_sorted_tuples(
        lists.with_similarities({"cosine": ["system"]}), "row", "cosine"
    )
    assert [cosine for _, cosine in scored] == pytest.approx(expected)


def make_candidate_lists(spark, size):
    rows = [
        (1, n, "glucose in blood", f"glucose {n}", "", "Bld", None) for n in range(size)
    ]
    schema = build_schema(
        list=LONG, row=LONG, query=STRING, **dict.fromkeys(TEXT_FIELDS, STRING)
    )
    return CandidateLists(make_df(spark, rows, schema), "list", "row", STANDARD_CODES)


def test_small_lists_are_featurized_and_ranked_in_one_shuffle(spark):
    ranked_df = make_candidate_lists(spark, 50).with_features(order=["row"])
    assert (
        ranked_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_large_list_terms_are_materialized_at_most_once(spark, monkeypatch):
    def spy_write(df):
        written_columns.append(df.columns)
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    cases = {lambda lists: lists.term_weights(-1): 1, CandidateLists.with_features: 0}
    for compute, expected_writes in cases.items():
        written_columns = []
        with settings(spark, {GROUP_ROWS.key: "30"}):
            compute(make_candidate_lists(spark, 50))
        assert (
            sum({"row", "term"} <= set(columns) for columns in written_columns)
            == expected_writes
        )


def test_large_list_terms_are_not_shuffled(spark):
    with settings(spark, {GROUP_ROWS.key: "30"}):
        plan = (
            make_candidate_lists(spark, 50)
            .with_features()
            ._jdf.queryExecution()
            .executedPlan()
        )
    shuffles = [
        line for line in plan.toString().splitlines() if "Exchange hash" in line
    ]
    assert shuffles and not [
        line for line in shuffles if " row#" in line or " term#" in line
    ]


def test_partitioned_lists_have_same_features_as_unpartitioned(spark):
    rng = random.Random(3)
    words = ["glucose", "in", "blood", "urea", "C", *map(str, range(90))]

    def make_text():
        return " ".join(rng.choices(words[: rng.choice([5, 95])], k=rng.randrange(5)))

    list_specs = [(1, 150, "glucose in glucose unseen"), (2, 60, "?"), (3, 9, "urea")]
    rows = [
        (list_id, n, query, make_text(), make_text() or None, make_text(), make_text())
        for list_id, size, query in list_specs
        for n in range(size)
    ]
    schema = build_schema(
        list=LONG, row=LONG, query=STRING, **dict.fromkeys(TEXT_FIELDS, STRING)
    )

    def rank_candidates():
        candidates_df = make_df(spark, rows + rows[::7], schema)
        lists = CandidateLists(candidates_df, "list", "row", STANDARD_CODES)
        return lists.with_features(order=ranking_order(BASELINE_SCORE, "row")).toArrow()

    expected = rank_candidates()
    with settings(spark, {GROUP_ROWS.key: "200"}):
        assert_tables_equal(rank_candidates(), expected)


def test_numeric_feature_names_excludes_metadata_columns(spark):
    schema = "loinc_num long, b double, position long, clicked int, note string, a int"
    assert numeric_feature_names(make_df(spark, [], schema)) == ("b", "a")


@pytest.mark.parametrize("folder", ["tables", "odd"])
def test_approximate_search_scores_are_exact_and_near_optimal(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_scores = {
        (q, d): score
        for q, d, score in connect_duckdb(folder).sql(CATALOG_SIMILARITIES).fetchall()
    }
    top_scores = {
        (q, rank): score
        for q, rank, _, score in connect_duckdb(folder).sql(CATALOG_SEARCH).fetchall()
    }
    results = collect_sorted_tuples(approx_catalog_search(spark, folder))
    assert [row[:2] for row in results] == sorted(top_scores)
    assert len({(query, doc_id) for query, _, doc_id, _ in results}) == len(results)
    for query, position, doc_id, score in results:
        assert score == pytest.approx(exact_scores[query, doc_id])
        assert score >= 0.9 * top_scores[query, position]


def test_pruned_search_at_full_quality_matches_exhaustive_search(spark, any_plan):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]

    def make_texts(count, max_words):
        sizes = (rng.randint(1, max_words) for _ in range(count))
        return list(
            enumerate(" ".join(rng.choices(words, weights, k=size)) for size in sizes)
        )

    search = TextSearch.of_texts(
        make_df(spark, make_texts(600, 12), "doc_id long, text string"),
        "text",
        make_df(spark, make_texts(40, 8), "query_id long, query string"),
    )
    assert_tables_equal(search.pruned(3).toArrow(), search.exhaustive(3).toArrow())


def test_rows_with_same_id_are_searched_as_one_document(spark):
    def run_search(documents):
        documents_df = make_df(spark, documents, "doc_id long, text string")
        queries_df = make_df(spark, [(1, "urea blood")], "query_id long, query string")
        return TextSearch.of_texts(documents_df, "text", queries_df).pruned().toArrow()

    split_rows = [(1, "urea in serum"), (1, "Urea urea in"), (2, "blood"), (3, None)]
    merged_rows = [(1, "urea in serum Urea urea in"), (2, "blood"), (3, None), (4, "")]
    assert_tables_equal(run_search(split_rows), run_search(merged_rows))


def test_long_queries_are_scored_against_few_documents(spark, tables):
    passages_df = load(spark, tables, "benchmark").toDF("query_id", "query")
    documents_df = load(spark, tables, "documents")
    candidates_df = TextSearch.of_texts(documents_df, "text", passages_df).candidates()
    assert candidates_df.count() < 0.2 * passages_df.count() * documents_df.count()


def test_large_code_book_gives_same_results_as_small_one(spark, any_plan, odd):
    catalog_df = load(spark, odd, "lab_catalog")
    phrases_df = load(spark, odd, "code_phrases")
    unused_df = spark.range(20_000).selectExpr(
        "'system'", "concat('unused', id)", "'no such code'"
    )
    small_book = CodeBook.from_table(phrases_df)
    large_book = CodeBook.from_table(phrases_df.union(unused_df))
    for transform in (normalized_texts, count_unknown_codes):
        assert collect_sorted_tuples(
            transform(catalog_df, large_book)
        ) == collect_sorted_tuples(transform(catalog_df, small_book))
