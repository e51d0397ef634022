"""Tests for query selection, candidate sampling and worksheet generation."""

from collections import Counter, defaultdict

import pytest

from skiprank.jobs.worksheets import expand_dataset, merge_workbooks
from skiprank.operators import sheets
from skiprank.operators.query_sets import Vocabulary
from skiprank.queries import expansion
from skiprank.queries.expansion_sql import GENERATE_QUERIES, MATCH_CANDIDATES
from skiprank.queries.tables import load, get_table_path, get_table_paths
from skiprank.schemas import CATALOG, DOCUMENT_COLUMNS, SHEET_ROWS, VOCABULARY
from tests.support import (
    connect_duckdb,
    make_df,
    sort_rows,
    published,
    collect_sorted_tuples,
    write_table,
)


def test_select_queries_samples_quota_per_system_and_fills_shortfall(spark, tables):
    rows = expansion.select_queries(spark, tables).collect()
    generated = {
        query for query, _ in connect_duckdb(tables).sql(GENERATE_QUERIES).fetchall()
    }
    assert sorted(row.query for row in rows if not row.original) == sorted(generated)
    samples = [(s, row.query) for row in rows for s in row.drawn_for.split(",") if s]
    assert all(system in query for system, query in samples)
    assert list(Counter(system for system, _ in samples).values()) == [11] * 4
    assert (
        sum(row.original for row in rows) == 3
        and sum(row.topped_up for row in rows) == 3
    )
    assert all(
        row.chosen == row.original + bool(row.drawn_for) + row.topped_up for row in rows
    )


def test_selection_is_independent_of_vocabulary_order(spark, odd):
    terms_df = load(spark, odd, "query_vocab")
    reordered_df = terms_df.orderBy("term").repartition(3)
    assert collect_sorted_tuples(
        Vocabulary(terms_df).select(20)
    ) == collect_sorted_tuples(Vocabulary(reordered_df).select(20))


def test_selection_handles_overlapping_strata_and_exhausted_vocabulary(spark):
    terms = [("system", "blood"), ("system", "urine"), ("component", "blood cells")]
    terms += [("template", "{component} in {system}"), ("template", "any")]
    assert collect_sorted_tuples(
        Vocabulary(make_df(spark, terms, VOCABULARY)).select()
    ) == [
        ("any", False, "", True, True),
        ("blood cells in blood", False, "blood", False, True),
        ("blood cells in urine", False, "blood,urine", False, True),
    ]


def test_cap_candidates_samples_uniformly_per_query(spark, tables):
    matches = defaultdict(list)
    quantiles = defaultdict(list)
    for query_id, doc_id, *_ in sort_rows(
        connect_duckdb(tables).sql(MATCH_CANDIDATES).fetchall()
    ):
        matches[query_id].append(doc_id)
    for query_id, draw_no, count, doc_id in collect_sorted_tuples(
        expansion.cap_candidates(spark, tables)
    ):
        quantiles[query_id].append((matches[query_id].index(doc_id) + 0.5) / count)
        assert (draw_no, count) == (len(quantiles[query_id]), len(matches[query_id]))
    assert {q: len(set(values)) for q, values in quantiles.items()} == {
        q: min(50, len(doc_ids)) for q, doc_ids in matches.items()
    }
    all_quantiles = [quantile for values in quantiles.values() for quantile in values]
    assert sum(all_quantiles) / len(all_quantiles) == pytest.approx(0.5, abs=0.03)


def test_every_new_sheet_contains_full_candidate_pool(spark, odd):
    rows_by_query = defaultdict(list)
    for query, row_no, name, *cells in collect_sorted_tuples(
        expansion.expand_dataset(spark, odd)
    ):
        rows_by_query[query].append(tuple(cells))
        assert (row_no, name) == (len(rows_by_query[query]), query[:31])

    selected = [
        row.query
        for row in expansion.select_queries(spark, odd).collect()
        if row.chosen
    ]
    conn = connect_duckdb(odd)
    names = conn.sql(
        "SELECT lower(sheet_name) FROM sheet_rows WHERE original"
    ).fetchall()
    new_queries = {
        query
        for query in selected
        if not any(query[:31].lower() in name for (name,) in names)
    }
    assert set(rows_by_query) == new_queries and len(new_queries) < len(selected)

    conn.execute("DROP VIEW search_queries")
    conn.execute(
        "CREATE TABLE search_queries AS SELECT 0 query_id, unnest(?) query", [selected]
    )
    pool = conn.sql(
        f"SELECT DISTINCT {', '.join(DOCUMENT_COLUMNS)} FROM ({MATCH_CANDIDATES})"
    )
    pool_rows = sort_rows(pool.fetchall())
    for query, rows in rows_by_query.items():
        assert rows == [
            (f"Query: {query}", "", "", "", ""),
            ("",) * 5,
            DOCUMENT_COLUMNS,
            *pool_rows,
        ]


def test_per_query_sheets_round_trip_and_merge_with_originals(spark, tmp_path):
    terms = [("template", "{component} {system}"), ("system", "blood")]
    terms += [("component", "urea"), ("component", "zinc")]
    catalog = [(f"{n}-1", None, "Urea", "Bld", "") for n in range(5)]
    catalog.append(("9-9", "Zinc", "Zinc", "Blood", None))
    sheets_df = expand_dataset(
        spark,
        write_table(tmp_path / "terms.parquet", terms, VOCABULARY),
        write_table(tmp_path / "catalog.parquet", catalog, CATALOG),
        write_table(
            tmp_path / "sheets.parquet", [(70, 1, "other", True, None)], SHEET_ROWS
        ),
        str(tmp_path / "out"),
        max_matches=2,
        shared_pool=False,
        specimen_filter=False,
    )
    candidates_df = sheets.candidates(sheets_df, sheets.outline(sheets_df))
    assert collect_sorted_tuples(candidates_df, "sheet_id", "query", "component") == [
        (71, "urea blood", "Urea"),
        (71, "urea blood", "Urea"),
        (72, "zinc blood", "Zinc"),
    ]
    assert collect_sorted_tuples(published(spark, tmp_path / "out/report")) == [
        ("blood", 2, 3)
    ]

    for base_workbook in ("sheets.parquet", "merged/sheets"):
        paths = (
            str(tmp_path / name) for name in (base_workbook, "merged", "out/sheets")
        )
        decisions_df = merge_workbooks(spark, *paths)
        assert collect_sorted_tuples(decisions_df, "sheet_id", "row_count") == [
            (70, 1),
            (71, 5),
            (72, 4),
        ]


def test_max_queries_and_max_matches_limit_pool_size(spark, tiny_tables, tmp_path):
    inputs = get_table_paths(tiny_tables, "query_vocab", "lab_catalog", "sheet_rows")
    sheets_df = expand_dataset(
        spark, *inputs, str(tmp_path), max_queries=7, max_matches=2
    )
    sizes = [count for _, count in sheets_df.groupBy("sheet_id").count().collect()]
    assert 0 < len(sizes) <= 7 and len(set(sizes)) == 1 and 3 < sizes[0] <= 3 + 7 * 2


def test_merge_workbooks_is_idempotent(spark, odd, tmp_path):
    decisions_df = merge_workbooks(
        spark, get_table_path(odd, "sheet_rows"), str(tmp_path)
    )
    merged_df = published(spark, tmp_path / "sheets")
    expected_df = load(spark, odd, "sheet_rows").join(
        decisions_df.filter("kept"), "sheet_id", "left_semi"
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(expected_df)
    assert (
        merge_workbooks(spark, f"{tmp_path}/sheets", str(tmp_path))
        .filter("NOT kept")
        .isEmpty()
    )
    assert collect_sorted_tuples(
        published(spark, tmp_path / "sheets")
    ) == collect_sorted_tuples(merged_df)


def test_selection_and_sheet_generation_scale_to_many_original_queries(spark, any_plan):
    originals = [f"q{n:05d}" for n in range(20_000)]
    terms = [("original", query) for query in originals]
    terms += [
        ("component", "q00001"),
        ("system", ""),
        ("template", "{component}{system}"),
    ]
    selected_df = Vocabulary(make_df(spark, terms, VOCABULARY)).choose()
    pool_df = make_df(spark, [("1-1", *[None] * 4)], CATALOG)
    sheets_df = sheets.build_shared_pool_sheets(
        selected_df, pool_df, 7, at_most=20_000
    ).filter("row_no = 4")
    assert collect_sorted_tuples(sheets_df, "sheet_id", "query") == list(
        enumerate(originals, 8)
    )
