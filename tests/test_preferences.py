"""Tests for click-derived preferences, preference graph algorithms and Bradley-Terry strengths."""

import random
from collections import Counter

import pytest

from skiprank.jobs.preferences import estimate_strengths
from skiprank.learning.strengths import fit_strengths
from skiprank.operators import votes
from skiprank.operators.chains import shortest_chains
from skiprank.operators.clicks import skip_above_pairs
from skiprank.operators.cycles import find_cycle_groups
from skiprank.plans.limits import IN_MEMORY_ROWS
from skiprank.queries.pairs import preference_strengths
from skiprank.schemas import PREFERENCE_COLUMNS, PREFERENCE_TYPES, build_schema
from tests.support import (
    connect_duckdb,
    make_df,
    published,
    settings,
    collect_sorted_tuples,
)

PREFERENCES_SCHEMA = build_schema(**PREFERENCE_TYPES)


@pytest.mark.parametrize(
    ("clicks", "expected"),
    [
        ([False, True, False, True, False], ["ba", "da", "dc"]),
        ([False, None, True], ["ca"]),
        ([False, False], []),
        ([True, False], []),
        ([True, True], []),
    ],
)
def test_clicked_result_is_preferred_over_results_skipped_above_it(
    spark, clicks, expected
):
    rows = [(1, i + 1, "q", "abcde"[i], clicked) for i, clicked in enumerate(clicks)]
    schema = (
        "list_id long, position long, query string, loinc_num string, clicked boolean"
    )
    pairs_df = skip_above_pairs(make_df(spark, rows * 2, schema))
    assert [
        "".join(pair)
        for pair in collect_sorted_tuples(pairs_df, *PREFERENCE_COLUMNS[1:])
    ] == expected


def test_shortest_paths_over_majority_preferences_match_floyd_warshall(spark, any_plan):
    rng = random.Random(8)
    doc_ids = [f"d{n}" for n in range(45)]
    rows = [("q", *rng.sample(doc_ids, 2)) for _ in range(1500)]
    rows += [("q", "top", "d0"), ("q", "above", "top"), ("other", "d1", "top")]
    counts = Counter(rows)
    hops = {(q, a, b): 1 for q, a, b in counts if counts[q, a, b] > counts[q, b, a]}
    for via in [*doc_ids, "top"]:
        incoming = [(a, n) for (q, a, b), n in hops.items() if (q, b) == ("q", via)]
        outgoing = [(b, n) for (q, a, b), n in hops.items() if (q, a) == ("q", via)]
        for a, hops_in in incoming:
            for b, hops_out in outgoing:
                hops["q", a, b] = min(hops.get(("q", a, b), 99), hops_in + hops_out)
    paths_df = shortest_chains(
        votes.majority_preferences(make_df(spark, rows, PREFERENCES_SCHEMA))
    )
    assert collect_sorted_tuples(paths_df) == sorted(
        (q, a, b, n) for (q, a, b), n in hops.items() if a != b
    )


def test_cycle_groups_are_strongly_connected_components(spark, any_plan):
    cycle = [f"c{n:02d}" for n in range(40)]
    rows = [("q", a, b) for a, b in zip(cycle, cycle[1:] + cycle[:1])]
    rows += [("q", "c07", "x"), ("q", "x", "y"), ("q", "y", "x"), ("q", "y", "a")]
    rows += [("other", "c01", "c00")]
    expected = [
        ("other", "c00", "c00", 1),
        ("other", "c01", "c01", 1),
        ("q", "a", "a", 1),
    ]
    expected += [("q", doc_id, "c00", 40) for doc_id in cycle] + [
        ("q", d, "x", 2) for d in "xy"
    ]
    assert (
        collect_sorted_tuples(
            find_cycle_groups(make_df(spark, rows * 2, PREFERENCES_SCHEMA))
        )
        == expected
    )


def test_cycle_detection_handles_chain_deeper_than_recursion_limit(spark):
    rows = [("q", f"d{n}", f"d{n + 1}") for n in range(5000)]
    assert (
        find_cycle_groups(make_df(spark, rows, PREFERENCES_SCHEMA))
        .filter("group_size = 1")
        .count()
        == 5001
    )


def assert_expected_wins_match(fitted_rows, preferences):
    strengths = {(row.query, row.loinc_num): row.strength for row in fitted_rows}
    wins, losses = Counter(), Counter()
    expected_wins = {doc_key: 2 * s / (s + 1) for doc_key, s in strengths.items()}
    for query, a, b in preferences:
        win_probability = strengths[query, a] / (
            strengths[query, a] + strengths[query, b]
        )
        wins[query, a] += 1
        losses[query, b] += 1
        expected_wins[query, a] += win_probability
        expected_wins[query, b] += 1 - win_probability
    assert len(fitted_rows) == len(wins + losses)
    for row in fitted_rows:
        doc_key = row.query, row.loinc_num
        assert (row.wins, row.losses) == (wins[doc_key], losses[doc_key])
        assert expected_wins[doc_key] == pytest.approx(row.wins + 1, rel=0.01)


def load_decided_pairs(folder):
    columns = ", ".join(PREFERENCE_COLUMNS)
    predicate = "preferred_doc_id <> not_preferred_doc_id"
    return (
        connect_duckdb(folder)
        .sql(f"SELECT {columns} FROM stored_pairs WHERE {predicate}")
        .fetchall()
    )


def test_strengths_fit_observed_wins_on_edge_case_pairs(spark, any_plan, odd):
    assert_expected_wins_match(
        preference_strengths(spark, odd).collect(), load_decided_pairs(odd)
    )


def test_strengths_fit_observed_wins_on_standard_pairs(spark, tables):
    assert_expected_wins_match(
        preference_strengths(spark, tables).collect(), load_decided_pairs(tables)
    )


def test_unconverged_queries_are_reported(spark, any_plan, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("skiprank.learning.strengths._MAX_ITERATIONS", 1)
    strengths_df = estimate_strengths(
        spark, f"{odd}/stored_pairs.parquet", str(tmp_path)
    )
    unbalanced_queries = collect_sorted_tuples(
        strengths_df.filter("wins <> losses").select("query").distinct()
    )
    assert (
        collect_sorted_tuples(published(spark, tmp_path / "unsettled_queries"))
        == unbalanced_queries
        != []
    )


def test_strengths_converge_on_chain_of_unanimous_votes(spark):
    rows = [("q", f"d{n}", f"d{n + 1}") for n in range(20)] * 300
    assert_expected_wins_match(
        fit_strengths(
            votes.tally_votes(make_df(spark, rows, PREFERENCES_SCHEMA))
        ).collect(),
        rows,
    )


def test_distributed_fit_converges_on_chain_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr("skiprank.learning.strengths._MAX_ITERATIONS", 50)
    rows = [("q", f"d{n}", f"d{n + 1}") for n in range(20)] * 300
    rows += [("short", "a", "b"), ("short", "b", "c")]
    with settings(spark, {IN_MEMORY_ROWS.key: "1"}):
        fitted_rows = fit_strengths(
            votes.tally_votes(make_df(spark, rows, PREFERENCES_SCHEMA))
        ).collect()
    assert all(row.settled for row in fitted_rows)
    assert_expected_wins_match(fitted_rows, rows)


@pytest.mark.parametrize("links, count", [(150, 100_000), (400, 1_000_000)])
def test_strengths_converge_on_long_chain_with_high_vote_counts(spark, links, count):
    tallies = [("q", f"d{n:03d}", f"d{n + 1:03d}", count, 0) for n in range(links)]
    schema = "query string, doc_a string, doc_b string, a_wins long, b_wins long"
    fitted_rows = collect_sorted_tuples(
        fit_strengths(make_df(spark, tallies, schema)).drop("settled")
    )
    for i, (_, _, wins, _, strength) in enumerate(fitted_rows):
        neighbor_strengths = [
            fitted_rows[n][-1] for n in (i - 1, i + 1) if 0 <= n <= links
        ]
        expected_wins = 2 * strength / (strength + 1) + sum(
            count * (strength / (strength + s)) for s in neighbor_strengths
        )
        assert expected_wins == pytest.approx(wins + 1, rel=0.01)
