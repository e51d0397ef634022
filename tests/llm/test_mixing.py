"""Tests that mixing is earliest-deadline-first and stays within one block of the target weights."""

import heapq
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skiprank.errors import InputError
from skiprank.llm import priority_queues, queries
from skiprank.llm.mixing import compute_damped_shares, interleave_sources
from tests.support import make_df, settings, collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, source string"
SHARES_SCHEMA = "source string, share long"


def make_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(spark, list(enumerate(sources)), DOCS_SCHEMA)


def reference_schedule(weights, block_counts):
    served = Counter()
    while True:
        released = [
            s for s in weights if math.floor(served[s] / weights[s]) <= served.total()
        ]
        source = min(
            released, key=lambda s: (math.ceil((served[s] + 1) / weights[s]), s)
        )
        if served[source] == block_counts[source]:
            return
        served[source] += 1
        yield source


@pytest.mark.parametrize("block_rows", [1, 3])
def test_schedule_matches_sequential_reference(spark, block_rows):
    shares = {"a": 31, "b": 2, "c": 2, "d": 2, "e": 7, "f": 1}
    sizes = {"a": 500, "b": 40, "c": 26, "d": 90, "e": 100, "f": 30}
    docs = make_corpus(spark, **sizes).repartition(5)
    mixed_df = interleave_sources(
        docs, make_df(spark, list(shares.items()), SHARES_SCHEMA), block_rows
    )
    rows = collect_sorted_tuples(
        mixed_df, "position", "source", "in_mix", "release", "slot", "deadline"
    )
    assert len({row[0] for row in rows}) == sum(sizes.values())
    assert all(release <= slot < deadline for *_, release, slot, deadline in rows)

    weights = {source: Fraction(share, 45) for source, share in shares.items()}
    order = list(
        reference_schedule(weights, {s: n // block_rows for s, n in sizes.items()})
    )
    expected_sources = [source for source in order for _ in range(block_rows)]
    assert [row[:2] for row in rows if row[2]] == list(enumerate(expected_sources))
    for num_slots in range(len(order) + 1):
        assert all(
            abs(order[:num_slots].count(s) - weights[s] * num_slots) < 1 for s in shares
        )


def test_handles_edge_case_rows_and_unlisted_absent_or_excluded_sources(
    spark, any_plan
):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, None),
        (5, "unlisted"),
        (6, "excluded"),
    ]
    docs = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCS_SCHEMA}, lane string, slot string",
    )
    shares = [("a", 1), ("a", 1), (None, 2), ("absent", 9), ("excluded", None)]
    mixed_df = interleave_sources(docs, make_df(spark, shares, SHARES_SCHEMA))
    assert collect_sorted_tuples(
        mixed_df.select("slot", F.col("source").eqNullSafe("a"), "in_mix", "lane")
    ) == [
        (None, False, False, "x"),
        *((slot, slot % 2 == 1, slot < 4, "x") for slot in (0, 1, 2, 3, 5)),
    ]


def test_damped_shares_downweight_large_sources_and_preserve_small_ones(spark):
    docs = make_corpus(spark, large=400, mean=90, x=4, y=3, z=3)
    expected = [("large", 200), ("mean", 90), ("x", 4), ("y", 3), ("z", 3)]
    assert collect_sorted_tuples(compute_damped_shares(docs)) == expected


def test_schedules_all_rows_of_rare_and_null_sources(spark):
    docs = make_corpus(spark, rare=10, small=38, **{f"s{n}": 1000 for n in range(20)})
    docs = docs.union(make_df(spark, [(-n, None) for n in (1, 2, 3)], DOCS_SCHEMA))
    rows = collect_sorted_tuples(
        corpus_pipeline.mix_sources(spark, docs, ""), "position", "source"
    )
    source_counts = Counter(source for _, source in rows)
    assert (source_counts["rare"], source_counts["small"], source_counts[None]) == (
        10,
        38,
        3,
    )
    assert [position for position, _ in rows] == list(range(len(rows)))


@pytest.mark.parametrize(
    "sizes",
    [[7001, 2503, 997, 31, 7, 3, 2, 1], [900, 333, *(1 + n % 5 for n in range(300))]],
    ids=["long-period", "many-sources"],
)
def test_segmented_schedule_matches_sequential_reference(spark, sizes):
    shares = {f"s{n}": size for n, size in enumerate(sizes)}
    mixed_df = interleave_sources(
        make_corpus(spark, **shares),
        make_df(spark, list(shares.items()), SHARES_SCHEMA),
    )
    weights = {source: Fraction(share, sum(sizes)) for source, share in shares.items()}
    order = list(reference_schedule(weights, shares))
    assert len(order) == sum(sizes)
    assert collect_sorted_tuples(
        mixed_df.filter("in_mix"), "position", "source"
    ) == list(enumerate(order))


def test_split_priority_queues_match_heapq(spark, monkeypatch):
    monkeypatch.setattr(priority_queues, "SHORT_QUEUE", 8)
    rng, events, expected = random.Random(1), [], []
    for queue in range(20):
        queue_events = [
            (rng.randrange(60), priority) for priority in range(rng.randrange(60))
        ]
        queue_events += [
            (time, None) for time in rng.sample(range(60), rng.randrange(60))
        ]
        heap = []
        events = events + [(queue, *event) for event in queue_events]
        for time, priority in sorted(
            queue_events, key=lambda event: (event[0], event[1] is None)
        ):
            if priority is not None:
                heapq.heappush(heap, priority)
            elif heap:
                expected.append((queue, time, heapq.heappop(heap)))
    events = make_df(spark, events, "queue long, time long, ticket long")
    assert (
        collect_sorted_tuples(priority_queues.simulate_priority_queues(events, 60))
        == expected
    )


def test_schedule_with_thousands_of_sources_matches_sequential_reference(spark):
    shares = {f"s{n:04}": 1 + n % 4 + 3000 * (n == 7) for n in range(3000)}
    period = sum(shares.values())
    blocks_by_release = defaultdict(list)
    for source, share in shares.items():
        for block in range(share):
            blocks_by_release[block * period // share].append(
                (-(-(block + 1) * period // share), source)
            )
    heap, order = [], []
    for slot in range(period):
        for block in blocks_by_release[slot]:
            heapq.heappush(heap, block)
        order.append((slot, heapq.heappop(heap)[1]))
    mixed_df = interleave_sources(
        make_corpus(spark, **shares),
        make_df(spark, list(shares.items()), SHARES_SCHEMA),
    )
    assert (
        collect_sorted_tuples(mixed_df.filter("in_mix"), "position", "source") == order
    )


def test_query_assigns_unique_position_to_each_document(spark, tiny_tables):
    positions = collect_sorted_tuples(
        queries.source_schedule(spark, tiny_tables).select("position").dropna()
    )
    assert len(set(positions)) == queries.load(spark, tiny_tables, "documents").count()


def test_skewed_source_is_ranked_across_partitions(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("hot").alias("source")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = interleave_sources(docs, compute_damped_shares(docs)).filter(
            "in_mix"
        )
        partition_sizes = [
            count
            for _, count in mixed_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 7000


def test_handles_empty_input_and_rejects_oversized_period(spark):
    empty_df = make_df(spark, [], DOCS_SCHEMA)
    assert (
        collect_sorted_tuples(
            interleave_sources(empty_df, compute_damped_shares(empty_df))
        )
        == []
    )
    with pytest.raises(InputError, match="add up"):
        interleave_sources(
            make_corpus(spark, a=1, b=1),
            make_df(spark, [("a", 2**62), ("b", 1)], SHARES_SCHEMA),
        )
