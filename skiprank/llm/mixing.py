"""Mixing sources to target weights by proportionate-fair scheduling, using only SQL expressions.

The mix is a sequence of slots, each holding one block from one source. Block j (zero-based) of a
source with weight w is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline. This meets every deadline, so
after t slots every source has received more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks
(Baruah et al., "Proportionate Progress", 1996).

Weights are integer shares of a period, which may be as long as the corpus and after which the
schedule repeats. The period is split into segments that are scheduled in parallel, with the same
result as sequential scheduling. The cost per slot is logarithmic in the number of sources. Each
row's slot is then derived from its rank within its source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.draws import DEFAULT_SEED, seeded_hash
from skiprank.llm.priority_queues import simulate_priority_queues
from skiprank.plans.groups import with_ordinal
from skiprank.plans.limits import task_count
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import prepare_lookup_table, shuffled

SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)

# Minimum segment length. Does not affect the results.
_SEGMENT_SLOTS = 256


def compute_damped_shares(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute shares that keep small sources in full and downsample those above the mean size.

    A source with r times the mean row count has weight ``min(r, r ** exponent)``. Its share is that
    weight in rows, rounded up, so every source gets a positive share, including the null source.
    """
    sizes, mean_size = materialize_with_aggregates(
        docs.groupBy("source").count(), "sources", F.avg("count")
    )
    damped_size = F.pow(F.col("count") / F.lit(mean_size), exponent) * F.lit(mean_size)
    return sizes.select(
        "source", F.least("count", F.ceil(F.round(damped_size, 6))).alias("share")
    )


def interleave_sources(
    docs: DataFrame, shares: DataFrame, block_rows: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row of ``docs`` a position in a weighted interleaving of the sources.

    ``shares`` has an integer ``share`` per ``source``; duplicate sources are summed. Its null-source
    row covers null and all unlisted sources as one group. Sources with no rows are excluded, and
    ``target_weight`` is renormalised over the rest. Each source is shuffled by a seeded hash of
    ``doc_id`` and split into blocks of ``block_rows``. Deadline ties are broken by ascending source.

    All rows and columns are preserved, including duplicates and null ids. The following columns are
    added or replaced: the row's ``block`` with its ``release``, ``deadline`` and ``slot``, the row's
    ``position``, and ``in_mix``. ``in_mix`` is true until the first source is exhausted, and
    positions are contiguous up to that point. Rows whose source has no positive share get nulls and
    are not in the mix. Empty input returns no rows.
    """
    lanes = _aggregate_lane_shares(shares)
    sort_key = seeded_hash(seed, "mix", "doc_id")
    # Rank within hash ranges (strata) of the sort key to spread a large source across all tasks.
    stratum = F.shiftright(
        sort_key, 64 - (4 * task_count(docs.sparkSession)).bit_length()
    )
    rows = docs.drop(*SCHEDULE_COLUMNS).select(
        F.struct("*").alias("row"),
        "source",
        sort_key.alias("lot"),
        stratum.alias("stratum"),
    )
    row_strata = _with_lane(docs.select("source", stratum.alias("stratum")), lanes)
    stratum_counts = materialize(
        row_strata.groupBy("lane", "stratum").count(), "strata"
    )
    active_lanes, period, num_lanes, horizon = _get_active_lanes(
        stratum_counts, lanes, block_rows
    )
    schedule = _build_schedule(active_lanes, period, num_lanes, horizon)
    first_gap = _find_first_gap(active_lanes, schedule, period, num_lanes)

    rank_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("stratum")
    ) - F.col("count")
    offsets = stratum_counts.select("lane", "stratum", rank_offset.alias("before"))
    offsets = offsets.join(shuffled(active_lanes.drop("blocks")), "lane", "left")
    rank_window = Window.partitionBy("lane", "stratum").orderBy("lot", "tie_breaker")
    rank = F.col("rank")
    share = F.col("share")
    block = F.col("block")
    ranked = (
        _with_lane(rows, lanes)
        .withColumn("tie_breaker", F.xxhash64(F.col("row").cast("string")))
        .withColumn("rank", F.row_number().over(rank_window) - 1)
        .join(prepare_lookup_table(offsets, "offsets"), ["lane", "stratum"])
        .withColumn("rank", rank + F.col("before"))
        .withColumn("block", F.when(F.isnotnull(share), _int_div(rank, block_rows)))
        .withColumn("ticket", _encode_ticket(block % share, period, num_lanes))
    )
    slot = _int_div(block, share) * period + F.col("offset")
    return ranked.join(schedule, "ticket", "left").select(
        "row.*",
        (share / period).alias("target_weight"),
        block,
        _release_time(block, share, period).alias("release"),
        _deadline_time(block, share, period).alias("deadline"),
        slot.alias("slot"),
        (slot * block_rows + rank % block_rows).alias("position"),
        F.coalesce(slot < first_gap, F.lit(False)).alias("in_mix"),
    )


def _aggregate_lane_shares(shares: DataFrame) -> DataFrame:
    """Sum ``share`` by ``lane``, a struct that wraps the source to make a null-safe join key."""
    share = F.greatest(F.sum(F.col("share").cast("long")), F.lit(0)).alias("share")
    return prepare_lookup_table(
        shares.groupBy(F.struct("source").alias("lane")).agg(share), "lanes"
    )


def _with_lane(df: DataFrame, lanes: DataFrame) -> DataFrame:
    listed_sources = lanes.select(F.col("lane.source").alias("listed"))
    joined = df.join(listed_sources, F.col("source") == F.col("listed"), "left")
    return joined.withColumn("lane", F.struct(F.col("listed").alias("source"))).drop(
        "listed"
    )


def _get_active_lanes(
    stratum_counts: DataFrame, lanes: DataFrame, block_rows: int
) -> tuple[DataFrame, int, int, int]:
    """Return the lanes with rows and a positive share, the period, the lane count and the horizon.

    Each lane has its ordinal (``number``) and its count of full ``blocks``. The horizon is the
    number of slots in the period that the lanes' rows can reach.
    """
    block_counts = stratum_counts.groupBy("lane").agg(
        _int_div(F.sum("count"), block_rows).alias("blocks")
    )
    share = F.col("share")
    active_lanes = block_counts.join(lanes, "lane").filter(share > 0)
    active_lanes, num_lanes, period = materialize_with_aggregates(
        active_lanes, "active", F.count("*"), F.sum(_to_wide_decimal(share))
    )
    num_lanes = max(num_lanes, 1)
    period = int(period or 1)
    if (period + 1) * num_lanes >= 2**63:
        raise InputError(
            f"{num_lanes} shares that add up to {period} overflow 64-bit integers"
        )
    numbered = with_ordinal(active_lanes, ["lane"], "number", at_most=num_lanes)
    max_deadline = F.max(_deadline_time(F.least("blocks", share - 1), share, period))
    numbered, horizon = materialize_with_aggregates(numbered, "numbered", max_deadline)
    return numbered, period, num_lanes, horizon or 0


def _build_schedule(
    active_lanes: DataFrame, period: int, num_lanes: int, horizon: int
) -> DataFrame:
    """Return the ``ticket`` scheduled at each ``offset`` of the period, up to ``horizon``."""
    # Each lane carries at most one block into the next segment, so no step has more rows than slots.
    segment_length = max(_SEGMENT_SLOTS, num_lanes)
    events = materialize(
        _build_queue_events(active_lanes, period, num_lanes, horizon, segment_length),
        "events",
    )
    carryover = _find_carryover_tickets(events, num_lanes, segment_length).withColumn(
        "time", F.col("queue") * segment_length
    )
    scheduled = simulate_priority_queues(
        events.drop("room").unionByName(carryover), segment_length + num_lanes
    )
    return prepare_lookup_table(
        scheduled.select("ticket", F.col("time").alias("offset")), "timetable"
    )


def _build_queue_events(
    active_lanes: DataFrame,
    period: int,
    num_lanes: int,
    horizon: int,
    segment_length: int,
) -> DataFrame:
    """Build an event for each slot and each ``ticket`` release, with its ``time`` and ``queue``.

    Each segment has its own queue. No slot is idle, so the queue length depends only on the
    releases. ``room`` is the minimum queue length after this or any later slot in the segment.
    """
    spark = active_lanes.sparkSession
    share = F.col("share")
    block_index = F.col("beat")
    row_id = F.col("id")
    time = F.col("time")
    is_slot = F.isnull("ticket")
    segment_start = F.col("queue") * segment_length
    bounds = {
        "first": segment_start,
        "end": F.least(segment_start + segment_length, F.lit(horizon)),
    }
    block_ranges = (
        spark.range(0, -(-horizon // segment_length) * num_lanes, 1, task_count(spark))
        .select(
            _int_div(row_id, num_lanes).alias("queue"),
            (row_id % num_lanes + 1).alias("number"),
        )
        .join(
            prepare_lookup_table(active_lanes.select("number", "share"), "lane-shares"),
            "number",
        )
        .withColumns(
            {
                name: _int_div(_to_wide_decimal(bound) * share + period - 1, period)
                for name, bound in bounds.items()
            }
        )
    )
    backlogs = block_ranges.groupBy("queue").agg(
        (F.sum("first") - segment_start).alias("backlog")
    )
    releases = (
        block_ranges.filter(F.col("first") < F.col("end"))
        .withColumn("beat", F.explode(F.sequence("first", F.col("end") - 1)))
        .select(
            _release_time(block_index, share, period),
            _encode_ticket(block_index, period, num_lanes),
        )
        .toDF("time", "ticket")
    )
    segment_window = Window.partitionBy("queue")
    net_growth = F.sum(F.when(is_slot, -1).otherwise(1)).over(
        segment_window.orderBy(time)
    )
    min_queue_length = F.min("queued").over(segment_window.orderBy(time.desc()))
    return (
        releases.unionByName(
            spark.range(horizon).toDF("time"), allowMissingColumns=True
        )
        .withColumn("queue", _int_div(time, segment_length))
        .join(shuffled(backlogs), "queue")
        .withColumn("queued", F.col("backlog") + net_growth)
        .select("queue", time, "ticket", min_queue_length.alias("room"))
    )


def _find_carryover_tickets(
    events: DataFrame, num_lanes: int, segment_length: int
) -> DataFrame:
    """Return each ``ticket`` still pending at the start of each segment (``queue``).

    Only tickets released before the segment boundary and due after it are candidates. They have
    lower priority than all other tickets, so whenever the queue shrinks to n, the n candidates due
    last remain. This is itself a priority queue problem: queue positions at the boundary are
    assigned from last to first, each to the latest-due ticket with at least that much ``room``.
    """
    segment = F.col("queue")
    deadline_segment = _int_div(
        _int_div(F.col("ticket"), num_lanes) - 1, segment_length
    )
    segment_minimums = events.groupBy((segment + 1).alias("border")).agg(
        F.min("room").alias("low")
    )
    min_queue_length = F.when(F.col("border") == segment + 1, F.col("room")).otherwise(
        F.col("low")
    )
    push_event = (-F.col("room"), -F.col("ticket"))
    pop_event = (-F.col("place").cast("long"), F.lit(None))
    boundary_events = (
        events.filter(segment < deadline_segment)
        .withColumn("border", F.explode(F.sequence(segment + 1, deadline_segment)))
        .join(shuffled(segment_minimums), "border")
        .withColumn(
            "room",
            F.min(min_queue_length).over(
                Window.partitionBy("ticket").orderBy("border")
            ),
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("border").orderBy("ticket"))
        )
        .select("border", F.stack(F.lit(2), *push_event, *pop_event))
        .toDF("queue", "time", "ticket")
    )
    return simulate_priority_queues(boundary_events, num_lanes).select(
        "queue", (-F.col("ticket")).alias("ticket")
    )


def _find_first_gap(
    active_lanes: DataFrame, schedule: DataFrame, period: int, num_lanes: int
) -> int:
    """Return the first slot assigned to a lane that has no full block left."""
    num_blocks = F.col("blocks")
    share = F.col("share")
    first_missing_blocks = active_lanes.withColumn(
        "ticket", _encode_ticket(num_blocks % share, period, num_lanes)
    )
    gap_slot = _int_div(num_blocks, share) * period + F.col("offset")
    return (
        first_missing_blocks.join(schedule, "ticket").agg(F.min(gap_slot)).first()[0]
        or 0
    )


def _encode_ticket(block_index: Column, period: int, num_lanes: int) -> Column:
    """Encode a lane's n-th block in a period as a priority key that sorts by deadline, then lane."""
    return (
        _deadline_time(block_index, F.col("share"), period) * num_lanes
        + F.col("number")
        - 1
    )


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _int_div(_to_wide_decimal(block) * period, share)


def _deadline_time(block: Column, share: Column, period: int) -> Column:
    return _int_div(_to_wide_decimal(block + 1) * period + share - 1, share)


def _to_wide_decimal(value: Column) -> Column:
    """Cast to decimal, since the product of two row counts can overflow 64 bits."""
    return value.cast("decimal(19, 0)")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
