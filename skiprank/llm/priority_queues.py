"""What priority queues would serve at each of their slots, in SQL expressions alone.

Playing a queue through takes a step per slot, each as long as the queue. But which slots the more
urgent half of the tickets get depends only on when these arrive, and is a running sum. The other
slots go to the other half. So queues are halved until they are short, and only then played through.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiprank.llm.columns import let
from skiprank.plans.limits import task_count

# A queue of at most this many tickets is played through inside one row.
SHORT_QUEUE = 512

_HALVINGS_PER_SHUFFLE = 6


def simulate_priority_queues(events: DataFrame, most_tickets: int) -> DataFrame:
    """The ``ticket`` that each ``queue`` serves at each ``time``.

    An event is the arrival of a ticket or, if its ticket is null, a slot. A slot serves the least
    ticket that has arrived by its time and still waits. A queue has at most ``most_tickets``, all
    different. Idle slots and tickets that are never served give no rows.
    """
    tasks = task_count(events.sparkSession)
    is_slot = F.isnull("ticket")
    events = events.select(
        "queue", "time", "ticket", F.lit(0).cast("long").alias("part")
    )
    events = events.repartition(tasks, "queue")
    if halvings := (math.ceil(most_tickets / SHORT_QUEUE) - 1).bit_length():
        rank = (
            F.row_number().over(Window.partitionBy("queue").orderBy(is_slot, "ticket"))
            - 1
        )
        ranked = events.withColumn("leaf", F.floor(rank / SHORT_QUEUE))
        events = _split_by_priority(ranked, F.lit(True)).filter(F.col("part") == 0)
        for done, bit in enumerate(reversed(range(halvings)), 1):
            events = _split_by_priority(events, F.getbit("leaf", F.lit(bit)) == 0)
            if done % _HALVINGS_PER_SHUFFLE == 0 or not bit:
                events = events.repartition(tasks, "queue", "part")

    in_time = F.sort_array(
        F.collect_list(F.struct("time", is_slot.alias("is_slot"), "ticket"))
    )
    queues = events.groupBy("queue", "part").agg(in_time.alias("events"))
    times = F.filter("events", lambda event: event.is_slot).time.alias("time")
    served = F.inline(
        F.arrays_zip(times, _simulate_slots(F.col("events.ticket")).alias("ticket"))
    )
    return queues.select("queue", served).filter(F.isnotnull("ticket"))


def _split_by_priority(events: DataFrame, is_urgent: Column) -> DataFrame:
    """Split each part into its urgent tickets with the slots that they take, and all the rest."""
    is_slot = F.isnull("ticket")
    balance = F.col("balance")
    in_time = Window.partitionBy("queue", "part").orderBy("time", is_slot)
    so_far, before = (
        in_time.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    change = F.when(is_slot, -1).otherwise(is_urgent.cast("int"))
    # A slot finds no urgent ticket exactly when it takes the balance to a new low.
    is_left_over = balance < F.least(F.min(balance).over(before), F.lit(0))
    half = F.when(is_slot, is_left_over).otherwise(~is_urgent).cast("int")
    balanced = events.withColumn("balance", F.sum(change).over(so_far))
    return balanced.withColumn("part", 2 * F.col("part") + half).drop("balance")


def _simulate_slots(tickets: Column) -> Column:
    """The ticket that each slot serves. Among the arriving tickets a slot is a null."""

    def step(state: Column, ticket: Column) -> Column:
        def serve(least: Column) -> Column:
            waiting = F.coalesce(F.array_remove(state.waiting, least), state.waiting)
            return _queue_state(waiting, F.array_append(state.served, least))

        arrived = _queue_state(F.array_append(state.waiting, ticket), state.served)
        return F.when(
            ticket.isNull(), let(F.array_min(state.waiting), serve)
        ).otherwise(arrived)

    nothing = F.array().cast("array<long>")
    return F.aggregate(tickets, _queue_state(nothing, nothing), step).served


def _queue_state(waiting: Column, served: Column) -> Column:
    return F.struct(waiting.alias("waiting"), served.alias("served"))
