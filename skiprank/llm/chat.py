r"""Rebuild conversations from event logs and render them for training, using only SQL expressions.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Message text is escaped by inserting a
backslash into every ``<|``, and an extra one into every ``<\|``, ``<\\|`` and so on. This prevents
special token injection, leaves ordinary text unchanged and is reversible. Roles are
percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiprank.functions.text import or_empty
from skiprank.plans.groups import GroupKey

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

EVENT_COLUMNS = ("conv_id", "seq", "message_id", "kind", "role", "text")
# Event kinds that discard a message's previous text. A 'delta' appends to it instead.
RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")


def replay_events(
    events: DataFrame, conversations: GroupKey | None = None
) -> DataFrame:
    """Return a log's final messages as ``conv_id``, ``turn`` (1-based), ``role`` and ``text``.

    Events are applied to their ``message_id`` in ``seq`` order. 'message', 'edit' and 'regenerate'
    set the text, 'delta' appends to it, and 'delete' removes the message until it is set again.
    Messages are ordered by their first event and take their latest non-null role.

    Duplicate events are dropped. Ties in ``seq`` are broken by kind and text, and a null ``seq``
    sorts last. Events with a null ``conv_id``, a null ``message_id`` or an unknown kind are
    ignored, as are extra columns. Null texts and roles become empty strings, and an empty log
    produces no rows.
    """
    is_known_kind = F.col("kind").isin("delta", *RESET_EVENT_KINDS)
    events = (
        events.select(*EVENT_COLUMNS)
        .dropna(subset=["conv_id", "message_id"])
        .filter(is_known_kind)
    )
    conversations = conversations or GroupKey.measure(events, "conv_id")
    return conversations.separately(events, _reduce_events)


def render_conversations(
    messages: DataFrame,
    trained_roles: tuple[str, ...] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Render ``replay_events`` output as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    The spans form the loss mask: the 0-based ``start`` and the ``length``, in code points, of each
    text from a trained role. Conversations longer than ``part_turns`` turns are split into parts
    to limit row size. Turns with empty text are kept.
    """
    part = F.floor((F.col("turn") - 1) / part_turns).alias("part")
    header = F.concat(
        F.lit(TURN_START), F.url_encode(or_empty("role")), F.lit("\n")
    ).alias("head")
    is_trained = F.col("role").isin(*trained_roles).alias("trained")
    turns = messages.select(
        "conv_id",
        part,
        "turn",
        is_trained,
        header,
        escape_special_tokens(or_empty("text")).alias("body"),
    ).withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))

    running_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    start = (
        F.sum(F.length("piece")).over(running_window)
        - F.length("piece")
        + F.length("head")
    )
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    return (
        turns.withColumn("span", F.when(F.col("trained"), span))
        .groupBy("conv_id", "part")
        .agg(
            _joined("piece", F.col("turn")).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        line_end = F.instr(raw_turn, "\n")
        role = F.substring(
            raw_turn, len(TURN_START) + 1, line_end - len(TURN_START) - 1
        )
        text = unescape_special_tokens(F.substr(raw_turn, line_end + 1))
        return F.struct(F.url_decode(role).alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated with no separator."""
    texts = F.transform(
        loss_spans,
        lambda s: unescape_special_tokens(formatted.substr(s.start + 1, s.length)),
    )
    return F.array_join(texts, "")


def audit_conversations(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums of each one's turns and loss text.

    SHA-256 cannot be computed separately per part, so each conversation must fit in a single row.
    """
    formatted = F.col("formatted")
    part = F.col("part")
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    parts = rendered.withColumn("turns", parse_turns(formatted)).withColumns(
        {
            "lines": F.array_join(lines, ""),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(_joined("lines", part), 256).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sha2(_joined("loss", part), 256).alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )


def _reduce_events(events: DataFrame, conversations: GroupKey) -> DataFrame:
    sort_key = F.col("order")
    message_window = Window.partitionBy("conv_id", "message_id")
    is_reset = F.col("kind").isin(*RESET_EVENT_KINDS)
    deduplicated = (
        conversations.gather(events)
        .distinct()
        .withColumn(
            "order", F.struct(F.isnull("seq"), "seq", ~is_reset, "kind", "text", "role")
        )
    )
    role_by_seq = F.when(F.isnotnull("role"), F.struct(F.isnull("seq"), "seq", "role"))
    events_with_state = deduplicated.withColumns(
        {
            "opened": F.min("seq").over(message_window),
            "last_reset": F.max(F.when(is_reset, sort_key)).over(message_window),
            "role": F.max(role_by_seq).over(message_window)["role"],
        }
    )
    # Drop events before the last reset, so only those that make up the final text are collected.
    messages = (
        events_with_state.filter(
            F.isnull("last_reset") | (sort_key >= F.col("last_reset"))
        )
        .groupBy("conv_id", "message_id", "opened", "role")
        .agg(
            _joined("text", sort_key).alias("text"),
            F.every(F.col("kind") != "delete").alias("live"),
        )
        .filter("live")
    )
    turn_order = [F.asc_nulls_last("opened"), "message_id"]
    turns = conversations.with_position(messages, turn_order, "turn")
    return turns.select("conv_id", "turn", or_empty("role").alias("role"), "text")


def _joined(text_col: str, sort_key: Column) -> Column:
    """Return an aggregate that concatenates a group's ``text_col`` values in ``sort_key`` order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_key, text_col)))[text_col], ""
    )
