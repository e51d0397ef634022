"""Exact substring deduplication: remove passages that already occur in an earlier document.

A *window* is a substring of ``min_length`` bytes. A window is a repeat if it also occurs in a
document with a smaller id, as determined by its matching statistic against a run-length
Burrows-Wheeler index of earlier text. An index of the whole corpus would not fit in a single task,
so it is sharded by content:

1. A window's *anchor* is its minimizer: the minimum hash over its substrings of half its length.
   Equal windows have equal anchors, and adjacent windows usually share one, so they are shuffled
   together as a *passage*.
2. Anchors are counted. A passage is sent to its anchor's shard only if the anchor occurs in
   multiple documents.
3. Each shard indexes the passages of earlier documents and queries it with those of later ones.
4. A hot anchor (one with very many passages) is salted across several shards. Windows with no match
   in their own split are compared in a second round, sharded by a hash of the whole window.

The texts are shuffled once, into chunks of bounded size, and all three passes reuse that shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skiprank.errors import InputError
from skiprank.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    find,
    slice_by_budget,
    ranges,
    find_runs,
    splitmix64,
    start_offsets,
)
from skiprank.llm.run_length_index import RunLengthIndex, PartitionedStrings
from skiprank.plans.limits import task_count

_INT, _LONG = pa.int32(), pa.int64()
# An anchor is identified by its shard and a 32-bit tag, and has a document and a passage count.
_LIST_COLUMNS = ("tags", "documents", "passages")
_ANCHOR_SCHEMA = pa.schema(
    {"shard": _INT, "chunk": _INT} | dict.fromkeys(_LIST_COLUMNS, pa.list_(_INT))
)
# A passage starts at ``offset`` in its chunk. A row with a null passage is a match result:
# ``repeats`` is a bitmask of the repeated windows, starting from that offset.
_PASSAGE_SCHEMA = pa.schema(
    {
        "shard": _INT,
        "chunk": _INT,
        "owner": _LONG,
        "is_split": pa.bool_(),
        "repeats": _LONG,
        "offset": _INT,
        "tag": _INT,
        "passage": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": _LONG, "end": _LONG})
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "n_bytes": _LONG,
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

_MAX_WINDOWS = 60
_SLAB_BYTES = 2**17
_INDEX_BYTES = 2**19
_CHUNKS_PER_TASK = 8


@dataclass(frozen=True)
class _Layout:
    min_length: int
    shards: int
    group_passages: int

    @property
    def windows(self) -> int:
        """Maximum number of adjacent windows that can share the same anchor substring."""
        return min(_MAX_WINDOWS, self.min_length // 2 + 1)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    chunk_bytes: int = 2**22,
    group_passages: int = 2000,
) -> DataFrame:
    """Remove from each ``text`` the bytes covered by a repeat of at least ``min_length`` bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the text's UTF-8 length), ``spans`` (the
    maximal removed ranges, as ``start`` and ``end`` byte offsets), ``kept`` (the remaining bytes)
    and ``text`` (``kept`` decoded, with partially removed characters replaced by U+FFFD). Repeats
    are detected on the original input and never cross document boundaries. Repetition within a
    single document is ignored.

    Null text is treated as empty. Rows with the same id do not affect each other, and null ids sort
    last. Other columns are ignored, and empty input produces no rows. ``chunk_bytes`` is the target
    input size per UDF call, and hot anchors are split into groups of about ``group_passages``
    passages; neither affects the result. Texts are searched in full, regardless of length.
    """
    if min_length < 1:
        raise InputError(f"a repeat must be at least one byte long, not {min_length}")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes).toDF(
        "doc_id", "bytes"
    )
    total_bytes = texts.agg(F.sum(F.length("bytes") + min_length)).first()[0] or 0
    min_tasks = task_count(docs.sparkSession)
    layout = _Layout(
        min_length, max(min_tasks, math.ceil(total_bytes / chunk_bytes)), group_passages
    )
    num_tasks = max(min_tasks, layout.shards // _CHUNKS_PER_TASK)
    chunks = _assign_chunks(texts, layout.shards, num_tasks).groupBy("chunk")

    def apply_per_group(
        groups: GroupedData, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        def process_group(rows: pa.Table) -> pa.Table:
            return func(layout, rows)

        return groups.applyInArrow(process_group, from_arrow_schema(schema))

    def apply_per_shard(
        rows: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        return apply_per_group(
            rows.repartition(num_tasks, "shard").groupBy("shard"), func, schema
        )

    def cogroup_with_texts(
        rows: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        def process_cogroup(chunk_texts: pa.Table, chunk_rows: pa.Table) -> pa.Table:
            return func(layout, chunk_texts, chunk_rows)

        cogrouped = chunks.cogroup(
            rows.repartition(num_tasks, "chunk").groupBy("chunk")
        )
        return cogrouped.applyInArrow(process_cogroup, from_arrow_schema(schema))

    anchors = apply_per_shard(
        apply_per_group(chunks, _list_anchors, _ANCHOR_SCHEMA),
        _count_anchors,
        _ANCHOR_SCHEMA,
    )
    passages = cogroup_with_texts(anchors, _extract_passages, _PASSAGE_SCHEMA)
    first_round = apply_per_shard(passages, _match_shard, _PASSAGE_SCHEMA)
    matches = apply_per_shard(first_round, _match_shard, _PASSAGE_SCHEMA).select(
        "chunk", "offset", "repeats"
    )
    cleaned = cogroup_with_texts(matches, _remove_repeated_spans, _CLEANED_SCHEMA)
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _assign_chunks(texts: DataFrame, num_chunks: int, num_tasks: int) -> DataFrame:
    """Hash-partition the texts into chunks and flag exact duplicates of an earlier document.

    Duplicates do not need to be searched. Each chunk that contains one receives a marker row with
    null bytes and the minimum id for that text, which avoids shuffling a large group of duplicates
    to a single task.
    """
    digest = F.unhex(F.sha2("bytes", 256))
    chunk_id = F.pmod(F.xxhash64("doc_id", "digest"), num_chunks).cast("int")
    texts = texts.withColumn("digest", digest).withColumn("chunk", chunk_id)
    originals = (
        texts.groupBy("digest")
        .agg(F.min("doc_id"), F.collect_set("chunk"), F.count("*"))
        .toDF("digest", "doc_id", "chunks", "copies")
        .where(F.col("copies") > 1)
        .select("digest", "doc_id", F.explode("chunks").alias("chunk"))
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("chunk", "digest"))
    return (
        texts.unionByName(originals, allowMissingColumns=True)
        .repartition(num_tasks, "chunk")
        .withColumn("is_copy", ~min_doc_id.eqNullSafe(F.col("doc_id")))
        .where(F.isnotnull("bytes"))
    )


@dataclass(frozen=True)
class _Chunk:
    """A chunk's texts, concatenated in a deterministic order so offsets agree across passes."""

    rows: pa.Table
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    is_copy: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("is_copy", "doc_id", "digest")]
        )
        data, lengths = _flatten_strings(rows["bytes"])
        is_copy = rows["is_copy"].to_numpy()
        return cls(
            rows.drop_columns("bytes"), data, start_offsets(lengths), lengths, is_copy
        )

    def passages(self, layout: _Layout) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the anchor, row, offset and window count of every passage, one slab at a time."""
        search_data = self.data[: self.lengths[~self.is_copy].sum()]
        window_ends = self.starts + self.lengths - layout.min_length + 1
        for base in range(0, len(search_data) - layout.min_length + 1, _SLAB_BYTES):
            slab = search_data[base : base + _SLAB_BYTES + layout.min_length - 1]
            anchors = _substring_hashes(slab, layout.min_length - layout.windows + 1)
            anchors = _sliding_minimum(anchors, layout.windows)
            is_start = run_start_mask(anchors)
            is_start[
                self.starts[
                    (base <= self.starts) & (self.starts < base + len(is_start))
                ]
                - base
            ] = 1
            run_start = np.flatnonzero(is_start)
            row = np.searchsorted(self.starts, run_start + base, "right") - 1
            length = np.minimum(
                np.diff(run_start, append=len(is_start)),
                window_ends[row] - base - run_start,
            )
            # Periodic text can keep the same anchor indefinitely, so split long runs into passages.
            num_passages = -(-np.maximum(length, 0) // layout.windows)
            run_start, row, length = (
                np.repeat(values, num_passages) for values in (run_start, row, length)
            )
            offset_in_run = ranges(0, num_passages) * layout.windows
            num_windows = np.minimum(length - offset_in_run, layout.windows)
            yield anchors[run_start], row, base + run_start + offset_in_run, num_windows


def _list_anchors(layout: _Layout, rows: pa.Table) -> pa.Table:
    """List the chunk's anchors by shard, with their document and passage counts."""
    slabs = [(anchor, row) for anchor, row, _, _ in _Chunk.of(rows).passages(layout)]
    if not slabs:
        return _ANCHOR_SCHEMA.empty_table()
    anchor, row = map(np.concatenate, zip(*slabs))
    address = _shard_addresses(anchor, layout)
    order = np.argsort(address, kind="stable")
    address = address[order]
    run_starts, passage_counts = find_runs(address)
    doc_counts = np.add.reduceat(run_start_mask(address, row[order]), run_starts)
    chunk_ids = np.full(len(run_starts), rows["chunk"][0].as_py())
    return _pack_anchors(
        address[run_starts] >> 32,
        chunk_ids,
        address[run_starts],
        doc_counts,
        passage_counts,
    )


def _count_anchors(layout: _Layout, lists: pa.Table) -> pa.Table:
    """Return each chunk's anchors that occur in multiple documents, with their global counts."""
    shard, chunk, tags, *counts = _unpack_anchors(lists)
    _, anchor_idx = np.unique(tags, return_inverse=True)
    doc_counts, passage_counts = (
        np.minimum(np.bincount(anchor_idx, n), 2**31 - 1)[anchor_idx] for n in counts
    )
    return _pack_anchors(
        *(c[doc_counts > 1] for c in (shard, chunk, tags, doc_counts, passage_counts))
    )


def _extract_passages(layout: _Layout, rows: pa.Table, shared: pa.Table) -> pa.Table:
    """Extract the chunk's passages that have a shared anchor, keyed by destination shard."""
    shards, _, tags, _, passage_counts = _unpack_anchors(shared)
    shared_addresses = shards.astype(np.int64) << 32 | tags.view(np.uint32)
    order = np.argsort(shared_addresses)
    shared_addresses = shared_addresses[order]
    num_splits = -(-passage_counts[order] // layout.group_passages)

    chunk = _Chunk.of(rows)
    chunk_id = rows["chunk"][0].as_py()
    doc_ids = chunk.rows["doc_id"].fill_null(2**63 - 1).to_numpy()
    tables = [_PASSAGE_SCHEMA.empty_table()]
    for anchor, row, offset, num_windows in chunk.passages(layout):
        matched, anchor_idx = find(shared_addresses, _shard_addresses(anchor, layout))
        salt = (chunk_id % num_splits[anchor_idx]).astype(np.uint64)
        address = _shard_addresses(anchor[matched] + salt * GOLDEN_GAMMA, layout)
        tables.append(
            _build_passage_table(
                shard=address >> 32,
                tag=address.astype(np.int32),
                chunk=np.full(len(matched), chunk_id),
                offset=offset[matched],
                owner=doc_ids[row[matched]],
                is_split=num_splits[anchor_idx] > 1,
                passage=_pieces(
                    chunk.data,
                    offset[matched],
                    num_windows[matched] + layout.min_length - 1,
                ),
            )
        )
    return pa.concat_tables(tables)


def _match_shard(layout: _Layout, rows: pa.Table) -> pa.Table:
    """Match a shard's passages, and forward unmatched windows of split anchors to round two."""
    prior_matches = rows.filter(pc.is_null(rows["passage"])).cast(_PASSAGE_SCHEMA)
    rows = rows.filter(pc.is_valid(rows["passage"]))
    if not len(rows):
        return prior_matches
    encoded = rows["passage"].combine_chunks().dictionary_encode()
    (data, lengths), passage_id = (
        _flatten_strings(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    shard, chunk, offset, owner, tag, is_split = (
        rows[name].to_numpy()
        for name in ("shard", "chunk", "offset", "owner", "tag", "is_split")
    )

    # Search identical passages at most twice: for their earliest document and for their latest.
    order = np.lexsort([owner, tag.astype(np.int64) << 32 | passage_id])
    first, count = find_runs(tag[order], passage_id[order])
    is_later = owner[order] > np.repeat(owner[order[first]], count)
    first, count = find_runs(tag[order], passage_id[order], is_later)
    last = order[first + count - 1]
    candidates = PartitionedStrings(
        data,
        start_offsets(lengths)[passage_id[last]],
        lengths[passage_id[last]],
        tag[last],
    )
    repeats = np.empty(len(rows), np.int64)
    repeats[order] = np.repeat(
        _repeated_window_masks(candidates, owner[last], ~is_later[first], layout), count
    )
    has_match = repeats != 0
    new_matches = _build_passage_table(
        shard=shard[has_match],
        chunk=chunk[has_match],
        offset=offset[has_match],
        repeats=repeats[has_match],
    )

    all_windows_mask = (1 << lengths[passage_id] - layout.min_length + 1) - 1
    row, window = _set_bit_indices((all_windows_mask & ~repeats) * is_split)
    window_starts = start_offsets(lengths)[passage_id[row]] + window
    window_bytes = _pieces(data, window_starts, np.full(len(row), layout.min_length))
    hashes = _substring_hashes(
        _flatten_strings(window_bytes)[0], layout.min_length, layout.min_length
    )
    address = _shard_addresses(hashes, layout)
    unmatched_windows = _build_passage_table(
        shard=address >> 32,
        tag=address.astype(np.int32),
        chunk=chunk[row],
        offset=offset[row] + window,
        owner=owner[row],
        is_split=np.zeros(len(row), bool),
        passage=window_bytes,
    )
    return pa.concat_tables([prior_matches, new_matches, unmatched_windows])


def _repeated_window_masks(
    passages: PartitionedStrings,
    doc_ids: np.ndarray,
    should_index: np.ndarray,
    layout: _Layout,
) -> np.ndarray:
    """Return a bitmask per passage of the windows found in an earlier document in its partition.

    Each partition's documents are ranked by id and recursively halved, and each later half is
    matched against an index of the earlier half. Every pair of documents is therefore compared
    exactly once, with the earlier one on the index side.
    """
    order = np.lexsort([doc_ids, passages.shelves])
    first, count = find_runs(passages.shelves[order])
    rank = np.cumsum(run_start_mask(passages.shelves[order], doc_ids[order]))
    rank -= np.repeat(rank[first], count)
    repeats = np.zeros(len(order), np.int64)
    for level in range(int(rank.max()).bit_length()):
        is_later = (rank >> level & 1).astype(bool)
        first, count = find_runs(passages.shelves[order], rank >> level + 1)
        is_active = np.repeat(is_later[first + count - 1], count) & (
            is_later | should_index[order]
        )
        active, is_later = order[is_active], is_later[is_active]
        first, count = find_runs(np.repeat(first, count)[is_active])
        for batch in slice_by_budget(
            np.add.reduceat(passages.lengths[active], first), _INDEX_BYTES
        ):
            partition_ids = np.repeat(np.arange(len(count[batch])), count[batch])
            batch_rows = slice(
                first[batch.start], first[batch.start] + len(partition_ids)
            )
            earlier, later = (
                PartitionedStrings(
                    passages.data,
                    passages.starts[idx],
                    passages.lengths[idx],
                    partition_ids[half],
                )
                for half in (~is_later[batch_rows], is_later[batch_rows])
                for idx in [active[batch_rows][half]]
            )
            match_lengths = RunLengthIndex.build(earlier).matching_statistics(later)
            is_repeat = match_lengths[:, : layout.windows] >= layout.min_length
            repeats[active[batch_rows][is_later[batch_rows]]] |= is_repeat @ (
                1 << np.arange(is_repeat.shape[1])
            )
    return repeats


def _remove_repeated_spans(
    layout: _Layout, rows: pa.Table, marks: pa.Table
) -> pa.Table:
    """Merge the repeated windows into spans and remove them from the chunk's texts."""
    chunk = _Chunk.of(rows)
    offset, repeats = (marks[name].to_numpy() for name in ("offset", "repeats"))
    coverage = np.zeros(len(chunk.data) + 1, np.int32)
    match_idx, first_window = _set_bit_indices(repeats & ~(repeats << 1))
    np.add.at(coverage, offset[match_idx] + first_window, np.int32(1))
    match_idx, last_window = _set_bit_indices(repeats & ~(repeats >> 1))
    np.add.at(
        coverage, offset[match_idx] + last_window + layout.min_length, np.int32(-1)
    )
    is_full_repeat = chunk.is_copy & (chunk.lengths >= layout.min_length)
    is_removed = (np.cumsum(coverage, out=coverage)[:-1] > 0) | np.repeat(
        is_full_repeat, chunk.lengths
    )

    is_start = run_start_mask(is_removed)
    is_start[chunk.starts[chunk.lengths > 0]] = True
    start = np.flatnonzero(is_start)
    start, length = (
        start[is_removed[start]],
        np.diff(start, append=len(is_removed))[is_removed[start]],
    )
    row = np.searchsorted(chunk.starts, start, "right") - 1
    start -= chunk.starts[row]
    spans = pa.StructArray.from_arrays([start, start + length], fields=list(_SPAN_TYPE))
    kept_lengths = chunk.lengths - np.bincount(row, length, len(rows)).astype(np.int64)
    columns = [
        chunk.rows["doc_id"],
        chunk.lengths,
        pa.ListArray.from_arrays(
            _offsets_from_lengths(np.bincount(row, minlength=len(rows))), spans
        ),
        _to_binary_array(chunk.data[~is_removed], kept_lengths),
    ]
    return pa.table(columns, schema=_CLEANED_SCHEMA)


def _substring_hashes(data: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hash the ``length``-byte substring starting at every ``step``-th byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    count = max(0, len(data) - length + 1)
    hashes = np.zeros(-(-count // step), np.uint64)
    for offset in range(0, length, 8):
        word = words[offset : offset + count : step]
        hashes ^= word if offset + 8 <= length else word << 8 * (offset + 8 - length)
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 29
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _shard_addresses(hashes: np.ndarray, layout: _Layout) -> np.ndarray:
    """Map hashes to addresses with the shard in the high 32 bits and a tag in the low 32 bits."""
    hashes = splitmix64(hashes)
    return ((hashes >> 32) * layout.shards >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )


def _set_bit_indices(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit position of every set bit."""
    nonzero = np.flatnonzero(masks)
    bits = np.unpackbits(masks[nonzero].astype("<i8").view(np.uint8), bitorder="little")
    mask_idx, bit_idx = np.divmod(np.flatnonzero(bits.view(bool)), 64)
    return nonzero[mask_idx], bit_idx


def _pack_anchors(*columns: np.ndarray) -> pa.Table:
    shard, chunk, *list_columns = (column.astype(np.int32) for column in columns)
    run_starts, sizes = find_runs(shard, chunk)
    lists = (
        pa.ListArray.from_arrays(_offsets_from_lengths(sizes), values)
        for values in list_columns
    )
    return pa.table(
        [shard[run_starts], chunk[run_starts], *lists], schema=_ANCHOR_SCHEMA
    )


def _unpack_anchors(lists: pa.Table) -> list[np.ndarray]:
    sizes = pc.list_value_length(lists["tags"]).to_numpy()
    keys = (np.repeat(lists[name].to_numpy(), sizes) for name in ("shard", "chunk"))
    return [*keys, *(pc.list_flatten(lists[name]).to_numpy() for name in _LIST_COLUMNS)]


def _build_passage_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    nulls = pa.nulls(len(columns["shard"]))
    return pa.table(
        {name: columns.get(name, nulls) for name in _PASSAGE_SCHEMA.names}
    ).cast(_PASSAGE_SCHEMA)


def _offsets_from_lengths(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), _INT)


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, _offsets_from_lengths(lengths).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return _to_binary_array(data[ranges(starts, lengths)], lengths)


def _flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the length of each string."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    single_list = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    joined = pc.binary_join(single_list, b"")[0].as_buffer()
    return np.frombuffer(joined, np.uint8), pc.binary_length(strings).to_numpy().astype(
        np.int64
    )
