"""Read numbered records from CSV files of any size by splitting them into byte ranges.

A range alone does not reveal whether it starts inside a quoted field, which is why Spark reads a
multiline CSV file in a single task. Here, the first pass parses each range under both possible
quote states and keeps a small summary. A window over the summaries resolves the actual state, and
with it the offset and number of each range's first record. The second pass extracts the records.
Only one row per range is ever shuffled or materialized.
"""

import codecs
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from skiprank.errors import InputError
from skiprank.filesystem import SerializablePath
from skiprank.plans.limits import RANGE_BYTES, core_count
from skiprank.plans.scratch import materialize
from skiprank.plans.tasks import map_rows
from skiprank.schemas import BOOLEAN, LONG, STRING, build_schema
from skiprank.sources.listing import FileListing
from skiprank.sources.quoting import ParsedChunk

RANGES_PER_TASK = 8

# Opening this many files takes about as long as reading one range.
_FILES_PER_RANGE = 64
_PROBE_BYTES = 2**12
# A header still inside quotes after this many bytes is treated as having an unclosed quote.
_HEADER_BYTES = 2**26
_RECORDS_PER_ROW = 1000

_READING = build_schema(
    start=LONG, records=LONG, ends_inside=BOOLEAN, misquoted=BOOLEAN
)
_FILE_TYPES = {"file_id": LONG, "file_name": STRING, "path": STRING, "size": LONG}
_SUMMARY = build_schema(
    **_FILE_TYPES, offset=LONG, header=BinaryType(), outside=_READING, inside=_READING
)
_RECORD_RUNS = (
    "file_id long, file_name string, header binary, first_no long, lines array<binary>"
)


@dataclass(frozen=True)
class RecordRanges:
    """Byte ranges aligned to record boundaries. Every file has a range at ``offset`` 0."""

    address: SerializablePath
    ranges: DataFrame
    tasks: int

    @classmethod
    def of(cls, listing: FileListing, bare_quotes: bool) -> Self:
        """Compute each file's ranges. Quotes in unquoted fields are invalid unless ``bare_quotes`` is set."""
        spark = listing.files.sparkSession
        step = RANGE_BYTES.get(spark)
        scan_cost = listing.size / step + listing.count / _FILES_PER_RANGE
        num_tasks = math.ceil(
            max(1, min(scan_cost, core_count(spark)), scan_cost / RANGES_PER_TASK)
        )
        offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(step)
        )
        ranges = listing.files.select(*_FILE_TYPES, F.explode(offsets).alias("offset"))
        summarize = partial(_summarize_ranges, listing.address, step, bare_quotes)
        summaries = map_rows(ranges.repartition(num_tasks), summarize, _SUMMARY)
        return cls(
            listing.address,
            materialize(_resolve_range_boundaries(summaries), "csv-ranges"),
            num_tasks,
        )

    def files(self) -> DataFrame:
        """Return one row per file with its raw ``header`` (null if absent) and ``broken`` flag."""
        first_ranges = self.ranges.filter(F.col("offset") == 0)
        return first_ranges.select(
            "file_id", "file_name", F.col("header").cast(STRING), "broken"
        )

    def record_runs(self) -> DataFrame:
        """Read valid files as batches of ``lines`` numbered from ``first_no``. The header is record 0."""
        readable_ranges = self.ranges.filter(~F.col("broken") & F.isnotnull("start"))
        runs = readable_ranges.repartition(self.tasks).mapInArrow(
            partial(_read_ranges, self.address), _RECORD_RUNS
        )
        string_types = {"header": STRING, "lines": ArrayType(STRING)}
        return runs.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in string_types.items()}
        )


def _resolve_range_boundaries(summaries: DataFrame) -> DataFrame:
    """Resolve each range's initial quote state and end the range where the next record starts.

    A range either preserves the incoming quote state, toggles it, or resets it to a fixed value.
    Its initial state is therefore the latest reset value, flipped once for each toggle since then.
    """
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("offset")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    state_from_outside = F.col("outside.ends_inside")
    state_from_inside = F.col("inside.ends_inside")
    toggle_count = F.col("toggles")
    parse_result = F.col("reading")
    reset_state = F.when(
        state_from_outside == state_from_inside,
        state_from_outside.cast(LONG) + toggle_count,
    )
    starts_in_quotes = (
        F.coalesce(F.last(reset_state, True).over(preceding_window), F.lit(0))
        + toggle_count
    ) % 2 == 1
    has_unclosed_quote = F.max_by(parse_result.ends_inside, "offset").over(file_window)
    return (
        summaries.withColumn(
            "toggles",
            F.count_if(state_from_outside & ~state_from_inside).over(preceding_window),
        )
        .withColumn(
            "reading",
            F.when(starts_in_quotes, F.col("inside")).otherwise(F.col("outside")),
        )
        .select(
            *_FILE_TYPES,
            "offset",
            "reading.start",
            F.coalesce(
                F.sum(parse_result.records).over(preceding_window), F.lit(0)
            ).alias("first_no"),
            F.first("header", True).over(file_window).alias("header"),
            (
                F.bool_or(parse_result.misquoted).over(file_window) | has_unclosed_quote
            ).alias("broken"),
        )
        .filter(F.isnotnull("start") | (F.col("offset") == 0))
        .withColumn("end", F.coalesce(F.lead("start").over(ordered_window), "size"))
    )


def _summarize_ranges(
    address: SerializablePath, step: int, bare_quotes: bool, ranges: Iterable[dict]
) -> Iterator[dict]:
    """Summarize the lines that start in each range under both initial quote states.

    A file's first range always starts outside quotes, so only that state is evaluated.
    """

    def summarize_chunk(data: bytes, start: int, starts_in_quotes: bool) -> dict:
        chunk = ParsedChunk(data, starts_in_quotes)
        return {
            "start": start + int(chunk.starts[0]) if len(chunk.starts) else None,
            "records": len(chunk.starts),
            "ends_inside": chunk.ends_inside,
            "misquoted": chunk.has_text_after_quote
            or (chunk.has_bare_quote and not bare_quotes),
        }

    filesystem, _ = address.connect()
    for row in ranges:
        offset, size = row["offset"], row["size"]
        limit = min(offset + step, size)
        with _open(filesystem, row) as file:
            start = _find_line_start(file, offset, limit)
            end = (
                _find_line_start(file, limit, size)
                if start < limit or not offset
                else start
            )
            data = file.read_at(end - start, start)
            header = None if offset else _read_first_record(file, start)
        outside_summary = summarize_chunk(data, start, False)
        outside_summary["misquoted"] |= (
            not offset and header is None and outside_summary["records"] > 0
        )
        inside_summary = (
            summarize_chunk(data, start, True) if offset else outside_summary
        )
        yield row | {
            "header": header,
            "outside": outside_summary,
            "inside": inside_summary,
        }


def _read_ranges(
    address: SerializablePath, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = address.connect()
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open(filesystem, row) as file:
            data = file.read_at(row["end"] - row["start"], row["start"])
        chunk = ParsedChunk(data)
        offsets = np.column_stack([chunk.starts, chunk.ends]).ravel().astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        # Skip every other element, which holds the line break between two records.
        records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)[::2]
        run_starts = np.arange(0, len(records), _RECORDS_PER_ROW)
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(records)).astype(np.int32), records
        )
        file_cols = {
            name: [row[name]] * len(runs) for name in ("file_id", "file_name", "header")
        }
        yield pa.record_batch(
            {**file_cols, "first_no": row["first_no"] + run_starts, "lines": runs}
        )


def _open(filesystem: fs.FileSystem, file_info: dict) -> pa.NativeFile:
    file = filesystem.open_input_file(file_info["path"])
    if file.size() != file_info["size"]:
        file.close()
        raise InputError(f"{file_info['path']} has changed since it was listed")
    return file


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    if not offset:
        bom = codecs.BOM_UTF8
        return len(bom) if file.read_at(len(bom), 0) == bom else 0
    for probe_offset in range(offset - 1, limit, _PROBE_BYTES):
        if (newline_index := file.read_at(_PROBE_BYTES, probe_offset).find(b"\n")) >= 0:
            return min(probe_offset + newline_index + 1, limit)
    return limit


def _read_first_record(file: pa.NativeFile, start: int) -> bytes | None:
    read_size = _PROBE_BYTES
    while read_size <= _HEADER_BYTES:
        data = file.read_at(read_size, start)
        chunk = ParsedChunk(data)
        reached_eof = len(data) < read_size
        if len(chunk.ends) and (reached_eof or chunk.ends[0] < read_size - 1):
            return data[chunk.starts[0] : chunk.ends[0]]
        if reached_eof:
            break
        read_size *= 4
    return None
