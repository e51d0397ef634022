"""CSV and Parquet output with stable file names, readable by any tool and overwritten on rerun.

    pairs/pairs-00000.csv
    pairs/pairs-00001.csv
    pairs/_manifest/          file names written by this and previous runs

Tasks first write all files to a hidden per-run staging folder, so a failure during staging leaves
the output unchanged. The file names are then recorded in the manifest, and tasks commit each file
with an atomic move. An existing file with no records in this run keeps only its header or schema;
nothing is deleted. Files not listed in the manifest are never modified. If a run fails mid-commit,
jobs refuse to read the folder until the next run repairs it. Concurrent writers are not supported.

Multiple tasks may stage pieces of one CSV file. The committing task only concatenates their bytes.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skiprank.errors import InputError
from skiprank.filesystem import HIDDEN_PREFIXES, SerializablePath, StoragePath
from skiprank.functions.labels import CSV_EXTENSION
from skiprank.functions.text import or_empty
from skiprank.plans.scratch import staging_folder
from skiprank.plans.sizing import create_local_df
from skiprank.plans.tasks import to_record_batches, map_rows
from skiprank.schemas import BOOLEAN, LONG, STRING, quoted, build_schema
from skiprank.sources.snapshots import (
    COMPLETE,
    MANIFEST,
    resolve_current_path,
    publish_snapshot,
    snapshots,
)

# A field is quoted if it is empty or contains one of these characters (RFC 4180).
_SPECIAL = '",\r\n'
_MOVES_PER_TASK = 1000
_COPY_BYTES = 2**23
_PARQUET_ENDING = ".parquet"
_LINES = build_schema(file_name=STRING, line=STRING)
# ``staged`` is an ordered, space-separated list of a file's staged pieces.
_STAGED = build_schema(file_name=STRING, staged=STRING, occupied=BOOLEAN)
_STAGED_PIECE = StructType([*_STAGED, *build_schema(piece=LONG)])


def write_csv_in_place(rows: DataFrame, folder: str, stem: str) -> None:
    """Write one CSV file per partition (``<stem>-00000.csv``, ...), and always at least one."""
    # Avoid format_string, which parses its pattern for every row.
    partition_id = F.spark_partition_id().cast(STRING)
    padded_id = F.lpad(partition_id, F.greatest(F.length(partition_id), F.lit(5)), "0")
    file_name = F.concat(F.lit(f"{stem}-"), padded_id, F.lit(CSV_EXTENSION))
    header = format_csv_header(rows.columns)
    if not replace_files(
        rows.select(file_name, format_csv_line(rows.schema)), folder, header
    ):
        placeholder_rows = [(f"{stem}-00000{CSV_EXTENSION}", "")]
        replace_files(
            create_local_df(rows.sparkSession, placeholder_rows, _LINES), folder, header
        )


def write_parquet_in_place(rows: DataFrame, folder: str) -> None:
    """Write a table as sequentially numbered Parquet files (``part-00000.parquet``, ...).

    Readers load the whole folder as one table, so a folder with unmanaged files is rejected.
    """
    spark = rows.sparkSession
    empty_file = pa.BufferOutputStream()
    pq.ParquetWriter(empty_file, to_arrow_schema(rows.schema)).close()

    def stage_files(address: SerializablePath, staging: str) -> DataFrame:
        rows.write.mode("append").parquet(f"{folder}/{staging}")
        parts = _list_visible_names(address, staging)
        existing = set(_list_visible_names(address))
        staged = {
            f"part-{n:05d}{_PARQUET_ENDING}": part for n, part in enumerate(parts)
        }
        files = (
            (name, staged.get(name), name in existing)
            for name in existing.union(staged)
        )
        return create_local_df(spark, files, _STAGED)

    _replace(
        spark, folder, stage_files, _PARQUET_ENDING, empty_file.getvalue().to_pybytes()
    )


def format_csv_header(names: Sequence[str]) -> str:
    fields = (
        '"' + n.replace('"', '""') + '"' if set(n) & set(_SPECIAL) else n for n in names
    )
    return ",".join(fields) + "\n"


def format_csv_line(columns: Iterable[StructField]) -> Column:
    """Format the columns as a newline-terminated CSV record that is never a blank line."""

    def format_field(column: StructField) -> Column:
        text = F.col(quoted(column.name)).cast(STRING)
        if isinstance(column.dataType, (NumericType, BooleanType)):
            return text
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = reduce(or_, map(text.contains, _SPECIAL), text == "")
        return F.when(needs_quotes, quoted_text).otherwise(text)

    fields = list(map(format_field, columns))
    if len(fields) == 1:
        return F.concat(F.coalesce(*fields, F.lit('""')), F.lit("\n"))
    return F.concat(F.concat_ws(",", *map(or_empty, fields)), F.lit("\n"))


def replace_files(
    lines: DataFrame, folder: str, header: str, in_pieces: bool = False
) -> int:
    """Overwrite the folder's managed files with ``lines`` and return how many received lines.

    ``lines`` has two columns, file name and line, plus a piece number if ``in_pieces`` is set. All
    lines of a file or piece must be contiguous within one partition. If a name collides with an
    unmanaged file, nothing is overwritten.
    """
    lines_df = lines if in_pieces else lines.select("*", F.lit(0))
    lines_df, header_bytes = lines_df.toDF(*_LINES.names, "piece"), header.encode()

    def stage_files(address: SerializablePath, staging: str) -> DataFrame:
        pieces_df = lines_df.mapInArrow(
            partial(_write_staging_files, address, staging, header_bytes), _STAGED_PIECE
        )
        if not in_pieces:
            return pieces_df
        sorted_pieces = F.sort_array(F.collect_list(F.struct("piece", "staged"))).staged
        agg_exprs = F.array_join(sorted_pieces, " "), F.bool_or("occupied")
        return pieces_df.groupBy("file_name").agg(*agg_exprs).toDF(*_STAGED.names)

    return _replace(
        lines.sparkSession, folder, stage_files, CSV_EXTENSION, header_bytes
    )


def _replace(
    spark: SparkSession,
    folder: str,
    stage: Callable[[SerializablePath, str], DataFrame],
    ending: str,
    blank: bytes,
) -> int:
    """Commit the files written by ``stage``. ``blank`` is the content of a file with no records.

    The manifest is stored as JSON so that recursive file lookups don't mistake it for table data.
    """
    if snapshots(spark, folder):
        raise InputError(
            f"{folder} holds the snapshots of a table; choose another output"
        )
    address = StoragePath(spark, folder).address()
    metrics = Observation()
    manifest_dir = f"{folder}/{MANIFEST}"

    def read_manifest(path: str) -> DataFrame:
        return spark.read.json(path, _STAGED[:2], mode="FAILFAST")

    def write_and_validate_manifest(files: DataFrame, path: str) -> None:
        file_name = F.col("file_name")
        files.observe(
            metrics,
            F.min(F.when(F.col("occupied") & F.isnull("own"), file_name)).alias(
                "foreign"
            ),
            F.min(F.when(F.col("own") & ~file_name.endswith(ending), file_name)).alias(
                "other_format"
            ),
            F.count("*").alias("files"),
            F.count("staged").alias("written"),
        ).select("file_name", "staged").write.json(path)
        if conflict := metrics.get["foreign"]:
            raise InputError(
                f"{folder} already holds {conflict}, which no earlier run wrote"
            )
        if conflict := metrics.get["other_format"]:
            raise InputError(
                f"{folder} holds {conflict}, of another format; choose another output"
            )

    with staging_folder(spark, folder) as staging:
        files_df = stage(address, staging)
        if previous_manifest := resolve_current_path(spark, manifest_dir):
            managed_df = read_manifest(previous_manifest).select(
                "file_name", F.lit(True).alias("own")
            )
            files_df = files_df.join(managed_df, "file_name", "full")
        else:
            files_df = files_df.withColumn("own", F.lit(None).cast(BOOLEAN))
        new_manifest = publish_snapshot(
            spark, manifest_dir, partial(write_and_validate_manifest, files_df)
        )
        moves_df = read_manifest(new_manifest)
        if metrics.get["files"] > _MOVES_PER_TASK:
            moves_df = moves_df.repartition(
                math.ceil(metrics.get["files"] / _MOVES_PER_TASK), "file_name"
            )
        moves_df = map_rows(
            moves_df, partial(_commit_staged_files, address, staging, blank), _STAGED
        )
        moves_df.write.format("noop").mode("append").save()
        StoragePath(spark, f"{new_manifest}/{COMPLETE}").create()
    return metrics.get["written"]


def _list_visible_names(address: SerializablePath, *inside: str) -> list[str]:
    """List the non-hidden entries in a table's folder. Expect roughly one per write task."""
    filesystem, root = address.connect()
    entries = filesystem.get_file_info(fs.FileSelector("/".join((root, *inside))))
    return sorted(
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith(HIDDEN_PREFIXES)
    )


def _write_staging_files(
    address: SerializablePath,
    staging: str,
    header: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stage pieces under unique names, so only a successful task attempt's files are committed."""
    filesystem, root = address.connect()

    def write_piece(
        key: tuple[str, int], chunks: Iterable[tuple[tuple[str, int], pa.Buffer]]
    ) -> dict:
        name, piece = key
        target_exists = (
            filesystem.get_file_info(_join_path(root, name)).type
            != fs.FileType.NotFound
        )
        staged_name = _write_new_file(
            filesystem, f"{root}/{staging}", header, map(itemgetter(1), chunks)
        )
        return {
            "file_name": name,
            "staged": staged_name,
            "occupied": target_exists,
            "piece": piece,
        }

    pieces = groupby(_iter_line_chunks(batches), itemgetter(0))
    return to_record_batches((write_piece(*piece) for piece in pieces), _STAGED_PIECE)


def _commit_staged_files(
    address: SerializablePath, staging: str, blank: bytes, files: Iterable[dict]
) -> Iterator[dict]:
    """Move staged files to their target paths. A retried task skips files already moved."""
    filesystem, root = address.connect()
    staging_dir = f"{root}/{staging}"
    for file in files:
        target, pieces = (
            _join_path(root, file["file_name"]),
            (file["staged"] or "").split(),
        )
        if len(pieces) == 1:
            source = _join_path(staging_dir, *pieces)
            if (
                filesystem.get_file_info(source).is_file
                or not filesystem.get_file_info(target).is_file
            ):
                filesystem.move(source, target)
        elif pieces or filesystem.get_file_info(target).is_file:
            chunks = _read_file_chunks(
                filesystem,
                (_join_path(staging_dir, piece) for piece in pieces),
                len(blank),
            )
            filesystem.move(
                f"{staging_dir}/{_write_new_file(filesystem, staging_dir, blank, chunks)}",
                target,
            )
        yield file


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Yield the bytes of each piece's consecutive lines, sliced from Arrow's contiguous buffer."""
    for batch in filter(len, batches):
        keys, lines = batch.select(["file_name", "piece"]), batch["line"].cast(
            pa.large_binary()
        )
        run_ends = np.union1d(
            *(pc.run_end_encode(key).run_ends for key in keys.columns)
        )
        names, pieces = keys.take(run_ends - 1).to_pydict().values()
        _, offsets, data = lines.buffers()
        bounds = np.frombuffer(offsets, np.int64)[lines.offset + np.append(0, run_ends)]
        for name, piece, (start, end) in zip(
            names, pieces, pairwise(bounds), strict=True
        ):
            yield (name, piece), data[start:end]


def _read_file_chunks(
    filesystem: fs.FileSystem, paths: Iterable[str], offset: int
) -> Iterator[pa.Buffer]:
    """Read the files in bounded chunks, skipping the first ``offset`` bytes of each."""
    for path in paths:
        with filesystem.open_input_file(path) as file:
            file.seek(offset)
            while chunk := file.read_buffer(_COPY_BYTES):
                yield chunk


def _write_new_file(
    filesystem: fs.FileSystem, folder: str, start: bytes, chunks: Iterable[pa.Buffer]
) -> str:
    name = uuid.uuid4().hex
    with filesystem.open_output_stream(f"{folder}/{name}") as file:
        file.write(start)
        for chunk in chunks:
            file.write(chunk)
    return name


def _join_path(folder: str, name: str) -> str:
    if "/" in name or not name.strip("."):
        raise InputError(f"{name!r} is not the name of a file")
    return f"{folder}/{name}"
