"""Exact top-k inner product search over bit-sliced indexes of quantised vectors.

Candidates are hash-partitioned into blocks of bounded size, and each block is indexed once. Each
(block, query batch) pair is searched independently and returns only ``k`` rows per query, so
neither side is broadcast and the row-level cross join is never materialised.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.llm.arrays import run_start_mask, slice_by_budget, ranges
from skiprank.llm.bit_slices import SCORE_LIMIT, BitSlicedIndex
from skiprank.plans.groups import top_k
from skiprank.plans.limits import task_count
from skiprank.plans.tasks import apply_per_group

_INDEX_SCHEMA = "block long, ids array<long>, lowest array<long>, slices binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"
# Approximate bytes of bitmaps accessed by one chunk of queries that are scored together.
_WORKING_BYTES = 2**22
# Lower bound on the block size when blocks are shrunk to increase parallelism.
_MIN_BLOCK_ROWS = 4096


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: float = 64,
    skip_own: bool = True,
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A component x is
    quantised to ``floor(scale * x)``, and the score is the integer inner product. Ties go to the
    smaller id. ``skip_own`` excludes the candidate with the query's own id. Each candidate block
    and query batch holds up to about ``block_values`` components.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. If either input is empty, so is the result. The search fails if a quantised component
    exceeds 62 bits or a returned score would exceed 63 bits.
    """
    queries, candidates = _quantise_vectors(queries, scale), _quantise_vectors(
        candidates, scale
    )
    num_rows, max_length = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = max_length or 1
    num_tasks = task_count(candidates.sparkSession)
    block_rows = max(64, block_values // dimensions)
    num_blocks = max(
        1,
        math.ceil(num_rows / block_rows),
        min(2 * num_tasks, num_rows // _MIN_BLOCK_ROWS),
    )
    num_batches = max(1, math.ceil(queries.count() / block_rows))

    blocked_df = candidates.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
    index = _build_block_indexes(blocked_df, dimensions).withColumn(
        "batch", _explode_range(num_batches)
    )
    queries = queries.withColumn("batch", F.pmod(F.xxhash64("id"), num_batches))
    queries = queries.withColumn("block", _explode_range(num_blocks))

    index, queries = (
        df.repartition(num_tasks, "block", "batch").groupBy("block", "batch")
        for df in (index, queries)
    )
    hits = index.cogroup(queries).applyInArrow(
        lambda block, batch: _search_block(block, batch, k, skip_own), _HITS_SCHEMA
    )
    top_hits = top_k(hits, "query_id", [F.desc("score"), "vec_id"], k, "rank")
    overflow = F.raise_error(
        F.format_string("a score of query %d exceeds 63 bits", "query_id")
    )
    score = F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(overflow)
    return top_hits.select(
        "query_id", F.col("rank").cast("int"), "vec_id", score.alias("score")
    )


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    def quantise(x: Column) -> Column:
        overflow = F.raise_error(
            F.format_string("vector %s exceeds 62 bits a component", "vec_id")
        )
        return F.when(F.abs(x * scale) < 2.0**62, F.floor(x * scale)).otherwise(
            overflow
        )

    components = F.col("embedding").cast("array<double>")
    is_valid = F.isnotnull("vec_id") & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(components, quantise).alias("vector")
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), vector
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _unique_vectors_by_id(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, truncated or padded to ``dimensions``."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), max(dimensions, lengths.max())), np.int64)
    cell_indices = np.repeat(np.arange(len(table)), lengths), ranges(0, lengths)
    matrix[cell_indices] = pc.list_flatten(table["vector"]).to_numpy()
    ids = table["id"].to_numpy()
    order = np.lexsort([*matrix.T[::-1], ids])
    order = order[run_start_mask(ids[order])]
    return ids[order], matrix[order, :dimensions]


def _build_block_indexes(blocked_df: DataFrame, dimensions: int) -> DataFrame:
    """Return one row per block, containing its ids and serialised index."""

    def build_index(table: pa.Table) -> pa.Table:
        ids, vectors = _unique_vectors_by_id(table, dimensions)
        index = BitSlicedIndex.build(vectors)
        index_columns = {
            "ids": [ids],
            "lowest": [index.lowest],
            "slices": [index.slices.tobytes()],
        }
        return pa.table({"block": table["block"][:1], **index_columns})

    return apply_per_group(blocked_df, ["block"], build_index, _INDEX_SCHEMA)


def _search_block(
    block: pa.Table, queries: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(block) and len(queries):
        ids, minimums = (block[name][0].values.to_numpy() for name in ("ids", "lowest"))
        slices = np.frombuffer(block["slices"][0].as_py(), "<u8")
        index = BitSlicedIndex(
            minimums, slices.reshape(-1, len(minimums), math.ceil(len(ids) / 64))
        )
        query_ids, query_vectors = _unique_vectors_by_id(queries, len(minimums))
        for chunk in slice_by_budget(
            np.full(len(query_ids), slices.nbytes), _WORKING_BYTES
        ):
            allowed = (query_ids[chunk, None] != ids) | (not skip_own)
            query_idx, candidate_idx, scores = index.search(
                query_vectors[chunk], allowed, k
            )
            hits.append(
                np.stack([query_ids[chunk][query_idx], ids[candidate_idx], scores])
            )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
