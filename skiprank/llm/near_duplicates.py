"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

Two texts are linked if the weighted Jaccard similarity of their word shingles, weighted by count,
meets the threshold. A cluster is a connected component of these links. Every pair that shares a
band is either compared or ends up in the same cluster, without materializing candidate pairs:

1. Identical texts collapse into one node, and each node is hashed to one bucket per band.
2. Each node is assigned to a block based on its largest bucket. A task compares all texts in a
   block with one matrix product and returns a spanning forest. This resolves groups of duplicates
   in linear time.
3. Buckets that still span multiple clusters are unresolved, and are compared the same way. Buckets
   too large for one task are mostly caused by boilerplate, so nodes that overlap too little with
   other clusters to be linked are pruned first. The remaining nodes are compared in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.llm.arrays import find_runs
from skiprank.llm.columns import sanitize_utf8
from skiprank.llm.components import connected_components
from skiprank.llm.dart_minhash import compute_band_keys
from skiprank.llm.words import WeightedSets, iter_text_chunks
from skiprank.plans.groups import first_row_per_group, with_group_stats
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import prepare_lookup_table, shuffled
from skiprank.plans.tasks import apply_per_group

_SKETCH_SCHEMA = "doc_id long, node long, size long, buckets array<long>"
# Each text counts as at least this many shingles, which bounds the number of texts per block.
_MIN_LOAD = 256
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s**band_size) ** bands``: by
    default 6 in 100,000 at the threshold, and 3 in 10**11 at 0.9. ``block_shingles`` is the target
    number of shingles per comparison block.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    block_shingles: int = 250_000


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its duplicate cluster.

    Word comparison ignores case and punctuation, and a text shorter than the shingle width forms a
    single shingle. Texts without words are duplicates only if identical, with null treated as empty.
    Ids may be repeated or null; ``class_id`` is null only if every id in the cluster is null.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows. Texts
    are never truncated for comparison.
    """
    nodes = docs.select("doc_id", _node_id().alias("node"))
    clustered = nodes.join(_find_multi_row_clusters(docs, similarity), "node", "left")
    return clustered.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``find_duplicate_clusters``.

    The row with the minimum id is kept, with nulls ordered last. Identical rows are deduplicated.
    """
    clusters = _find_multi_row_clusters(docs, similarity)
    rows = docs.select(F.struct("*").alias("row"), _node_id().alias("node"))
    is_canonical = (F.col("node") == F.col("keeper")) & F.col("row.doc_id").eqNullSafe(
        F.col("class_id")
    )
    canonical_rows = (
        rows.join(clusters, "node").filter(is_canonical).select("node", "row")
    )
    deduplicated = first_row_per_group(
        canonical_rows, ["node"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return (
        rows.join(clusters, "node", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _node_id() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _find_multi_row_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes of multi-row clusters, with ``class_id`` and the canonical ``keeper`` node."""
    texts = docs.select(F.col("doc_id").cast("long"), _node_id(), sanitize_utf8("text"))
    texts = texts.toDF("doc_id", "node", "text")
    sketches = texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    sketch_aggs = (F.any_value(name).alias(name) for name in ("size", "buckets"))
    duplicate_aggs = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    nodes = materialize(
        sketches.groupBy("node").agg(*duplicate_aggs, *sketch_aggs), "sketches"
    )

    components = _compute_components(nodes, texts, similarity)
    nodes_with_root = _with_root(nodes.select("node", "first_id", "copies"), components)
    sort_key = F.struct(F.isnull("first_id"), "first_id", "node")
    stats = {"class_id": F.min("first_id"), "keeper": F.min_by("node", sort_key)}
    stats["rows"] = F.sum("copies")
    clusters = with_group_stats(
        nodes_with_root, ["root"], "node", stats, F.col("rows") > 1
    )
    return prepare_lookup_table(
        clusters.select("node", "class_id", "keeper"), "classes"
    )


def _compute_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    load = F.greatest("size", F.lit(_MIN_LOAD)).alias("load")
    node_buckets = nodes.filter(F.col("size") > 0).select(
        "node", load, F.explode("buckets")
    )
    stats = {"crowd": F.sum("load"), "pivot": F.min("node"), "nodes": F.count("*")}
    members = with_group_stats(
        node_buckets.toDF("node", "load", "bucket"),
        ["bucket"],
        "node",
        stats,
        F.col("nodes") > 1,
    )
    members = materialize(members.drop("nodes"), "buckets")
    texts = _lookup_texts(nodes.join(shuffled(members), "node", "left_semi"), texts)

    components = connected_components(
        _find_links(_assign_initial_tiles(members, similarity), texts, similarity)
    )
    members, max_load = _find_unresolved_buckets(_with_root(members, components))
    if max_load > similarity.block_shingles:
        members, max_load = _find_unresolved_buckets(
            _prune_unlinkable_nodes(members, texts, similarity)
        )
    if not max_load:
        return components
    links = _find_links(_assign_bucket_tiles(members, similarity), texts, similarity)
    return connected_components(links.union(components))


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the text of each given node, so later steps avoid shuffling the full corpus."""
    candidate_keys = nodes.select(F.xxhash64("node", "first_id").alias("row_key"))
    keyed_texts = texts.withColumn("row_key", F.xxhash64("node", "doc_id"))
    matched = keyed_texts.join(
        prepare_lookup_table(candidate_keys, "candidates"), "row_key", "left_semi"
    )
    return materialize(matched.select("node", "text").dropDuplicates(["node"]), "texts")


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(shuffled(components), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _assign_initial_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group nodes by the pivot of their largest bucket, and hash-partition each group into tiles.

    The pivot is replicated to every tile of its group, which connects the tiles of a large group.
    """
    pivot = F.min_by("pivot", F.struct(-F.col("crowd"), "pivot")).alias("pivot")
    node_pivots = members.groupBy("node", "load").agg(pivot)
    with_totals = with_group_stats(
        node_pivots, ["pivot"], "node", {"total": F.sum("load")}
    )
    tile = F.xxhash64("pivot", F.pmod("node", _blocks(F.col("total"), similarity)))
    return (
        with_totals.select(tile, F.explode(F.array("node", "pivot")))
        .toDF("tile", "node")
        .distinct()
    )


def _find_unresolved_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets spanning multiple clusters, and the largest such bucket's load."""
    spans_clusters = F.min("root") != F.max("root")
    stats = {"crowd": F.sum("load"), "pivot": F.min("node"), "mixed": spans_clusters}
    members = members.select("bucket", "node", "load", "root")
    members = with_group_stats(members, ["bucket"], "node", stats, F.col("mixed"))
    members, max_load = materialize_with_aggregates(
        members, "open-buckets", F.max("crowd")
    )
    return members, max_load or 0


def _prune_unlinkable_nodes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove nodes from oversized buckets if they cannot link to another cluster in any of them.

    A link requires at least a ``threshold`` fraction of a node's shingles to occur in the other
    cluster.
    """
    is_oversized = F.col("crowd") > similarity.block_shingles
    nodes = members.filter(is_oversized).select("node", "root").distinct()
    units = texts.join(shuffled(nodes), "node").mapInArrow(
        partial(_extract_shingle_units, similarity),
        "node long, root long, size long, unit long",
    )
    stats = {"mixed": F.min("root") != F.max("root")}
    shared_units = with_group_stats(units, ["unit"], "node", stats, F.col("mixed"))
    shared_counts = shared_units.groupBy("node", "size").count()
    linkable = shared_counts.filter(
        F.col("count") / F.col("size") >= similarity.threshold
    )
    remaining = members.filter(is_oversized).join(
        shuffled(linkable), "node", "left_semi"
    )
    return materialize(
        members.filter(~is_oversized).unionByName(remaining), "open-buckets"
    )


def _assign_bucket_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign tiles that cover every node pair in a bucket not already known to share a cluster.

    Small buckets with the same pivot overlap, so they share a tile where they fit. An oversized
    bucket is split into blocks with one tile per block pair, skipping pairs within its largest
    cluster.
    """
    bucket_load = F.col("crowd")
    is_oversized = bucket_load > similarity.block_shingles
    shared_tile = F.xxhash64(
        "pivot", F.pmod("bucket", _blocks(bucket_load * similarity.bands, similarity))
    )
    small_bucket_tiles = (
        members.filter(~is_oversized)
        .select(shared_tile.alias("tile"), "node")
        .distinct()
    )

    cluster_loads = (
        members.filter(is_oversized)
        .groupBy("bucket", "root")
        .agg(F.sum("load").alias("load"))
    )
    largest_clusters = cluster_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "root")).alias("largest")
    )
    in_largest = F.col("root") == F.col("largest.root")
    largest_load = F.col("largest.load")
    n_largest = _blocks(largest_load, similarity)
    n_rest = _blocks(bucket_load - largest_load, similarity)
    block = F.when(in_largest, n_rest + F.pmod("node", n_largest)).otherwise(
        F.pmod("node", n_rest)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_rest).otherwise(n_rest + n_largest) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.xxhash64("bucket", F.least(block, other), block + other),
    )
    oversized_members = members.join(
        prepare_lookup_table(largest_clusters, "largest-classes"), "bucket"
    )
    return small_bucket_tiles.union(oversized_members.select(F.explode(tiles), "node"))


def _blocks(load: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(load / similarity.block_shingles)


def _find_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compute_spanning_links(similarity, tile)

    tiles_with_text = tiles.join(shuffled(texts), "node")
    return apply_per_group(
        tiles_with_text, ["tile"], compare_tile, "node long, root long"
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            shingle_sets = WeightedSets.of_shingles(texts, similarity.width)
            band_keys = compute_band_keys(
                shingle_sets, similarity.bands, similarity.band_size
            )
            ids = {name: batch[name][rows] for name in ("doc_id", "node")}
            sizes = shingle_sets.totals().astype(np.int64)
            yield pa.record_batch({**ids, "size": sizes, "buckets": list(band_keys)})


def _extract_shingle_units(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            text_idx, units = WeightedSets.of_shingles(texts, similarity.width).units()
            ids = {name: batch[name][rows].take(text_idx) for name in ("node", "root")}
            sizes = np.bincount(text_idx)[text_idx]
            yield pa.record_batch({**ids, "size": sizes, "unit": units.view(np.int64)})


def _compute_spanning_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare all texts in a tile, and link each node to the minimum node of its component."""
    tile = tile.sort_by("node")
    overlap, sizes = _compute_pairwise_overlaps(tile["text"], similarity.width)
    adjacency = overlap / (sizes[:, None] + sizes - overlap) >= similarity.threshold
    np.fill_diagonal(adjacency, False)
    root = np.arange(len(tile))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            root[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"node": tile["node"], "root": tile["node"].take(root)})


def _compute_pairwise_overlaps(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted intersection of each pair of distinct texts, and each text's total weight."""
    chunks = [
        (rows, *WeightedSets.of_shingles(chunk, width).units())
        for rows, chunk in iter_text_chunks(texts)
    ]
    text_idx = np.concatenate([rows.start + local_idx for rows, local_idx, _ in chunks])
    units = np.concatenate([chunk_units for _, _, chunk_units in chunks])
    sizes = np.bincount(text_idx, minlength=len(texts))

    order = np.argsort(units)
    _, doc_freqs = find_runs(units[order])
    text_idx = text_idx[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_idx = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlap = np.zeros((len(texts), len(texts)))
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        entries = slice(*np.searchsorted(col_idx, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(texts), min(_MATRIX_COLUMNS, len(doc_freqs) - start)), np.float32
        )
        incidence[text_idx[entries], col_idx[entries] - start] = 1
        overlap += incidence @ incidence.T
    return overlap, sizes
