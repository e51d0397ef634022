"""Detect benchmark contamination in documents using SimHash and native SQL expressions only.

Every sliding window of a document with the same length as an item is a potential match. A window's
64-bit SimHash is looked up in a multi-index of item fingerprints (Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", 2012), and candidates within the Hamming radius
are verified using the exact weighted similarity of their word shingles.

Almost all windows contain too few benchmark shingles to reach the threshold for any item. A first
pass prunes these using shingle positions, and only the remaining windows are fingerprinted. The
corpus is scanned twice, and is not shuffled as long as the benchmark is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.text import or_empty
from skiprank.llm.columns import let
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.plans.sizing import prepare_lookup_table

_FINGERPRINT_BITS = 64
_WINDOWS_PER_SEGMENT = 128
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document window to a benchmark item.

    Each shingle of ``width`` words shared by the window and the item is weighted by the number of
    words it covers beyond earlier shared shingles. The total weight must reach ``threshold`` times
    the item's word count. A changed word therefore costs about one word, rather than ``width``
    equally weighted shingles. An item shorter than ``width`` is one shingle and must match exactly.

    Fingerprints are computed from the words and may differ in at most ``radius`` bits.
    ``blocks`` trades index size against selectivity and does not affect the results.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add each document's benchmark ``matches`` and a ``contaminated`` flag to ``docs``.

    A match contains the ``item_id``, the zero-based ``first_word`` of the most similar window, the
    Hamming ``distance`` between fingerprints, and the ``similarity``. Ties are broken by the most
    shared shingles, then the earliest window.
    ``docs`` requires ``doc_id`` and ``text``; ``benchmark`` requires ``item_id`` and ``text``.

    Case and punctuation are ignored, and in scripts without spaces each character is a word. Texts
    are never truncated, and a text shorter than the item is a single window. Null texts and texts
    with no words never match, on either side. All rows and columns are preserved, including null
    ids and duplicate rows, but existing ``matches`` and ``contaminated`` columns are replaced. An
    empty input produces no rows, and an empty benchmark flags no documents.
    """
    keyed_docs = docs.drop("matches", "contaminated").select(
        F.struct("*").alias("row"), _row_key()
    )
    joined = keyed_docs.join(
        prepare_lookup_table(_compute_matches(docs, benchmark, config), "matches"),
        "key",
        "left",
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return joined.select("row.*", F.isnotnull("matches").alias("contaminated"), matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that ``find_benchmark_matches`` does not flag, with all columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("original"), "doc_id", "text")
    return (
        find_benchmark_matches(wrapped, benchmark, config)
        .filter("NOT contaminated")
        .select("original.*")
    )


def simhash(features: Column) -> Column:
    """Compute the SimHash fingerprint of 64-bit features by majority vote on each bit."""

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.aggregate(
            features, F.lit(0), lambda acc, feature: acc + F.getbit(feature, bit)
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * votes > F.size(features)).cast("long")
        )

    return F.aggregate(
        F.sequence(F.lit(_FINGERPRINT_BITS - 1), F.lit(0)),
        F.lit(0).cast("long"),
        append_bit,
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Join on ``size`` where ``fingerprint`` and ``item_print`` are within the Hamming radius.

    Two such fingerprints differ by at most ``radius // blocks`` bits in at least one block. Each
    item block is indexed under every value within that distance, so an equi-join finds every pair.
    Pairs are deduplicated by keeping only the first matching block.
    """
    block_radius = config.radius // config.blocks
    boundaries = [
        _FINGERPRINT_BITS * i // config.blocks for i in range(config.blocks + 1)
    ]
    blocks = [range(*bounds) for bounds in pairwise(boundaries)]
    masks = _bitmask_array(blocks)
    flip_masks = [
        _bitmask_array(
            [
                bits
                for count in range(block_radius + 1)
                for bits in combinations(block, count)
            ]
        )
        for block in blocks
    ]
    item_fingerprint = F.col("item_print")
    fingerprint = F.col("fingerprint")
    mask = F.col("mask")
    index = (
        items.select("*", F.posexplode(masks).alias("block", "mask"))
        .withColumn("flip", F.explode(F.get(F.array(*flip_masks), "block")))
        .withColumn(
            "value", item_fingerprint.bitwiseAND(mask).bitwiseXOR(F.col("flip"))
        )
        .drop("mask", "flip")
    )
    probes = windows.select("*", F.posexplode(masks).alias("block", "mask"))
    probes = probes.withColumn("value", fingerprint.bitwiseAND(mask))
    pairs = probes.join(
        prepare_lookup_table(index, "hamming-index"), ["size", "block", "value"]
    )

    diff_bits = fingerprint.bitwiseXOR(item_fingerprint)
    block_matches = F.transform(
        masks,
        lambda block_mask: F.bit_count(diff_bits.bitwiseAND(block_mask))
        <= block_radius,
    )
    is_first_match = F.array_position(block_matches, True) == F.col("block") + 1
    pairs = pairs.withColumn("distance", F.bit_count(diff_bits))
    within_radius = pairs.filter((F.col("distance") <= config.radius) & is_first_match)
    return within_radius.drop("block", "mask", "value")


def _row_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``matches`` for each document key. An item's ``size`` is its word count."""
    width = _shingle_width(config)
    items = (
        benchmark.select("item_id", _words().alias("item_words"))
        .withColumn("size", F.size("item_words"))
        .withColumn("item_print", simhash(F.col("item_words")))
        .withColumn(
            "item_units",
            _index_repeated_shingles(_hash_shingles(F.col("item_words"), width)),
        )
    )
    items, widths = materialize_with_aggregates(
        items, "items", F.collect_set(F.nullif(width, F.lit(0)))
    )
    items = items.filter(F.col("size") > 0)
    texts = docs.select(_row_key(), "text")
    starts = _find_candidate_starts(
        texts, items, sorted(widths) or [config.width], config
    )
    windows = _explode_windows(
        texts.join(prepare_lookup_table(starts, "starts"), "key")
    )
    candidates = join_within_hamming_radius(
        windows, items.select("size", "item_print").distinct(), config
    )

    window_shingles = _index_repeated_shingles(_hash_shingles(F.col("words"), width))
    overlap = let(
        window_shingles,
        lambda shingles: _shingle_overlap(shingles, F.col("item_units"), width),
    )
    match = F.struct("item_id", "first_word", "distance", "similarity")
    best_match = F.max_by(
        match, F.struct("weight", "found", -F.col("first_word"), -F.col("distance"))
    )
    return (
        candidates.join(
            prepare_lookup_table(items.drop("item_words"), "items"),
            ["size", "item_print"],
        )
        .select("*", F.inline(F.array(overlap)))
        .withColumn("similarity", F.col("weight") / F.col("size"))
        .groupBy("key", "item_id")
        .agg(best_match.alias("match"))
        .filter(F.col("match.similarity") >= config.threshold)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )


def _find_candidate_starts(
    texts: DataFrame, items: DataFrame, widths: Sequence[int], config: OverlapConfig
) -> DataFrame:
    """Return the ``starts`` of the candidate windows for each document and item ``size``.

    In a candidate window, shingles from items of that size span at least ``threshold * size`` words.
    """
    hits = F.col("hits")
    size = F.col("size")
    width = _shingle_width(config)
    item_shingles = items.select(
        F.explode(_hash_shingles(F.col("item_words"), width)).alias("shingle"), size
    )
    min_span = F.greatest(F.ceil(size * config.threshold - 1e-9), F.lit(1)).cast("int")

    def get_starts_for_hit(hit: Column, idx: Column) -> Column:
        """Return the starts of windows whose first hit is ``hit`` and whose hits span enough words."""
        end_hits = F.filter(
            F.slice(hits, idx + 1, min_span), lambda pos: pos + width >= hit + min_span
        )
        after_previous_hit = F.coalesce(F.get(hits, idx - 1) + 1, F.lit(0))
        min_covering_start = F.coalesce(F.get(end_hits, 0) + width - size, hit + 1)
        return let(
            F.greatest(min_covering_start, after_previous_hit),
            lambda start: _inclusive_range(start, hit),
        )

    shingles_by_width = let(
        _words(), lambda words: F.array(*(_hash_shingles(words, n) for n in widths))
    )
    return (
        texts.select("key", F.explode_outer(shingles_by_width).alias("shingles"))
        .select("key", F.posexplode("shingles").alias("position", "shingle"))
        .join(prepare_lookup_table(item_shingles.distinct(), "shingles"), "shingle")
        .groupBy("key", "size")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
        .filter(F.size(hits) * width >= min_span)
        .select(
            "key",
            "size",
            F.flatten(F.transform(hits, get_starts_for_hit)).alias("starts"),
        )
    )


def _explode_windows(candidate_docs: DataFrame) -> DataFrame:
    """Return one row per window, with its ``words`` and ``fingerprint``.

    Windows overlap, so their combined size can be many times that of the document. To bound row
    size, each document is first split into segments of at most ``_WINDOWS_PER_SEGMENT`` windows.
    """
    size, step = F.col("size"), _WINDOWS_PER_SEGMENT

    def split_into_segments(words: Column) -> Column:
        def build_segment(starts: Column) -> Column:
            segment_words = F.slice(
                words, starts[0] + 1, F.array_max(starts) - starts[0] + size
            )
            valid_starts = F.filter(
                starts, lambda pos: (pos == 0) | (pos + size <= F.size(words))
            )
            return F.struct(
                valid_starts.alias("starts"), segment_words.alias("stretch")
            )

        offsets = F.sequence(F.lit(1), F.size("starts"), F.lit(step))
        return F.transform(
            offsets, lambda offset: let(F.slice("starts", offset, step), build_segment)
        )

    def build_window(start: Column) -> Column:
        return let(
            F.slice("stretch", start - F.get("starts", 0) + 1, size),
            lambda words: F.struct(
                start.alias("first_word"),
                words.alias("words"),
                simhash(words).alias("fingerprint"),
            ),
        )

    segment_array = F.when(F.size("starts") > 0, let(_words(), split_into_segments))
    segments = candidate_docs.select("key", "size", F.inline(segment_array))
    return segments.select("key", "size", F.inline(F.transform("starts", build_window)))


def _shingle_width(config: OverlapConfig) -> Column:
    return F.least("size", F.lit(config.width))


def _words() -> Column:
    """Tokenize ``text`` and return the hash of each word, in order."""
    casefolded = F.replace(F.lower(or_empty("text")), F.lit("ß"), F.lit("ss"))
    # Excluding ASCII first lets most characters skip the Unicode range checks.
    spaced = F.regexp_replace(
        casefolded, rf"[\P{{ASCII}}&&[{_UNSPACED_SCRIPT_RANGES}]]\p{{M}}*+", " $0 "
    )
    words = F.regexp_extract_all(spaced, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_shingles(words: Column, width: Column | int) -> Column:
    """Hash each shingle of ``width`` words, in order. Int and Column widths give the same hashes."""

    def hash_shingle(start: Column) -> Column:
        if isinstance(width, int):
            return F.xxhash64(*(F.get(words, start + n) for n in range(width)))
        return F.xxhash64(F.slice(words, start + 1, width))

    return F.transform(_inclusive_range(F.lit(0), F.size(words) - width), hash_shingle)


def _index_repeated_shingles(shingles: Column) -> Column:
    """Rehash repeated shingles with their occurrence index so set operations preserve counts."""

    def index_repeats(hashes: Column) -> Column:
        def hash_occurrence(shingle: Column, pos: Column) -> Column:
            prior_count = pos - F.size(F.array_remove(F.slice(hashes, 1, pos), shingle))
            return let(
                prior_count,
                lambda n: F.when(n > 0, F.xxhash64(shingle, n)).otherwise(shingle),
            )

        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_duplicates, F.transform(hashes, hash_occurrence)).otherwise(
            hashes
        )

    return let(shingles, index_repeats)


def _shingle_overlap(
    window_shingles: Column, item_shingles: Column, width: Column
) -> Column:
    """Return the number of window shingles ``found`` in the item and their ``weight`` in words."""

    def make_state(match_count: Column, gap: Column, weight: Column) -> Column:
        return F.struct(
            match_count.alias("found"), gap.alias("gap"), weight.alias("weight")
        )

    def compute_overlap(shared_shingles: Column) -> Column:
        def update_state(acc: Column, shingle: Column) -> Column:
            match_count = acc.found
            gap = acc.gap
            weight = acc.weight
            on_hit = make_state(match_count + 1, F.lit(1), weight + F.least(gap, width))
            on_miss = make_state(match_count, gap + 1, weight)
            return F.when(
                F.get(shared_shingles, match_count) == shingle, on_hit
            ).otherwise(on_miss)

        return F.aggregate(
            window_shingles, make_state(F.lit(0), width, F.lit(0)), update_state
        )

    # array_intersect preserves the order of the window's shingles.
    return let(F.array_intersect(window_shingles, item_shingles), compute_overlap)


def _inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive, or an empty array if ``end < start``."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<int>")
    )


def _bitmask_array(bit_sets: list) -> Column:
    """Build a literal array of 64-bit masks, one for each set of bit positions."""
    masks = (sum(1 << bit for bit in bits) for bits in bit_sets)
    signed_literals = ", ".join(
        f"{mask - (mask >> _FINGERPRINT_BITS - 1 << _FINGERPRINT_BITS)}L"
        for mask in masks
    )
    return F.expr(f"array({signed_literals})")
