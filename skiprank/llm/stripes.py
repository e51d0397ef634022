"""Exact counts of frequent phrases (n-grams) in a corpus, using the stripes pattern.

A stripe maps a prefix of words to the counts of the words that follow it (Lin and Dyer,
"Data-Intensive Text Processing with MapReduce", 2010). Each task pre-aggregates its texts into
partial stripes, which are then merged per prefix by summing each word's counts.

There is one pass per prefix length. A phrase can only be frequent if it stays frequent with either
its first or its last word removed (the Apriori property), so from the second pass on a Bloom filter
prunes most other phrases before the shuffle. Hot words for the first pass are estimated from a
sample. Hashing and sampling are used only for pruning and partitioning: all counts cover the whole
corpus and are keyed by the actual words.
"""

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.llm.arrays import GOLDEN_GAMMA, slice_by_budget, find_runs, splitmix64
from skiprank.llm.bloom import MATCH_ALL_BITS, BloomFilter, admits
from skiprank.plans.limits import GROUP_ROWS, task_count
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.plans.sizing import union_all

# Phrases never span these characters.
DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{DELIMITERS}".encode(),
    f"{ascii_lowercase} {'.' * len(DELIMITERS)}".encode(),
)
_DELIMITER_PATTERN = re.compile(f"[{re.escape(DELIMITERS)}]".encode())
# Stripes are shuffled as space-joined words plus an array of counts, a third of the size of a map.
_PARTIAL_STRIPES_SCHEMA = (
    "lang string, prefix string, shard long, words string, counts array<int>"
)
_PORTION_BYTES = 2**23
_TEXT_SAMPLE_SIZE = 5000
# A prefix is hot if its count exceeds the average number of words per task divided by this value.
_HOT_PREFIX_DIVISOR = 16


def count_stripes(
    texts: DataFrame, max_words: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stripes of frequent prefixes shorter than ``max_words``, and per-language totals.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Each stripe has ``lang``, ``prefix``,
    ``total`` (the prefix's occurrence count) and ``extensions`` (the counts of words that follow it
    at least ``min_count`` times). A hot prefix's stripe is sharded by next word into multiple rows,
    each with a partial total. The second DataFrame has each language's total word count as ``n``.
    """
    spark, count = texts.sparkSession, F.col("count")
    num_tasks = task_count(spark)

    def run_pass(
        df: DataFrame, length: int, *filters: np.ndarray
    ) -> tuple[DataFrame, int]:
        """Return the stripes and the count above which a phrase is a hot prefix in the next pass."""
        merged = _merge_stripes(
            _count_partial_stripes(df, length, *filters, num_tasks),
            min_count,
            num_tasks,
        )
        filtered = merged if length == 1 else merged.where("wanted")
        stripes, occurrences = materialize_with_aggregates(
            filtered, "stripes", F.sum("total")
        )
        skew_threshold = (occurrences or 0) // (_HOT_PREFIX_DIVISOR * num_tasks)
        return stripes, min(skew_threshold, GROUP_ROWS.get(spark) * min_count)

    sample = texts.sample(min(1.0, _TEXT_SAMPLE_SIZE / max(1, texts.count())), seed=0)
    stripes, hot_threshold = run_pass(sample, 0, MATCH_ALL_BITS, MATCH_ALL_BITS)
    levels = []
    for length in range(1, max_words):
        prefixes = explode_stripes(stripes)
        frequent_filter = (
            _build_bloom_filter(prefixes, length) if levels else MATCH_ALL_BITS
        )
        hot_filter = _build_bloom_filter(prefixes.where(count > hot_threshold), length)
        stripes, hot_threshold = run_pass(texts, length, frequent_filter, hot_filter)
        levels.append(stripes)
    word_totals = levels[0].groupBy("lang").agg(F.sum("total").alias("n"))
    return union_all(levels).where("wanted").drop("wanted"), word_totals


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Return one ``lang``, ``phrase``, ``count`` row for each extension of each prefix."""
    entries = stripes.select(
        "lang", "prefix", F.explode("extensions").alias("word", "count")
    )
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word")
    return entries.select("lang", phrase.alias("phrase"), "count")


class _EncodedWords:
    """Tokenized text in one language, dictionary-encoded against a vocabulary sorted by hash.

    Vocabulary entry 0 is the empty string, a placeholder for anything that is not counted
    individually. ``room`` holds the number of words from each word, inclusive, to the next
    delimiter.
    """

    def __init__(self, lang: bytes, text: bytes):
        codes = np.frombuffer(
            (b".%b." % text).translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_delimiter = codes == ord(".")
        in_word = ~is_delimiter & (codes != ord(" "))
        before_word, word_last = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        offsets = np.concatenate([[0, 0], np.cumsum(word_last - before_word)]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes[in_word])]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        hash_inputs = np.array(
            [lang, *encoded.dictionary[1:].to_numpy(zero_copy_only=False)], object
        )
        hashes = pd.util.hash_array(hash_inputs, categorize=False)
        self.lang, self._seed, hashes[0] = lang, hashes[0], 0
        order = np.argsort(hashes, kind="stable")
        self.vocabulary = encoded.dictionary.take(order)
        self.hashes = hashes[order]
        self.words = np.argsort(order)[encoded.indices.to_numpy()[1:]]
        segment_ends = np.searchsorted(before_word, np.flatnonzero(is_delimiter))
        self.room = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(before_word))

    def phrase_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        rolling_hash = np.full(len(starts), self._seed)
        for shift in range(length):
            rolling_hash = (
                rolling_hash * GOLDEN_GAMMA + self.hashes[self.words[starts + shift]]
            )
        return splitmix64(rolling_hash)

    def phrase_numbers(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return dense, zero-based ids that are equal if and only if the phrases are equal."""
        phrase_ids = np.zeros(len(starts), np.int64)
        for shift in range(length):
            extended_keys = pa.array(
                phrase_ids * len(self.vocabulary) + self.words[starts + shift]
            )
            phrase_ids = (
                extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return phrase_ids

    def phrase_texts(self, starts: np.ndarray, length: int) -> pa.Array:
        words = [
            self.vocabulary.take(self.words[starts + shift]) for shift in range(length)
        ]
        return (
            pc.binary_join_element_wise(*words, b" ")
            if words
            else pa.repeat(b"", len(starts))
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedWords]:
    for langs, texts in (batch.columns for batch in batches):
        lang_ids = langs.dictionary_encode().indices.to_numpy()
        order = np.argsort(lang_ids)
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        for rows in np.split(order, find_runs(lang_ids[order])[0][1:]):
            for chunk in slice_by_budget(sizes[rows], _PORTION_BYTES):
                joined = b".".join(texts.take(rows[chunk]).to_pylist())
                yield from (
                    _EncodedWords(langs[rows[0]].as_py(), part)
                    for part in _split_long_text(joined)
                )


def _split_long_text(text: bytes) -> Iterator[bytes]:
    """Split a very long text at delimiters, since counting needs many times its size in memory."""
    start = 0
    while len(text) - start > 2 * _PORTION_BYTES:
        delimiter = _DELIMITER_PATTERN.search(text, start + _PORTION_BYTES)
        if not delimiter:
            break
        yield text[start : delimiter.start()]
        start = delimiter.end()
    yield text[start:]


def _cast_to_binary(df: DataFrame, text: str) -> DataFrame:
    return df.select(F.col("lang").cast("binary"), F.col(text).cast("binary"))


def _build_bloom_filter(phrases: DataFrame, length: int) -> np.ndarray:
    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _tokenize_batches(batches):
            keys = words.phrase_hashes(np.flatnonzero(words.room == length), length)
            yield pa.record_batch({"key": keys.view(np.int64)})

    keys = _cast_to_binary(phrases, "phrase").mapInArrow(hash_phrases, "key long")
    return BloomFilter.of(keys, "key").to_numpy()


def _count_partial_stripes(
    texts: DataFrame,
    length: int,
    frequent_filter: np.ndarray,
    hot_filter: np.ndarray,
    num_shards: int,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_chunk_stripes(words, length, frequent_filter, hot_filter, num_shards)
            for words in _tokenize_batches(batches)
        )

    return _cast_to_binary(texts, "text").mapInArrow(
        count_partition, _PARTIAL_STRIPES_SCHEMA
    )


def _count_chunk_stripes(
    text: _EncodedWords,
    length: int,
    frequent_filter: np.ndarray,
    hot_filter: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Count one chunk's stripes. Hot prefixes use shards 1 and up; all others use shard 0."""
    starts = np.flatnonzero(text.room >= length)
    starts = starts[admits(frequent_filter, text.phrase_hashes(starts, length))]
    # A phrase's suffix (all but its first word) is the prefix that starts one word later.
    suffix_is_frequent = np.diff(starts, append=len(text.words)) == 1
    can_extend = (text.room[starts] > length) & suffix_is_frequent
    next_word_ids = np.where(
        can_extend, text.words.take(starts + length, mode="clip"), 0
    )

    prefix_ids = text.phrase_numbers(starts, length)
    prefix_positions = np.zeros(prefix_ids.max(initial=-1) + 1, np.int64)
    prefix_positions[prefix_ids] = starts
    pair_keys = np.sort(prefix_ids * len(text.vocabulary) + next_word_ids)
    run_starts, counts = find_runs(pair_keys)
    prefix, word = np.divmod(pair_keys[run_starts], len(text.vocabulary))

    is_hot = admits(hot_filter, text.phrase_hashes(prefix_positions, length))
    shard = (
        is_hot[prefix]
        * (1 + ((text.hashes >> 32) * num_shards >> 32).view(np.int64))[word]
    )
    run_starts, _ = find_runs(prefix, shard)
    offsets = np.append(run_starts, len(word)).astype(np.int32)
    words = pc.binary_join(
        pa.ListArray.from_arrays(offsets, text.vocabulary.take(word)), b" "
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(text.lang.decode(), len(run_starts)),
            "prefix": text.phrase_texts(
                prefix_positions[prefix[run_starts]], length
            ).view(pa.string()),
            "shard": shard[run_starts],
            "words": words.view(pa.string()),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _merge_stripes(
    partial_stripes: DataFrame, min_count: int, num_tasks: int
) -> DataFrame:
    """Sum partial stripes per word in one shuffle. ``wanted`` is false for infrequent prefixes."""
    stripe_keys = ["lang", "prefix", "shard"]
    word = F.col("word")
    count = F.col("count")
    extension = F.when((count >= min_count) & (word != ""), word)
    entries = F.collect_list(F.when(F.isnotnull(word), F.struct(word, count)))
    return (
        partial_stripes.repartition(num_tasks, *stripe_keys)
        .select(
            *stripe_keys,
            "counts",
            F.posexplode(F.split("words", " ")).alias("place", "word"),
        )
        .groupBy(*stripe_keys, word)
        .agg(F.sum(F.get("counts", "place")).alias("count"))
        .groupBy(*stripe_keys, extension.alias("word"))
        .agg(F.sum(count).alias("count"))
        .groupBy(*stripe_keys)
        .agg(
            F.sum(count).alias("total"), F.map_from_entries(entries).alias("extensions")
        )
        .withColumn("wanted", (F.col("shard") > 0) | (F.col("total") >= min_count))
        .drop("shard")
    )
