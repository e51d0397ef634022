"""Score texts by their mean term weight per word, using a weight table of any size.

A table within the broadcast limit is sent to the tasks, and texts are scored without a shuffle. A
larger table stays distributed and is joined to the terms that pass a bitmap filter of its keys.
Both strategies use every term in the table and produce the same means.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.llm.arrays import find_runs
from skiprank.llm.columns import sanitize_utf8
from skiprank.llm.words import iter_text_chunks
from skiprank.plans.groups import GroupKey
from skiprank.plans.limits import BROADCAST_BYTES
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import prepare_lookup_table, materialize_and_check_broadcast

# Maps texts to a matrix of term keys (one column per word) and the word count of each text.
TermExtractor = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
# Takes a DataFrame with a ``text`` column and an output column name, and writes the score there.
Scorer = Callable[[DataFrame, str], DataFrame]

_TERM_HITS_SCHEMA = "digest binary, key long, per_word double"


def mean_weight_scorer(weights: DataFrame, terms: TermExtractor) -> Scorer:
    """Build a text scorer from ``weights``, which has one ``weight`` per ``key``.

    A text's score is the sum of its term weights divided by its word count. It is null if none of
    its terms has a weight, as with null and empty texts. All rows and other columns are preserved.
    """
    weights, can_broadcast = materialize_and_check_broadcast(
        weights.select("key", "weight"), "weights"
    )
    if not can_broadcast:
        return partial(_score_by_join, terms, weights, _KeyFilter(weights))
    keys, values = (column.to_numpy() for column in weights.toArrow().columns)
    return partial(_score_by_broadcast, terms, pd.Index(keys), values)


class _KeyFilter:
    """A bitmap filter of a table's keys, sized to fit the broadcast limit.

    It has no false negatives and few false positives.
    """

    def __init__(self, table: DataFrame):
        self._bits = 4 * BROADCAST_BYTES.get(table.sparkSession) | 1
        slots = table.select(F.pmod("key", self._bits).alias("slot"))
        bitmap_df = slots.groupBy(F.shiftright("slot", 6)).agg(
            F.expr("bit_or(1L << int(slot % 64))")
        )
        word_indices, words = (
            column.to_numpy() for column in bitmap_df.toArrow().columns
        )
        self._words = np.zeros(self._bits // 64 + 1, np.int64)
        self._words[word_indices] = words

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % self._bits
        return (self._words[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _score_by_broadcast(
    terms: TermExtractor,
    keys: pd.Index,
    weights: np.ndarray,
    docs: DataFrame,
    name: str,
) -> DataFrame:
    @F.arrow_udf("double")
    def mean_weight(texts: pa.Array) -> pa.Array:
        means = np.zeros(len(texts))
        null_mask = np.ones(len(texts), bool)
        for row_slice, chunk in iter_text_chunks(texts):
            term_keys, word_counts = terms(chunk)
            weight_idx = keys.get_indexer(term_keys.ravel())
            matches = np.flatnonzero(weight_idx >= 0)
            text_idx = _row_indices(word_counts)[matches % term_keys.shape[1]]
            means[row_slice] = np.bincount(
                text_idx, weights[weight_idx[matches]], len(chunk)
            ) / word_counts.clip(1)
            null_mask[row_slice.start + text_idx] = False
        return pa.array(means, mask=null_mask)

    # Mark the UDF nondeterministic so Spark does not duplicate the call in a downstream filter.
    return docs.withColumn(
        name, mean_weight.asNondeterministic()(sanitize_utf8("text"))
    )


def _score_by_join(
    terms: TermExtractor,
    weights: DataFrame,
    known: _KeyFilter,
    docs: DataFrame,
    name: str,
) -> DataFrame:
    text = sanitize_utf8("text").alias("text")
    digest = F.unhex(F.md5(text)).alias("digest")
    hits = docs.select(digest, text).mapInArrow(
        partial(_extract_term_hits, terms, known), _TERM_HITS_SCHEMA
    )
    hits = materialize(hits.distinct(), "terms")
    weighted = GroupKey.measure(hits, "key").join(hits, weights, "digest")
    means = weighted.groupBy("digest").agg(
        F.sum(F.col("weight") * F.col("per_word")).alias("mean")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), digest)
    scored = keyed_docs.join(prepare_lookup_table(means, "means"), "digest", "left")
    return scored.select(
        F.col("row").withField(name, F.col("mean")).alias("row")
    ).select("row.*")


def _extract_term_hits(
    terms: TermExtractor, known: _KeyFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct terms that pass the key filter, with their frequency per word."""
    for batch in batches:
        for row_slice, chunk in iter_text_chunks(batch["text"]):
            keys, word_counts = terms(chunk)
            mask = known.passes(keys)
            hit_keys = keys[mask]
            text_idx = _row_indices(word_counts)[np.nonzero(mask)[1]]
            order = np.lexsort([hit_keys, text_idx])
            run_starts, counts = find_runs(text_idx[order], hit_keys[order])
            hit_keys = hit_keys[order[run_starts]]
            text_idx = text_idx[order[run_starts]]
            columns = [
                batch["digest"][row_slice].take(text_idx),
                hit_keys,
                counts / word_counts[text_idx],
            ]
            yield pa.record_batch(columns, ["digest", "key", "per_word"])


def _row_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)
