"""Kneser-Ney word bigram language models for toxic and ordinary text.

Each class interpolates bigrams with unigrams, unigrams with stems, and stems with a backoff
distribution shared by both classes. That distribution is built from the mass removed from each
class: the discount on every n-gram, plus the full count of n-grams that are too rare or too evenly
distributed to separate the classes. Pruned n-grams are then equally likely under both models, so
sampling noise in a large vocabulary does not outweigh the few discriminative words.

All counts are exact continuation counts, i.e. the number of distinct contexts an n-gram appears
in. Duplicates of a labelled document therefore have no effect on the models.

The models are distributed tables that grow with the training data and are never collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.numbers import total
from skiprank.llm.arrays import find_runs, splitmix64, start_offsets
from skiprank.llm.words import TokenizedTexts, iter_text_chunks
from skiprank.plans.limits import task_count
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import prepare_lookup_table, shuffled, union_all

# One value per class, in the order (toxic, ordinary).
PerClass = Sequence[float]

_CLASSES = ("toxic", "ordinary")
_TOTALS = ("all_toxic", "all_ordinary")
_TOKEN_TYPES = {
    "before": "int",
    "previous": "int",
    "word": "int",
    "stem": "int",
    "is_toxic": "boolean",
}
_PACKED_SCHEMA = ", ".join(
    ["bucket long", *(f"{name} array<{kind}>" for name, kind in _TOKEN_TYPES.items())]
)
# Reserved token ids: the start-of-text marker, then tags for the lower levels of the model.
_START, _WORD, _STEM, _CONTEXT = range(4)
_STEM_LENGTH = 5
# Tokens to buffer per batch. Trigrams are shuffled as arrays, which are more compact than rows.
_TOKENS_PER_PACK = 2**19
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class SmoothingConfig:
    """Discount and pruning thresholds that decide which n-grams keep class-specific counts.

    An n-gram is kept if it is at least ``min_ratio`` times as frequent in one class as in the other
    and its log-likelihood ratio statistic (G²) is at least ``min_evidence``. All other n-grams
    are pooled into the shared backoff distribution.
    """

    discount: float = 0.75
    min_evidence: float = 15.0
    min_ratio: float = 5.0


@dataclass(frozen=True)
class ClassModels:
    """Both language models, stored as tables with one row per n-gram and ``is_toxic`` value.

    ``P(word) = words.own + words.backed_off``, and
    ``P(word | previous) = bigrams.own + contexts.backoff * P(word)``.

    ``backed_off`` is ``word_backoff`` times the stem's ``lift`` times the word's ``shared``
    probability. The lift is the stem's in-class probability divided by its overall probability, and
    defaults to ``stem_backoff`` for stems not in the table. For a word that is in neither model,
    ``shared`` cancels out between the classes, so such words need no row.
    """

    stems: DataFrame
    stem_backoff: PerClass
    words: DataFrame
    word_backoff: PerClass
    contexts: DataFrame
    bigrams: DataFrame

    def log_ratio_weights(self) -> DataFrame:
        """Return the toxic/ordinary log-likelihood ratio as a ``weight`` per ``key`` from ``terms``.

        A word's probability is a product of one factor per level, which is 1 if that level has no
        entry for it. A text's log-likelihood ratio is therefore the sum of its keys' weights.
        """
        previous, word, discounted_prob, backoff = map(
            F.col, ("previous", "word", "own", "backoff")
        )
        oov_backoff = [
            *map(math.prod, zip(self.word_backoff, self.stem_backoff, strict=True))
        ]
        classes = self.words.sparkSession.range(0, 2, 1, 1).selectExpr(
            "id = 0 AS is_toxic"
        )
        unigram_probs = self.words.select(
            "is_toxic", word, (discounted_prob + F.col("backed_off")).alias("alone")
        )
        bigrams = self.bigrams.join(shuffled(unigram_probs), ["is_toxic", "word"])
        levels = (
            (classes, _bigram_key(_START, _START), _select_by_class(oov_backoff)),
            (
                self.stems,
                _bigram_key(_STEM, F.col("stem")),
                F.col("lift") / _select_by_class(self.stem_backoff),
            ),
            (
                self.words.filter(discounted_prob > 0),
                _bigram_key(_WORD, word),
                1 + discounted_prob / F.col("backed_off"),
            ),
            (self.contexts, _bigram_key(_CONTEXT, previous), backoff),
            (
                bigrams,
                _bigram_key(previous, word),
                1 + discounted_prob / (backoff * F.col("alone")),
            ),
        )
        signed_logs = union_all(
            df.select(key, _select_by_class([1, -1]) * F.log(factor)).toDF(
                "key", "weight"
            )
            for df, key, factor in levels
        )
        return signed_logs.groupBy("key").agg(F.sum("weight").alias("weight"))


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's lookup key at every model level, and the word count of each text."""
    word, stem, lengths = _encode_words(texts)
    previous = _lag_words(word, lengths)
    base_level = _START, np.full_like(word, _START)
    levels = (
        base_level,
        (_STEM, stem),
        (_WORD, word),
        (_CONTEXT, previous),
        (previous, word),
    )
    return np.stack([_encode_bigram(*level) for level in levels]), lengths


def estimate_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ClassModels:
    """Fit both models on all ``examples``, which must have ``text`` and ``is_toxic`` columns."""
    bigrams = _count_bigrams(examples)
    counts, totals = _count_lower_levels(bigrams)
    ngrams = _with_context_totals(bigrams, counts, smoothing)
    for level, class_totals in totals.items():
        level_counts = counts.filter(F.col("previous") == level).drop("stem")
        ngrams = ngrams.union(level_counts.select("*", *map(F.lit, class_totals)))
    discounted, discounted_totals = _discount_counts(
        ngrams.filter(_is_discriminative(smoothing)), smoothing.discount
    )

    stem_mass, word_mass = (
        _LevelMass(totals[level], discounted_totals[level]) for level in (_STEM, _WORD)
    )
    stems = _build_stem_level(discounted, stem_mass)
    words = _build_word_level(discounted, counts, word_mass).join(
        shuffled(stems), ["is_toxic", "stem"], "left"
    )
    lift = F.coalesce("lift", _select_by_class(stem_mass.backoff))
    words = words.withColumn(
        "backed_off", _select_by_class(word_mass.backoff) * lift * F.col("shared")
    )
    words = materialize(words.drop("lift"), "words")
    return ClassModels(
        stems,
        stem_mass.backoff,
        words,
        word_mass.backoff,
        *_build_bigram_level(discounted),
    )


@dataclass(frozen=True)
class _LevelMass:
    """Per-class total counts for one model level, before and after pruning and discounting."""

    counted: PerClass
    kept: PerClass

    @property
    def backoff(self) -> PerClass:
        return [
            1 - retained / max(count, 1)
            for retained, count in zip(self.kept, self.counted, strict=True)
        ]

    @property
    def pool(self) -> float:
        return max(sum(self.counted) - sum(self.kept), 1)


def _discount_counts(
    ngrams: DataFrame, discount: float
) -> tuple[DataFrame, dict[int, PerClass]]:
    """Apply absolute discounting, returning one row per n-gram and class, and per-level totals.

    Each row has the raw ``count``, its denominator ``among`` and the discounted count ``kept``, as
    well as the count across ``both`` classes and the mass removed from it, ``given_up``.
    """
    discounted_counts = [
        F.greatest(F.col(name) - discount, F.lit(0.0)) for name in _CLASSES
    ]
    ngrams, level_sums = _with_level_sums(ngrams, "expressions", discounted_counts)
    class_rows = zip(
        map(F.lit, (True, False)), _CLASSES, _TOTALS, discounted_counts, strict=True
    )
    stacked = F.stack(F.lit(2), *(column for row in class_rows for column in row))
    combined_count = total(map(F.col, _CLASSES))
    ngrams = ngrams.withColumns(
        {"both": combined_count, "given_up": combined_count - total(discounted_counts)}
    )
    return (
        ngrams.select("*", stacked.alias("is_toxic", "count", "among", "kept")),
        level_sums,
    )


def _discounted_probability() -> Column:
    return F.col("kept") / F.greatest("among", F.lit(1))


def _build_stem_level(discounted: DataFrame, mass: _LevelMass) -> DataFrame:
    class_prob = (
        _discounted_probability()
        + _select_by_class(mass.backoff) * F.col("given_up") / mass.pool
    )
    lift = class_prob * sum(mass.counted) / F.col("both")
    stems = discounted.filter(F.col("previous") == _STEM)
    return stems.select("is_toxic", F.col("word").alias("stem"), lift.alias("lift"))


def _build_word_level(
    discounted: DataFrame, counts: DataFrame, mass: _LevelMass
) -> DataFrame:
    """Build the table of words retained as a unigram or as the second word of a bigram."""
    is_word = F.col("previous") == _WORD
    discounted_prob = F.zeroifnull(
        F.max(F.when(is_word, _discounted_probability()))
    ).alias("own")
    removed_mass = F.max(F.when(is_word, F.col("given_up"))).alias("given_up")
    retained_words = (
        discounted.filter(F.col("previous") != _STEM)
        .groupBy("is_toxic", "word")
        .agg(discounted_prob, removed_mass)
    )
    shared_prob = F.coalesce("given_up", total(map(F.col, _CLASSES))) / mass.pool
    with_counts = retained_words.join(shuffled(counts.filter(is_word)), "word")
    return with_counts.select(
        "is_toxic", "word", "stem", "own", shared_prob.alias("shared")
    )


def _build_bigram_level(discounted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the context and bigram tables. Both have ``backoff``; bigrams also have ``own``."""
    bigrams = discounted.filter(~F.col("previous").isin(_WORD, _STEM))
    context_keys = ["is_toxic", "previous"]
    context_total = F.greatest(F.max("among"), F.lit(1))
    backoff = 1 - F.sum("kept") / context_total
    contexts = bigrams.groupBy(*context_keys).agg(
        context_total.alias("among"), backoff.alias("backoff")
    )
    bigrams = bigrams.drop("among").join(shuffled(contexts), context_keys)
    return contexts, bigrams.select(
        *context_keys, "word", _discounted_probability().alias("own"), "backoff"
    )


def _encode_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the stem hashes, and the word count of each text."""
    tokenized = TokenizedTexts(texts)
    return (
        *(tokenized.hashes(n).astype(np.int32) for n in (None, _STEM_LENGTH)),
        tokenized.counts,
    )


def _lag_words(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the preceding word for each word, or ``_START`` at the beginning of a text."""
    lagged = np.roll(words, 1)
    lagged[start_offsets(lengths)[lengths > 0]] = _START
    return lagged


def _encode_bigram(previous: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    return np.asarray(previous, np.int64) << 32 | word.view(np.uint32)


def _bigram_key(previous: Column | int, word: Column | int) -> Column:
    """Compute the same key as ``_encode_bigram``, as a column expression."""
    high, low = (F.lit(token).cast("long") for token in (previous, word))
    return F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(2**32 - 1))


def _select_by_class(values: PerClass) -> Column:
    return F.when(F.col("is_toxic"), values[0]).otherwise(values[1])


def _extract_trigrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in batches:
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_chunks(batch["text"]):
            word, stem, lengths = _encode_words(texts)
            previous = _lag_words(word, lengths)
            second_previous = _lag_words(previous, lengths)
            buffer.append(
                np.stack(
                    [
                        second_previous,
                        previous,
                        word,
                        stem,
                        is_toxic[rows].repeat(lengths),
                    ]
                )
            )
            num_tokens += len(word)
            if num_tokens >= _TOKENS_PER_PACK:
                yield _pack_trigrams(np.hstack(buffer), buckets)
                buffer, num_tokens = [], 0
    if num_tokens:
        yield _pack_trigrams(np.hstack(buffer), buckets)


def _pack_trigrams(tokens: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Deduplicate trigrams per class and pack them into one row per hash bucket.

    Buckets are keyed on the last two words. A word's stem is stored once and is null elsewhere.
    """
    second_previous, previous, word, _, is_toxic = tokens
    bigram = _encode_bigram(word, previous)
    context = _encode_bigram(is_toxic, second_previous)
    bucket = (splitmix64(bigram.astype(np.uint64)) % buckets).astype(np.int64)
    order = np.lexsort([context, bigram, bucket])
    order = order[find_runs(bigram[order], context[order])[0]]
    second_previous, previous, word, stem, is_toxic = tokens.take(order, axis=1)
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[np.unique(_encode_bigram(word, stem), return_index=True)[1]] = False
    starts, _ = find_runs(bucket[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    columns = (
        second_previous,
        previous,
        word,
        pa.array(stem, mask=is_duplicate),
        is_toxic.astype(bool),
    )
    arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
    return pa.record_batch([bucket[order[starts]], *arrays], ["bucket", *_TOKEN_TYPES])


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count the distinct words preceding each (``previous``, ``word``) bigram, per class."""
    num_partitions = task_count(examples.sparkSession)
    is_toxic = F.col("is_toxic")
    packed = examples.mapInArrow(
        partial(_extract_trigrams, _BUCKETS_PER_TASK * num_partitions), _PACKED_SCHEMA
    )
    tokens = packed.repartition(num_partitions, "bucket").select(
        "bucket", F.inline(F.arrays_zip(*_TOKEN_TYPES))
    )
    # Including the bucket in the grouping keys lets both aggregations avoid another shuffle.
    bigram_keys = ["bucket", "previous", "word"]
    stem = F.min("stem").alias("stem")
    trigrams = tokens.groupBy(*bigram_keys, "before", "is_toxic").agg(stem)
    class_counts = F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias(
        "ordinary"
    )
    bigrams = trigrams.groupBy(*bigram_keys).agg(*class_counts, stem).drop("bucket")
    return materialize(bigrams.sortWithinPartitions("word"), "bigrams")


def _count_lower_levels(bigrams: DataFrame) -> tuple[DataFrame, dict[int, PerClass]]:
    """Compute word, stem and context counts, with the level tag stored in ``previous``.

    Word rows also include their ``stem``. The second return value holds the word and stem totals.
    """
    continuation_counts = (F.count_if(F.col(name) > 0).alias(name) for name in _CLASSES)
    words = bigrams.groupBy("word").agg(
        *continuation_counts, F.min("stem").alias("stem")
    )
    words = materialize(words, "vocabulary")
    agg_exprs = *(F.sum(name).alias(name) for name in _CLASSES), F.lit(None).cast(
        "int"
    ).alias("stem")
    levels = {
        _WORD: words,
        _STEM: words.groupBy(F.col("stem").alias("word")).agg(*agg_exprs),
        _CONTEXT: bigrams.groupBy(F.col("previous").alias("word")).agg(*agg_exprs),
    }
    counts = union_all(
        df.select(F.lit(level).alias("previous"), "*") for level, df in levels.items()
    )
    return _with_level_sums(counts, "continuations", [F.col(name) for name in _CLASSES])


def _with_level_sums(
    df: DataFrame, label: str, class_values: Sequence[Column]
) -> tuple[DataFrame, dict[int, PerClass]]:
    sums = (
        F.zeroifnull(F.sum(F.when(F.col("previous") == level, value)))
        for level in (_WORD, _STEM)
        for value in class_values
    )
    materialized, *totals = materialize_with_aggregates(df, label, *sums)
    return materialized, {_WORD: totals[:2], _STEM: totals[2:]}


def _with_context_totals(
    bigrams: DataFrame, counts: DataFrame, smoothing: SmoothingConfig
) -> DataFrame:
    """Join bigrams to their context totals, pruning contexts that cannot reach ``min_evidence``.

    The upper bound is reached by a word that always follows the context in one class and never in
    the other.
    """
    toxic_total, ordinary_total = map(F.col, _TOTALS)
    contexts = counts.filter(F.col("previous") == _CONTEXT).select("word", *_CLASSES)
    max_g_statistic = -2 * _binomial_log_likelihood(
        toxic_total, toxic_total + ordinary_total
    )
    contexts = contexts.toDF("previous", *_TOTALS).filter(
        max_g_statistic >= smoothing.min_evidence
    )
    return bigrams.drop("stem").join(
        prepare_lookup_table(contexts, "contexts"), "previous"
    )


def _is_discriminative(smoothing: SmoothingConfig) -> Column:
    """Return whether an n-gram meets both the frequency ratio and G-test thresholds."""
    hits = [F.col(name).cast("double") for name in _CLASSES]
    trials = [F.col(name).cast("double") for name in _TOTALS]
    unpooled_log_likelihood = total(map(_binomial_log_likelihood, hits, trials))
    g_statistic = 2 * (
        unpooled_log_likelihood - _binomial_log_likelihood(total(hits), total(trials))
    )
    scaled_rates = hits[0] * trials[1], hits[1] * trials[0]
    meets_min_ratio = F.greatest(*scaled_rates) >= smoothing.min_ratio * F.least(
        *scaled_rates
    )
    return meets_min_ratio & (g_statistic >= smoothing.min_evidence)


def _binomial_log_likelihood(hits: Column, trials: Column) -> Column:
    outcomes = hits, trials - hits
    return total(
        F.when(n > 0, n * F.log(F.try_divide(n, trials))).otherwise(0.0)
        for n in outcomes
    )
