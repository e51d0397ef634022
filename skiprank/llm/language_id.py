"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Weights are learned with FTRL-Proximal (McMahan et al., "Ad Click Prediction", KDD 2013), whose L1
penalty leaves most of them exactly zero. Each task trains on its shard of the examples, starting
from a shared state, and the states are averaged after each epoch. Probabilities are then calibrated
by temperature scaling on a holdout set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from skiprank.functions.text import text_array
from skiprank.llm.arrays import find_runs
from skiprank.llm.columns import sanitize_utf8
from skiprank.llm.words import letter_code_points
from skiprank.plans.limits import task_count
from skiprank.plans.sizing import collect_config_rows

UNDETERMINED = "und"

_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.05, 20, 121)
# Hold out one in every N examples for calibration, for languages with enough examples.
_CALIBRATION_STRIDE = 5
_MIN_EXAMPLES_FOR_HOLDOUT = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Document frequencies come from all labelled texts. The weights are fitted on a random sample of
    about ``examples_per_language`` distinct texts, which are never truncated.
    """

    longest_ngram: int = 3
    examples_per_language: int = 5000
    examples_per_task: int = 2000
    epochs: int = 3
    alpha: float = 0.3
    beta: float = 0.02
    l1: float = 0.1
    l2: float = 1.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Vocabulary:
    """The feature index of each n-gram hash bucket (-1 if unseen) and each feature's IDF."""

    longest_ngram: int
    feature_of: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, num_docs: int, longest_ngram: int) -> Self:
        partial_counts = texts.mapInArrow(
            partial(_count_buckets, longest_ngram), "bucket long, df long"
        )
        doc_freqs = (
            partial_counts.groupBy("bucket").agg(F.sum("df").alias("df")).toArrow()
        )
        sorted_freqs = doc_freqs.sort_by(
            [("df", "descending"), ("bucket", "ascending")]
        )
        feature_of = np.full(2**_BUCKET_BITS, -1, np.int32)
        feature_of[sorted_freqs["bucket"].to_numpy()] = np.arange(len(sorted_freqs))
        idf = np.log((num_docs + 1) / (sorted_freqs["df"].to_numpy() + 1)) + 1
        return cls(longest_ngram, feature_of, idf.astype(np.float32))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalised sublinear TF-IDF values."""
        buckets, counts = _hash_ngrams(text, self.longest_ngram)
        features = self.feature_of.take(buckets)
        in_vocabulary = features >= 0
        features = features[in_vocabulary]
        values = (1 + np.log(counts[in_vocabulary], dtype=np.float32)) * self.idf.take(
            features
        )
        return features, values / math.sqrt(values @ values or 1)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one ``weights`` column per language; ``row_of`` maps features to rows.

    All features whose weights were zeroed by the L1 penalty share a single row of zeros.
    """

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    row_of: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> Self:
        """Train on the ``text`` and ``lang`` columns only, ignoring rows where either is null.

        Duplicate texts count as a single training example.
        """
        labelled = docs.dropna(subset=["text", "lang"]).select(
            sanitize_utf8("text"), "lang"
        )
        labelled = labelled.toDF("text", "lang")
        counts = labelled.groupBy("lang").agg(
            F.count_distinct(F.xxhash64("text")), F.count("*")
        )
        counts = sorted(collect_config_rows(counts, "languages"))
        class_sizes = {lang: size for lang, size, _ in counts}
        num_docs = sum(n for *_, n in counts)
        vocabulary = Vocabulary.fit(labelled, num_docs, config.longest_ngram)
        examples, num_shards = _sample_examples(labelled, class_sizes, config)
        examples.persist()
        train_df = examples.filter("NOT held_back")
        holdout_df = examples.filter("held_back")
        try:
            state = np.zeros((2, len(vocabulary.idf), len(class_sizes)), np.float32)
            for _ in range(config.epochs):
                state += _run_epoch(train_df, vocabulary, state, config) / num_shards
            model = cls(
                tuple(class_sizes),
                vocabulary,
                *_compact_weights(_ftrl_weights(*state, config))
            )
            return replace(model, temperature=model._best_temperature(holdout_df))
        finally:
            examples.unpersist()

    def with_language(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, predicted from the full ``text``, and its calibrated probability, ``score``.

        Existing columns with these names are replaced. Texts that are null or contain no letters
        get 'und' with score 0, as do all texts if the model has no languages. Ties are broken by
        ascending language name, and duplicate rows get the same prediction. Empty input returns
        no rows.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array(
                [self._predict(text.as_py() or "") for text in texts], result_type
            )

        predicted = docs.withColumn("lang_pred", predict(sanitize_utf8("text")))
        return predicted.withColumns(
            {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
        )

    def _logits(self, text: str) -> np.ndarray:
        features, values = self.vocabulary.vector(text)
        return (values @ self.weights.take(self.row_of.take(features), axis=0)).astype(
            np.float64
        )

    def _predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = np.exp(_log_softmax(self._logits(text) / self.temperature))
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def _best_temperature(self, examples: DataFrame) -> float:
        """Return the temperature that minimises the log loss.

        Label smoothing keeps probabilities below 1 even if every example is classified correctly.
        """

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, len(_TEMPERATURES)))
            for text, label in _iter_examples(batches):
                loss = -_log_softmax(self._logits(text) / _TEMPERATURES[:, None])
                sums += np.ones(len(loss)), loss[:, label], loss.mean(axis=1)
            yield pa.record_batch(
                [_TEMPERATURES, *sums], ["temperature", "count", "own", "any"]
            )

        schema = "temperature double, count double, own double, any double"
        count = F.sum("count")
        loss = F.when(count > 0, count * F.sum("own") + 2 * F.sum("any")).alias("loss")
        loss_curve = (
            examples.mapInArrow(sum_losses, schema).groupBy("temperature").agg(loss)
        )
        best = loss_curve.dropna().orderBy("loss", "temperature").first()
        return best.temperature if best else 1.0


def _hash_ngrams(text: str, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the text's n-grams of letters and word breaks; return the distinct buckets and counts."""
    code_points = letter_code_points(text)
    hashes = [(code_points + 1) * _HASH_MULTIPLIER]
    for offset in range(1, longest):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[offset:])
            * _HASH_MULTIPLIER
        )
    buckets = np.concatenate(hashes) >> 32 - _BUCKET_BITS
    buckets.sort()
    run_starts, counts = find_runs(buckets)
    return buckets[run_starts], counts


def _count_buckets(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(2**_BUCKET_BITS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            doc_freqs[_hash_ngrams(text.as_py(), longest)[0]] += 1
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "df": doc_freqs[doc_freqs > 0]}
    )


def _sample_examples(
    labelled: DataFrame, class_sizes: dict[str, int], config: TrainingConfig
) -> tuple[DataFrame, int]:
    """Return examples with a shard id (``learner``) and sort key (``lot``), and the shard count.

    Sampling hashes the text, so duplicates collapse into one example and never leak between the
    training and holdout sets.
    """
    label = (F.array_position(text_array(class_sizes), F.col("lang")) - 1).cast("int")
    class_size = F.get(F.lit(list(class_sizes.values())).cast("array<long>"), label)
    is_sampled = (
        uniform(config.seed, "example", "text") * class_size
        < config.examples_per_language
    )
    sort_key = seeded_hash(config.seed, "order", "text")
    is_holdout = (F.pmod(sort_key, _CALIBRATION_STRIDE) == 0) & (
        class_size >= _MIN_EXAMPLES_FOR_HOLDOUT
    )
    examples = labelled.filter(is_sampled).select(
        "text",
        label.alias("label"),
        sort_key.alias("lot"),
        is_holdout.alias("held_back"),
    )
    expected_count = sum(
        min(count, config.examples_per_language) for count in class_sizes.values()
    )
    num_shards = max(1, math.ceil(expected_count / config.examples_per_task))
    sharded = examples.distinct().withColumn(
        "learner", F.pmod(F.shiftright("lot", 32), num_shards)
    )
    return (
        sharded.repartition(
            max(num_shards, task_count(sharded.sparkSession)), "learner"
        ),
        num_shards,
    )


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            yield text.as_py(), label


def _ftrl_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus regularisation."""
    soft_thresholded = np.clip(z, -config.l1, config.l1) - z
    return soft_thresholded / (
        (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
    )


def _compact_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero row followed by the nonzero rows, and the new index of each original row."""
    is_nonzero = weights.any(axis=1)
    return (
        np.insert(weights[is_nonzero], 0, 0, axis=0),
        np.cumsum(is_nonzero, dtype=np.int32) * is_nonzero,
    )


def _run_epoch(
    examples: DataFrame,
    vocabulary: Vocabulary,
    state: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Run one training pass over each shard and return the sum of the state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        ordered = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        for text, label in _iter_examples(ordered.to_batches()):
            features, values = vocabulary.vector(text)
            z, grad_sq_sum = local_state.take(features, axis=1)
            weights = _ftrl_weights(z, grad_sq_sum, config)
            error = np.exp(_log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            local_state[1, features] = new_grad_sq_sum = (
                grad_sq_sum + gradient * gradient
            )
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / config.alpha
            local_state[0, features] = z + gradient - sigma * weights
        delta = (local_state - state).reshape(2, -1)
        indices = np.flatnonzero(delta.any(axis=0))
        return pa.table([indices, *delta[:, indices]], ["cell", "z", "squares"])

    deltas = examples.groupBy("learner").applyInArrow(
        train_shard, "cell long, z float, squares float"
    )
    indices, *sums = deltas.groupBy("cell").sum("z", "squares").toArrow().columns
    total = np.zeros((2, state[0].size), np.float32)
    total[:, indices.to_numpy()] = [column.to_numpy() for column in sums]
    return total.reshape(state.shape)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
