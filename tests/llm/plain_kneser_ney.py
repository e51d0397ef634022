"""Python reference Kneser-Ney models for both classes, counting words instead of hashes."""

import math
from collections import defaultdict

import numpy as np

DISCOUNT = 0.75
MIN_EVIDENCE = 15
MIN_RATIO = 5
STEM_LETTERS = 5


class ReferenceModels:
    """Per-class language models. Counts and probabilities are ``[non-toxic, toxic]`` arrays."""

    def __init__(self, examples: list[tuple[list[str], int]]):
        self.bigrams, self.contexts, self.words, self.stems = (
            defaultdict(lambda: np.zeros(2)) for _ in range(4)
        )
        trigrams = {
            (*trigram, label)
            for tokens, label in examples
            for trigram in zip(["", "", *tokens], ["", *tokens], tokens)
        }
        for _, previous, word, label in trigrams:
            self.bigrams[previous, word][label] += 1
            self.contexts[previous][label] += 1
        for (_, word), counts in self.bigrams.items():
            self.words[word] += counts > 0
            self.stems[word[:STEM_LETTERS]] += counts > 0
        self.total = sum(self.words.values())

    def log_ratio(self, tokens: list[str]) -> float:
        token_probs = map(self.after, ["", *tokens], tokens)
        return np.mean(
            [math.log(toxic / non_toxic) for non_toxic, toxic in token_probs]
        )

    def after(self, previous: str, word: str) -> np.ndarray:
        totals = self.contexts.get(previous, np.zeros(2))
        discounted = {
            w: kept(n, totals) for (p, w), n in self.bigrams.items() if p == previous
        }
        totals = np.maximum(totals, 1)
        return discounted.get(word, 0) / totals + (
            1 - sum(discounted.values()) / totals
        ) * self.alone(word)

    def alone(self, word: str) -> np.ndarray:
        stem = word[:STEM_LETTERS]
        discounted_prob, backoff, shared_prob = self._level(self.stems, stem)
        lift = backoff
        if discounted_prob.any():
            lift = (
                (discounted_prob + backoff * shared_prob)
                * self.total.sum()
                / self.stems[stem].sum()
            )
        discounted_prob, backoff, shared_prob = self._level(self.words, word)
        return discounted_prob + backoff * lift * (shared_prob or 1)

    def _level(self, counts: dict, key: str) -> tuple[np.ndarray, np.ndarray, float]:
        backoff_mass = self.total - sum(kept(n, self.total) for n in counts.values())
        observed = counts.get(key, np.zeros(2))
        discounted = kept(observed, self.total)
        return (
            discounted / self.total,
            backoff_mass / self.total,
            (observed - discounted).sum() / backoff_mass.sum(),
        )


def kept(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the discounted counts if they discriminate between the classes, otherwise zeros."""

    def log_likelihood(k: float, n: float) -> float:
        return sum(count * math.log(count / n) for count in (k, n - k) if count)

    g_statistic = 2 * (
        sum(map(log_likelihood, counts, totals))
        - log_likelihood(counts.sum(), totals.sum())
    )
    scaled_rates = counts * totals[::-1]
    is_discriminative = (
        g_statistic >= MIN_EVIDENCE
        and scaled_rates.max() >= MIN_RATIO * scaled_rates.min()
    )
    return np.maximum(counts - DISCOUNT, 0) * is_discriminative
