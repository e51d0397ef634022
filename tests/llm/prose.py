"""Synthetic text generators and pure Python reference implementations of text metrics."""

import random
import re
from collections import Counter

DOCS_SCHEMA = "doc_id long, text string"


def words(rng: random.Random, count: int, vocabulary: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        words(rng, 1)[0] if i in edit_positions else token
        for i, token in enumerate(tokens)
    ]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").casefold())


def shingles(tokens: list[str], width: int = 5) -> Counter:
    return Counter(tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = (left & right).total()
    return overlap and overlap / (left.total() + right.total() - overlap)
