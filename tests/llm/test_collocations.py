"""Test stripe-based collocation mining against brute-force phrase counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skiprank.llm import queries
from skiprank.llm.bloom import BloomFilter, admits
from skiprank.llm.collocations import _score_weakest_splits, find_collocations
from skiprank.llm.stripes import _split_long_text, count_stripes
from skiprank.plans.limits import BROADCAST_BYTES
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    settings,
    get_reference_sql,
    collect_sorted_tuples,
)

SCHEMA = "lang string, text string"


def brute_force_collocations(rows, min_count, top=None):
    counts, token_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            token_totals[lang] += len(words)
            spans = ((i, i + n) for n in range(1, 5) for i in range(len(words) - n + 1))
            counts.update((lang, words[start:end]) for start, end in spans)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i : i + n])
        for (lang, words), phrase_count in candidates.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if 100 * phrase_count >= 80 * counts[lang, words[i : i + n]]
    }
    phrases_by_lang = {lang: [] for lang in token_totals}
    for lang, words in candidates.keys() - subsumed:
        phrase_count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            splits, key=lambda split: 2_000_000 * phrase_count // sum(split)
        )
        score = 2_000_000 * phrase_count // sum(weakest_split)
        phrases_by_lang[lang].append(
            (" ".join(words), phrase_count, *weakest_split, token_totals[lang], score)
        )
    for phrases in phrases_by_lang.values():
        phrases.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    return sorted(
        (lang, n, *row)
        for lang in phrases_by_lang
        for n, row in enumerate(phrases_by_lang[lang][:top], 1)
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    # Synthetic vocabulary, including words that other tokenizers would case-fold or split.
    words = ["the"] * 12 + [
        "New York City",
        "new york",
        "É",
        "é",
        "😀",
        "￮",
        "a b",
        "\0",
    ]
    words += ["ad hoc", "one two three four five", *(f"w{n}" for n in range(40))]
    separators = [" "] * 40 + ["\t", "  ", *".,;:!?\n\v\f\r", "\x1c", "\x85"]

    def make_text(size):
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))

    langs = ["en", "en", "und", None, "", "e.n"]
    rows = [(rng.choice(langs), make_text(rng.randrange(60))) for _ in range(300)]
    rows += [
        ("en", None),
        (None, None),
        ("de", ""),
        ("de", " ... "),
        ("fr", "la " * 50),
    ]
    return [*rows, *rows[:20], ("en", make_text(20_000)), ("en", "x" * 100_000)]


def test_edge_cases_match_brute_force(spark, any_plan, odd_rows):
    docs_df = make_df(spark, odd_rows, SCHEMA).repartition(3)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["phrase", "rank", "count", "prefix"], F.lit("clashes"))
    )
    assert collect_sorted_tuples(
        find_collocations(docs_df, top=None, min_count=3)
    ) == brute_force_collocations(odd_rows, 3)


def test_saturated_bloom_filter_and_top_k_limit_preserve_counts(spark, odd_rows):
    with settings(spark, {BROADCAST_BYTES.key: "1"}):
        actual = collect_sorted_tuples(
            find_collocations(make_df(spark, odd_rows, SCHEMA), top=7, min_count=5)
        )
    assert actual == brute_force_collocations(odd_rows, 5, top=7)


def test_chunking_long_text_preserves_counts(spark, odd_rows, monkeypatch):
    monkeypatch.setattr("skiprank.llm.stripes._PORTION_BYTES", 2000)
    assert max(map(len, _split_long_text(b"one two, three\n" * 5000))) <= 4000
    actual = collect_sorted_tuples(
        find_collocations(make_df(spark, odd_rows, SCHEMA), top=None, min_count=3)
    )
    assert actual == brute_force_collocations(odd_rows, 3)


def test_drops_prefixes_and_suffixes_subsumed_at_eighty_percent(spark):
    texts = (
        ["a b c."] * 8
        + ["a b."] * 2
        + ["b c."] * 3
        + ["x y z."] * 4
        + ["y z."]
        + ["x y."] * 2
    )
    docs_df = make_df(spark, [("en", text) for text in texts], SCHEMA)
    actual = collect_sorted_tuples(
        find_collocations(docs_df, min_count=4), "phrase", "a"
    )
    assert actual == [("a b c", 8), ("b c", 11), ("x y", 6), ("x y z", 4)]


def test_splits_hot_prefix_stripe_and_preserves_total(spark):
    text = " ".join(f"the w{n % 500}." for n in range(1000)) + " the. the rare."
    stripes_df, _ = count_stripes(
        make_df(spark, [("en", text)], SCHEMA), max_words=2, min_count=2
    )
    hot_stripes = collect_sorted_tuples(
        stripes_df.where("prefix = 'the'").select("total", F.size("extensions"))
    )
    assert len(hot_stripes) >= 8 and max(size for _, size in hot_stripes) < 100
    assert tuple(np.sum(hot_stripes, axis=0)) == (1002, 500)
    assert collect_sorted_tuples(stripes_df.where("prefix = 'w7'"), "total") == [(2,)]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**17 + 1
    left_count = 3 * 10**17
    right_count = 3 * 10**17 + 7
    candidates_df = make_df(
        spark, [("en", "x y", phrase_count)], "lang string, phrase string, a long"
    )
    totals = [("en", "x", left_count), ("en", "y", right_count)]
    totals = make_df(spark, totals, "lang string, prefix string, total long")
    expected = 2_000_000 * phrase_count // (left_count + right_count)
    assert collect_sorted_tuples(
        _score_weakest_splits(candidates_df, totals), "score"
    ) == [(expected,)]


def test_empty_input_returns_no_phrases(spark):
    assert collect_sorted_tuples(find_collocations(make_df(spark, [], SCHEMA))) == []


def test_bloom_filter_matches_all_keys_with_few_false_positives_in_sql_and_numpy(spark):
    keys_df = spark.range(6000).select("id", F.xxhash64("id").alias("key"))
    bloom = BloomFilter.of(keys_df.where("id < 3000"), "key")
    sql_result = bloom.with_admitted(keys_df, F.col("key")).orderBy("id").toPandas()
    assert sql_result.admitted[:3000].all() and sql_result.admitted[3000:].mean() < 0.02
    numpy_result = admits(bloom.to_numpy(), sql_result.key.to_numpy().view(np.uint64))
    assert list(numpy_result) == list(sql_result.admitted)


def test_query_matches_reference_sql(spark, tables):
    expected = (
        connect_duckdb(tables)
        .sql(get_reference_sql(queries.phrase_collocations))
        .to_arrow_table()
    )
    assert expected.num_rows > 100
    assert_tables_equal(queries.phrase_collocations(spark, tables).toArrow(), expected)
