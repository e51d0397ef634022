"""Test language identification on unseen text, weight sparsity and probability calibration."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skiprank.functions.draws import seeded_hash
from skiprank.llm import queries
from skiprank.llm.language_id import LanguageModel, TrainingConfig
from tests.support import make_df, collect_sorted_tuples

DOCS_SCHEMA = "text string, lang string"
# Synthetic languages. The first two have identical letter frequencies.
SYLLABLES = {
    "ka": ["ka", "to", "mi"],
    "ki": ["ki", "ta", "mo"],
    "zh": ["山", "水", "火"],
}


def make_sentence(rng, language, num_words=12):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def noisy_model(session):
    """Fit a model across multiple tasks on a sample of texts with 20% label noise."""
    rng = random.Random(1)
    rows = [(None, "ka"), ("kato", None), ("", "ki"), ("123", "zh")]
    for language in list(SYLLABLES) * 700:
        label = language if rng.random() < 0.7 else rng.choice(list(SYLLABLES))
        rows.append((make_sentence(rng, language), label))
    config = TrainingConfig(examples_per_language=500, examples_per_task=400)
    return LanguageModel.fit(make_df(session, rows + rows[:50], DOCS_SCHEMA), config)


def test_scores_are_calibrated_to_label_noise(spark, noisy_model):
    rng = random.Random(2)
    rows = [
        (make_sentence(rng, language).upper(), language)
        for language in list(SYLLABLES) * 50
    ]
    actual = collect_sorted_tuples(
        noisy_model.with_language(make_df(spark, rows, DOCS_SCHEMA)).drop("text")
    )
    assert all(language == predicted for language, predicted, _ in actual)
    assert sum(score for *_, score in actual) / len(actual) == pytest.approx(
        0.8, abs=0.07
    )


def test_prediction_handles_edge_cases(spark, noisy_model):
    digit_padded_text = "1 " * 300_000 + make_sentence(random.Random(3), "ki")
    texts = [None, None, "", " 12 ?! ½ 😀", digit_padded_text]
    docs_df = make_df(
        spark, [(text, "clashes") for text in texts], "text string, score string"
    )
    actual = collect_sorted_tuples(
        noisy_model.with_language(docs_df), "lang_pred", "score"
    )
    assert actual[0][0] == "ki" and actual[1:] == [("und", 0.0)] * 4


def test_model_matches_reference_on_unhashed_ngrams(spark):
    def count_ngrams(text):
        padded = f" {text} "
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def compute_tfidf(text):
        raw = {
            g: (1 + math.log(n)) * idf[g]
            for g, n in count_ngrams(text).items()
            if g in idf
        }
        return {gram: value / math.hypot(*raw.values()) for gram, value in raw.items()}

    def get_ftrl_weight(key):
        soft_thresholded = math.copysign(max(abs(z[key]) - config.l1, 0), -z[key])
        return soft_thresholded / (
            (config.beta + math.sqrt(grad_sq_sums[key])) / config.alpha + config.l2
        )

    def predict_proba(features):
        exp_logits = [
            math.exp(sum(v * get_ftrl_weight((g, k)) for g, v in features.items()))
            for k in range(3)
        ]
        return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]

    rng = random.Random(6)
    config = TrainingConfig()
    z = Counter()
    grad_sq_sums = Counter()
    rows = [
        (make_sentence(rng, language, 3), language) for language in list(SYLLABLES) * 9
    ]
    train_df = make_df(spark, rows[3:], DOCS_SCHEMA)
    test_rows = sorted(rows[:3])
    doc_freq = Counter(gram for text, _ in rows[3:] for gram in count_ngrams(text))
    idf = {
        gram: math.log((len(rows[3:]) + 1) / (n + 1)) + 1
        for gram, n in doc_freq.items()
    }
    for text, language in (
        train_df.orderBy(seeded_hash(config.seed, "order", "text")).collect() * 3
    ):
        for k, prob in enumerate(predict_proba(compute_tfidf(text))):
            for gram, value in compute_tfidf(text).items():
                gradient = value * (prob - (list(SYLLABLES)[k] == language))
                prev_sum = grad_sq_sums[gram, k]
                sigma = (
                    math.sqrt(prev_sum + gradient**2) - math.sqrt(prev_sum)
                ) / config.alpha
                z[gram, k] += gradient - sigma * get_ftrl_weight((gram, k))
                grad_sq_sums[gram, k] += gradient**2
    actual = collect_sorted_tuples(
        LanguageModel.fit(train_df).with_language(
            make_df(spark, test_rows, DOCS_SCHEMA)
        )
    )
    expected = [max(predict_proba(compute_tfidf(text))) for text, _ in test_rows]
    assert [score for *_, score in actual] == pytest.approx(expected, rel=1e-3)


def test_empty_input_returns_no_rows(spark, noisy_model):
    assert (
        collect_sorted_tuples(
            noisy_model.with_language(make_df(spark, [], DOCS_SCHEMA))
        )
        == []
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    rng = random.Random(5)
    rows = [
        (make_sentence(rng, language), language) for language in list(SYLLABLES) * 60
    ]
    duplicates_df = spark.range(40_000).select(F.lit("ok"), F.lit("ka"))
    train_df = make_df(spark, rows[60:], DOCS_SCHEMA).union(duplicates_df)
    model = LanguageModel.fit(train_df, TrainingConfig(examples_per_language=100))
    actual = collect_sorted_tuples(
        model.with_language(make_df(spark, rows[:60], DOCS_SCHEMA)), "lang", "lang_pred"
    )
    assert all(language == predicted for language, predicted in actual)


def test_stronger_l1_penalty_increases_sparsity(spark, tiny_tables):
    docs_df = queries.load(spark, tiny_tables, "documents")
    baseline_weights, l1_weights = (
        LanguageModel.fit(docs_df, TrainingConfig(l1=l1, epochs=1)).weights
        for l1 in (0, 0.1)
    )
    assert 0 < (l1_weights != 0).sum() < (baseline_weights != 0).sum() / 2


def test_retains_rare_script_ngrams_with_many_languages(spark):
    """Use synthetic languages: one common with many n-grams, 125 tiny and two in rare scripts."""
    rng = random.Random(4)
    common_text = "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(12_000))
    scripts = {"el": "αβγδ", "hy": "աբգդ"}
    rare_rows = [
        ("".join(rng.choices(scripts[lang], k=40)), lang) for lang in list(scripts) * 20
    ]
    rows = (
        [(common_text, "zh")] * 30
        + [("kato", f"tiny{n}") for n in range(125)]
        + rare_rows[2:]
    )
    model = LanguageModel.fit(make_df(spark, rows, DOCS_SCHEMA))
    actual = collect_sorted_tuples(
        model.with_language(make_df(spark, rare_rows[:2], DOCS_SCHEMA)),
        "lang",
        "lang_pred",
    )
    assert actual == [("el", "el"), ("hy", "hy")]
    assert len(model.weights) < len(model.vocabulary.idf) / 10


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(make_df(spark, [], DOCS_SCHEMA))
    result_df = empty_model.with_language(make_df(spark, [("kato", None)], DOCS_SCHEMA))
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy(spark, tables):
    predictions_df = queries.document_languages(spark, tables).filter("held_out")
    labeled_df = predictions_df.join(queries.load(spark, tables, "documents"), "doc_id")
    assert (
        labeled_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )
