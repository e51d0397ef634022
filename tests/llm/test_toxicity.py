"""Tests that the per-class models are normalized and classify unseen text as toxic or non-toxic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skiprank.llm import queries
from skiprank.llm.toxicity import ToxicityModel
from skiprank.llm.words import TokenizedTexts
from skiprank.plans.limits import BROADCAST_BYTES
from skiprank.plans.scratch import scratch_scope
from tests.llm.plain_kneser_ney import ReferenceModels
from tests.llm.prose import DOCS_SCHEMA, words
from tests.support import LARGE_DATA_SETTINGS, make_df, settings, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
TINY_BROADCAST_SETTINGS = {**LARGE_DATA_SETTINGS, BROADCAST_BYTES.key: "16"}


def make_post(rng, *extra_terms):
    """Build a synthetic post. 'blarg', 'snork' variants and 'go away' are placeholder insults."""
    parts = [*words(rng, 40, vocabulary=300), "go", "away", *extra_terms]
    rng.shuffle(parts)
    return " ".join(parts).replace(
        "go away", "go away" if "go away" in extra_terms else "away go"
    )


@pytest.fixture(
    scope="module", params=[{}, TINY_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def model(request, session):
    rng = random.Random(1)
    posts = [(make_post(rng), 0) for _ in range(400)]
    posts += [
        (make_post(rng, insult), 1)
        for insult in ("blarg", "go away")
        for _ in range(40)
    ]
    posts += [(make_post(rng, f"snork{suffix}"), 1) for suffix in range(20)]
    posts += [(make_post(rng, "blarg", "bystander"), 1)] * 50
    posts += [(None, 1), ("", 0), (make_post(rng, "blarg"), None)]
    docs = [(n, text) for n, (text, _) in enumerate(posts)] + [(None, "no id")]
    labels = [(n, label) for n, (_, label) in enumerate(posts)] * 2 + [
        (None, 1),
        (-1, 1),
    ]
    with scratch_scope(session):
        with settings(session, request.param):
            fitted = ToxicityModel.fit(
                make_df(session, docs, DOCS_SCHEMA),
                make_df(session, labels, LABELS_SCHEMA),
            )
        yield fitted


def sum_per_class(df, column):
    sums = dict(collect_sorted_tuples(df.groupBy("is_toxic").agg(F.sum(column))))
    return np.array([sums[True], sums[False]])


def least(df, column):
    return df.agg(F.min(column)).first()[0]


def test_learns_words_stems_and_phrases_but_ignores_filler_in_duplicate_posts(
    spark, model
):
    rng = random.Random(2)
    extra_terms = [
        ["BLARG!"],
        ["snorkish"],
        ["go away"],
        [],
        ["bystander"],
        ["never", "seen"],
    ]
    docs = make_df(
        spark,
        [(n, make_post(rng, *terms)) for n, terms in enumerate(extra_terms)],
        DOCS_SCHEMA,
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(model.with_score(docs), "doc_id", "score")
    ]
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.1


def test_backoff_conserves_probability_mass_at_each_level(model):
    models = model.models
    assert np.allclose(sum_per_class(models.words, "own") + models.word_backoff, 1)
    bigram_mass = sum_per_class(models.contexts, 1 - F.col("backoff"))
    assert np.allclose(sum_per_class(models.bigrams, "own"), bigram_mass)
    assert least(models.words, "shared") > 0 and least(models.contexts, "backoff") > 0


def test_summed_weights_match_log_ratio_of_interpolated_probabilities(spark, model):
    def collect_lookup(df, *columns):
        return {
            row[:-1]: row[-1] for row in collect_sorted_tuples(df, "is_toxic", *columns)
        }

    models = model.models
    word_probs, shared_factors = (
        collect_lookup(models.words, "word", column) for column in ("own", "shared")
    )
    lifts = collect_lookup(models.stems, "stem", "lift")
    backoffs = collect_lookup(models.contexts, "previous", "backoff")
    bigrams = collect_lookup(models.bigrams, "previous", "word", "own")

    def compute_probability(toxic, previous, word, stem):
        lift = lifts.get((toxic, stem), models.stem_backoff[not toxic])
        backoff_prob = (
            models.word_backoff[not toxic] * lift * shared_factors.get((toxic, word), 1)
        )
        unigram_prob = word_probs.get((toxic, word), 0) + backoff_prob
        return (
            bigrams.get((toxic, previous, word), 0)
            + backoffs.get((toxic, previous), 1) * unigram_prob
        )

    def compute_log_ratio(text):
        ids, stems = (
            TokenizedTexts([text]).hashes(n).astype(np.int32).tolist()
            for n in (None, 5)
        )
        transitions = zip([0, *ids], ids, stems)
        return np.mean(
            [
                np.log(compute_probability(True, *t) / compute_probability(False, *t))
                for t in transitions
            ]
        )

    rng = random.Random(4)
    extra_terms = [
        ["blarg"] * 3,
        ["snork1", "snorkel"],
        ["go away", "blarg"],
        ["unseen"],
    ]
    texts = [make_post(rng, *terms) for terms in extra_terms] * 2
    scored_df = model.with_log_ratio(
        make_df(spark, list(enumerate(texts)), DOCS_SCHEMA), "ratio"
    )
    ratios = [ratio for _, ratio in collect_sorted_tuples(scored_df, "doc_id", "ratio")]
    assert ratios == pytest.approx([compute_log_ratio(text) for text in texts])


def test_log_ratios_match_python_reference(spark):
    rng = random.Random(5)
    posts = [(make_post(rng), 0) for _ in range(200)]
    posts += [
        (make_post(rng, insult), 1)
        for insult in ("blarg", "go away")
        for _ in range(30)
    ]
    posts += [(make_post(rng, f"snork{suffix}"), 1) for suffix in range(20)]
    docs, labels = (list(enumerate(column)) for column in zip(*posts, strict=True))
    fitted = ToxicityModel.fit(
        make_df(spark, docs, DOCS_SCHEMA), make_df(spark, labels, LABELS_SCHEMA)
    )
    reference = ReferenceModels([(text.split(), toxic) for text, toxic in posts])

    texts = [make_post(rng, term) for term in ("blarg", "snorkel", "go away", "unseen")]
    scored_df = fitted.with_log_ratio(
        make_df(spark, list(enumerate(texts)), DOCS_SCHEMA), "ratio"
    )
    ratios = [ratio for _, ratio in collect_sorted_tuples(scored_df, "doc_id", "ratio")]
    assert ratios == pytest.approx(
        [reference.log_ratio(text.split()) for text in texts]
    )
    assert (
        collect_sorted_tuples(fitted.with_score(make_df(spark, [], DOCS_SCHEMA))) == []
    )


def test_backoff_stays_positive_for_fixed_phrases(spark):
    rng = random.Random(3)
    texts = [
        " ".join(
            f"{words(rng, 1)[0]} first{phrase} second{n % 2}" for phrase in range(20)
        )
        for n in range(400)
    ]
    docs = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)
    fitted = ToxicityModel.fit(
        docs, make_df(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    )
    contexts = fitted.models.contexts
    assert contexts.filter("is_toxic").count() >= 20 and least(contexts, "backoff") > 0


def test_benign_bigram_offsets_toxic_unigram(spark, any_plan):
    """In these synthetic posts, 'blarg' is toxic unless it follows 'garden'."""
    rng = random.Random(5)

    def make_garden_post(*extra_terms):
        return make_post(
            rng, *(f"garden {word}" for word in words(rng, 2, 300)), *extra_terms
        )

    texts = [make_garden_post("blarg", "blarg") for _ in range(100)]
    texts += [make_garden_post("garden blarg") for _ in range(150)] + [
        make_garden_post() for _ in range(650)
    ]
    labels = make_df(
        spark, [(n, int(n < 100)) for n in range(len(texts))], LABELS_SCHEMA
    )
    fitted = ToxicityModel.fit(
        make_df(spark, list(enumerate(texts)), DOCS_SCHEMA), labels
    )
    phrase_ids = TokenizedTexts(["garden blarg"]).hashes().astype(np.int32).tolist()
    learned_bigrams = collect_sorted_tuples(
        fitted.models.bigrams.filter("own > 0"), "is_toxic", "previous", "word"
    )
    assert (False, *phrase_ids) in learned_bigrams

    unseen_texts = [make_post(rng, term, term) for term in ("garden blarg", "blarg")]
    scored_df = fitted.with_score(
        make_df(spark, list(enumerate(unseen_texts)), DOCS_SCHEMA)
    )
    (_, benign_score), (_, toxic_score) = collect_sorted_tuples(
        scored_df, "doc_id", "score"
    )
    assert benign_score < queries.TOXICITY_THRESHOLD < toxic_score


def test_context_counts_are_exact(spark):
    """In these synthetic posts, 'go away' follows 137 distinct words, 'go on' 63 and 'go home' 211."""
    endings = {"away": (137, 1), "on": (63, 1), "home": (211, 0)}
    posts = [
        (f"w{n} go {ending}", label)
        for ending, (count, label) in endings.items()
        for n in range(count)
    ] * 2
    docs = make_df(
        spark, [(n, text) for n, (text, _) in enumerate(posts)], DOCS_SCHEMA
    ).repartition(3)
    labels = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(posts)], LABELS_SCHEMA
    )
    bigrams = ToxicityModel.fit(docs, labels).models.bigrams.filter("own > 0")
    discounted_probs = [prob for (prob,) in collect_sorted_tuples(bigrams, "own")]
    assert discounted_probs == pytest.approx([62.25 / 200, 136.25 / 200, 210.25 / 211])


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    long_text = "calm " * 200_000 + "blarg " * 8000
    rows = [
        (1, None, "x"),
        (1, None, "x"),
        (None, "", "y"),
        (3, "?!", None),
        (4, long_text, "z"),
    ]
    docs = make_df(spark, rows, f"{DOCS_SCHEMA}, score string")
    assert [
        round(score)
        for (score,) in collect_sorted_tuples(model.with_score(docs), "score")
    ] == [0, 0, 0, 0, 1]
    assert collect_sorted_tuples(model.drop_toxic(docs, 0.3)) == collect_sorted_tuples(
        docs.filter("doc_id IS DISTINCT FROM 4")
    )


def test_score_is_zero_without_training_data(spark):
    empty_model = ToxicityModel.fit(
        make_df(spark, [], DOCS_SCHEMA), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(
        empty_model.with_score(make_df(spark, [(1, "blarg")], DOCS_SCHEMA)), "score"
    ) == [(0.0,)]


def test_held_out_accuracy(spark, tables):
    scored_df = queries.toxicity_scores(spark, tables).filter("held_out")
    labeled_df = scored_df.join(queries.load(spark, tables, "labels"), "doc_id")
    is_correct = (F.col("predicted") == F.col("toxic")).cast("double")
    specificity, recall = (
        rate
        for _, rate in collect_sorted_tuples(
            labeled_df.groupBy("toxic").agg(F.avg(is_correct))
        )
    )
    assert specificity > 0.95 and recall > 0.5
