"""Extract the top-scoring collocations for each language.

A phrase's score is the minimum Dice coefficient over all of its two-part splits. Every input to
the score comes from a single stripes table: a phrase's count is an extension of its prefix, the
counts of its parts are stripe totals, and the maximum extension counts show whether it is subsumed
by a longer phrase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.text import or_empty
from skiprank.llm.columns import sanitize_utf8
from skiprank.llm.stripes import count_stripes, explode_stripes
from skiprank.plans.groups import GroupKey, top_k
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import prepare_lookup_table, shuffled

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    top: int | None = 2000,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
) -> DataFrame:
    """Return the ``top`` phrases per language (all if None) with their rank, counts and score.

    A-Z are lowercased, texts are split into segments at ``.,;:!?`` and line breaks, and segments
    are tokenized on spaces and tabs. A candidate is a phrase of 2 to ``max_words`` words whose
    count ``a`` within segments, including overlaps, is at least ``min_count``. A split into parts
    with counts ``l`` and ``r`` scores ``floor(2,000,000 * a / (l + r))``; ``score`` is the minimum,
    with ties going to the earliest split. ``n`` is the language's total word count. A candidate is
    dropped if a longer one contains it and has at least ``subsumed_percent`` of its count. Ranks
    start at 1 and are ordered by score descending, ``a`` descending, then the phrase's bytes. All
    counts and scores are exact.

    Only ``lang`` and ``text`` are read, so other columns may have any name. A null language is
    treated as 'und', null text as empty, and duplicate rows are each counted. Texts are never
    truncated: each is processed by a single task, in batches of segments. An empty input, or a
    language with no candidates, produces no rows.
    """
    if max_words < 2 or min_count < 1:
        raise InputError("a phrase needs at least two words and one occurrence")
    lang = F.coalesce(sanitize_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), or_empty(sanitize_utf8("text")).alias("text")
    )
    stripes, language_sizes = count_stripes(texts, max_words, min_count)

    prefix_totals = stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))
    candidates = materialize(_drop_subsumed(stripes, subsumed_percent), "candidates")
    scored = materialize(
        _score_weakest_splits(candidates, prefix_totals), "scored-phrases"
    )
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    if top is None:
        ranked = GroupKey.measure(scored, "lang").with_position(
            scored, sort_order, "rank"
        )
    else:
        ranked = top_k(scored, "lang", sort_order, top, "rank")
    with_sizes = ranked.join(
        prepare_lookup_table(language_sizes, "language-sizes"), "lang"
    )
    return with_sizes.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _drop_subsumed(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Return the candidates that are not subsumed by a longer phrase.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    candidates = explode_stripes(stripes)
    right_extensions = stripes.select(
        "lang", "prefix", F.array_max(F.map_values("extensions"))
    )
    suffix = F.substr("phrase", F.instr("phrase", " ") + 1).alias("phrase")
    left_extensions = candidates.select("lang", suffix, "count")
    max_counts = left_extensions.union(right_extensions).groupBy("lang", "phrase")
    max_counts = max_counts.agg(F.max("count").alias("longer"))
    extension_count = F.coalesce("longer", F.lit(0))
    return (
        candidates.join(shuffled(max_counts), ["lang", "phrase"], "left")
        .filter(
            _to_wide_decimal(extension_count) * 100
            < _to_wide_decimal(F.col("count")) * subsumed_percent
        )
        .select("lang", "phrase", F.col("count").alias("a"))
    )


def _score_weakest_splits(candidates: DataFrame, prefix_totals: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` for the lowest-scoring split. Skewed join keys are salted."""
    words = F.split("phrase", " ")
    split_pos = F.col("cut")
    is_first = F.col("is_first")
    prefix = F.slice(words, 1, split_pos)
    suffix = F.slice(words, split_pos + 1, F.size(words))
    part = F.when(is_first, prefix).otherwise(suffix)
    parts = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
        .withColumn("is_first", F.explode(F.lit([True, False])))
        .withColumn("part", F.struct("lang", F.array_join(part, " ").alias("prefix")))
    )
    part_counts = prefix_totals.select(
        F.struct("lang", "prefix").alias("part"), "total"
    )
    left_count, right_count = (
        F.max(F.when(side, F.col("total"))) for side in (is_first, ~is_first)
    )
    score = F.call_function(
        "div", _to_wide_decimal(F.col("a")) * (2 * SCORE_SCALE), F.col("l") + F.col("r")
    )
    return (
        GroupKey.measure(parts, "part")
        .join(parts, part_counts, "phrase")
        .groupBy(*candidates.columns, split_pos)
        .agg(left_count.alias("l"), right_count.alias("r"))
        .groupBy(*candidates.columns)
        .agg(
            F.min(F.struct(score.alias("score"), split_pos, "l", "r")).alias("weakest")
        )
        .select(*candidates.columns, "weakest.l", "weakest.r", "weakest.score")
    )


def _to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal so that multiplying it cannot overflow a 64-bit integer."""
    return count.cast("decimal(19, 0)")
