"""Candidate generation: match queries to catalog entries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.draws import DEFAULT_SEED, seeded_hash
from skiprank.functions.text import (
    find_substrings,
    contains_any,
    keywords,
    last_word,
    text_array,
    text_map,
)
from skiprank.operators.containment import NeedleIndex, containment_join
from skiprank.plans.groups import GroupKey, top_k
from skiprank.plans.scratch import run_concurrently
from skiprank.plans.sizing import (
    repartition_across_cores,
    materialize_and_check_broadcast,
)
from skiprank.schemas import DOC_ID, DOCUMENT_COLUMNS

# Searchable specimens, mapped to their catalog abbreviations.
SPECIMENS = {"blood": "bld", "serum": "ser", "plasma": "plas", "urine": "ur"}
MAX_MATCHES = 50

_ANCHOR_LENGTH = 3


@dataclass(frozen=True)
class SpecimenRule:
    """The eligibility filter and specimen abbreviations used to match catalog entries."""

    required_words: Sequence[str] | None = tuple(SPECIMENS)
    abbreviations: Mapping[str, str] = field(default_factory=SPECIMENS.copy)

    def admits(self, system: Column | str) -> Column:
        """Check that ``system`` contains a required word, unless ``required_words`` is None."""
        if self.required_words is None:
            return F.lit(True)
        return contains_any(F.lower(system), text_array(self.required_words))

    def abbreviation(self, specimen: Column) -> Column:
        return F.try_element_at(text_map(self.abbreviations), specimen)


SPELLED_OUT_SPECIMENS = SpecimenRule()


def match(
    queries: DataFrame, catalog: DataFrame, rule: SpecimenRule = SPELLED_OUT_SPECIMENS
) -> DataFrame:
    """Join each row of ``queries`` to its matching catalog entries, one row per pair.

    An entry matches when its system contains the query's last word or that word's abbreviation,
    and its component contains any of the query's keywords. Matching is case-insensitive. The
    specimen is part of the join key, so keywords are never compared with other specimens' entries.
    """
    valid_queries = queries.filter(F.size(keywords("query")) > 0)
    valid_queries = valid_queries.withColumn("_specimen", last_word(F.lower("query")))
    query_keywords = valid_queries.select(
        "*", F.posexplode(keywords("query")).alias("_place", "_keyword")
    )
    query_keywords = query_keywords.withColumn(
        "_earlier_keywords", F.slice(keywords("query"), 1, F.col("_place"))
    )
    entries, keyword_index = run_concurrently(
        queries.sparkSession,
        lambda: entries_by_specimen(
            catalog, valid_queries.select("_specimen").distinct(), rule
        ),
        lambda: NeedleIndex.of(query_keywords, "_keyword", _ANCHOR_LENGTH),
    )
    entries = entries.withColumn("_component", F.lower("component"))
    return (
        keyword_index.found_in(entries, "_component", within=["_specimen"])
        # Entries appear once per matching keyword. Keep the first to deduplicate without a shuffle.
        .filter(~contains_any("_component", "_earlier_keywords")).select(
            *queries.columns, *DOCUMENT_COLUMNS
        )
    )


def entries_by_specimen(
    catalog: DataFrame, specimens: DataFrame, rule: SpecimenRule
) -> DataFrame:
    """Join each eligible entry to every ``_specimen`` its system contains, in full or abbreviated.

    The system column has low cardinality, so only its distinct values are searched.
    """
    entries = catalog.select(*DOCUMENT_COLUMNS)
    systems = entries.select("system").distinct().filter(rule.admits("system"))
    spelling = F.explode(F.array("_specimen", rule.abbreviation(F.col("_specimen"))))
    specimen_lookup = containment_join(
        systems.withColumn("_system", F.lower("system")),
        "_system",
        specimens.withColumn("_spelling", spelling),
        "_spelling",
        _ANCHOR_LENGTH,
    )
    specimen_lookup, can_broadcast = materialize_and_check_broadcast(
        specimen_lookup.select("system", "_specimen").distinct(), "specimens"
    )
    if can_broadcast:
        return repartition_across_cores(
            entries.join(F.broadcast(specimen_lookup), "system"), DOC_ID
        )
    entries = entries.filter(F.isnotnull("system") & rule.admits("system"))
    return GroupKey.measure(entries, "system").join(entries, specimen_lookup, DOC_ID)


def cap(
    matches: DataFrame, key: str, limit: int = MAX_MATCHES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``limit`` matches per value of ``key``, numbered in ``draw_no``."""
    return top_k(
        matches, key, [seeded_hash(seed, "cap", key, DOC_ID), DOC_ID], limit, "draw_no"
    )


def pool(matches: DataFrame) -> DataFrame:
    """Return the distinct matched entries, each with its number of matching queries."""
    return matches.groupBy(*DOCUMENT_COLUMNS).agg(
        F.count("*").alias("matching_queries")
    )


def keyword_counts(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each query keyword, count the matches that contain it and those that contain no other."""
    queries_with_keywords = queries.withColumn("keywords", keywords("query"))
    matched_keywords = find_substrings("lowered", "keywords").alias("hits")
    match_counts = (
        match(queries_with_keywords, catalog)
        .groupBy("query_id", "keywords", F.lower("component").alias("lowered"))
        .count()
        .select("query_id", "keywords", matched_keywords, "count")
    )
    zero_counts = queries_with_keywords.select(
        "query_id", "keywords", text_array([]), F.lit(0)
    )
    has_keyword = F.array_contains("hits", F.col("keyword"))

    def count_matches_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        match_counts.union(zero_counts)
        .withColumn("keyword", F.explode("keywords"))
        .groupBy("query_id", "keyword")
        .agg(
            F.sum("count").alias("matches"),
            count_matches_if(has_keyword).alias("keyword_matches"),
            count_matches_if(has_keyword & (F.size("hits") == 1)).alias("sole_matches"),
        )
    )
