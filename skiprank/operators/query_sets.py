"""Generate queries from a vocabulary and summarize query sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.functions import labels
from skiprank.functions.draws import DEFAULT_SEED, seeded_hash
from skiprank.functions.text import find_substrings, last_word, or_empty, text_array
from skiprank.plans.groups import top_k
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.plans.sizing import collect_config_rows, prepare_for_skew_join

MAX_QUERIES = 50


class Vocabulary:
    """The terms used to generate queries, from a table with ``kind`` and ``term`` columns.

    Templates and systems are configuration, so they are collected to the driver and used as
    literals. Components and original queries stay distributed and can be arbitrarily numerous.
    """

    def __init__(self, terms: DataFrame):
        self._terms = terms
        config_terms = terms.filter(F.col("kind").isin("template", "system")).distinct()
        config_rows = sorted(collect_config_rows(config_terms, "templates and systems"))
        self.templates, self.systems = (
            [row.term for row in config_rows if row.kind == kind]
            for kind in ("template", "system")
        )
        self._originals = self._of_kind("original").toDF("query")

    def new_queries(self) -> DataFrame:
        """Fill each template with every component and system, excluding the original queries."""
        return self._all_queries().filter(~F.col("original")).select("query")

    def _all_queries(self) -> DataFrame:
        with_component = F.replace("template", F.lit("{component}"), F.col("term"))
        query = F.replace(with_component, F.lit("{system}"), F.col("system"))
        return (
            self._of_kind("component")
            .withColumn("template", F.explode(text_array(self.templates)))
            .withColumn("system", F.explode(text_array(self.systems)))
            .select(query.alias("query"), F.lit(False).alias("original"))
            .union(
                self._terms.filter(F.col("kind") == "original").select(
                    "term", F.lit(True)
                )
            )
            .groupBy("query")
            .agg(F.bool_or("original").alias("original"))
        )

    def choose(
        self, max_queries: int = MAX_QUERIES, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Sample about ``max_queries`` queries, stratified by system.

        The original queries are always included. Each system gets an equal quota of the remaining
        slots, sampled from the generated queries that mention it. Any shortfall is filled from the
        unsampled queries. A query sampled for two systems counts toward both quotas.
        """
        return self._picks(max_queries, seed).select("query").union(self._originals)

    def select(
        self, max_queries: int = MAX_QUERIES, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return all queries, flagged with whether and why ``choose`` includes them."""
        is_original = F.col("original")
        is_sampled = F.isnotnull("drawn_for")
        is_top_up = F.isnotnull("topped_up")
        return (
            self._all_queries()
            .join(self._picks(max_queries, seed), "query", "left")
            .select(
                "query",
                is_original,
                or_empty("drawn_for").alias("drawn_for"),
                is_top_up.alias("topped_up"),
                (is_original | is_sampled | is_top_up).alias("chosen"),
            )
        )

    def _picks(self, max_queries: int, seed: int) -> DataFrame:
        target_count = max_queries - self._originals.count()
        quota = max(1, target_count // max(1, len(self.systems)))
        generated_queries = self.new_queries()

        mentioned_systems = find_substrings("query", text_array(self.systems))
        strata = generated_queries.withColumn("system", F.explode(mentioned_systems))
        samples = top_k(
            strata,
            "system",
            [seeded_hash(seed, "stratum", "system", "query"), "query"],
            quota,
        )
        samples, sample_count = materialize_with_aggregates(
            samples, "draws", F.count("*")
        )
        sampled_queries = samples.groupBy("query").agg(
            F.array_join(F.sort_array(F.collect_list("system")), ",").alias("drawn_for")
        )
        top_up_queries = (
            generated_queries.join(samples, "query", "left_anti")
            .orderBy(seeded_hash(seed, "top-up", "query"), "query")
            .limit(max(0, target_count - sample_count))
            .withColumn("topped_up", F.lit(True))
        )
        return sampled_queries.unionByName(top_up_queries, allowMissingColumns=True)

    def _of_kind(self, kind: str) -> DataFrame:
        return self._terms.filter(F.col("kind") == kind).select("term").distinct()


def count_by_last_word(queries: DataFrame) -> DataFrame:
    """Count already deduplicated ``queries`` by their last word, which is usually the specimen."""
    return queries.groupBy(last_word("query").alias("last_word")).agg(
        F.count("*").alias("queries")
    )


def count_searches_by_last_word(click_log: DataFrame) -> DataFrame:
    """Count the distinct queries and result lists in a click log by the query's last word."""
    counts = (
        click_log.select("query", "list_id")
        .distinct()
        .groupBy(last_word("query").alias("last_word"))
        .agg(
            F.count_distinct("query").alias("queries"),
            F.count_distinct("list_id").alias("lists"),
        )
    )
    counts, total_queries = materialize_with_aggregates(
        counts, "last-words", F.sum("queries")
    )
    return counts.withColumn("query_share", F.col("queries") / (total_queries or 1))


def label_collisions(queries: DataFrame) -> DataFrame:
    """Return each distinct query's file and sheet names, and how many queries share each name."""
    restored_query = labels.query_from_file_name(labels.file_name("query"))
    query_labels = queries.select(
        "query",
        labels.file_name("query").alias("file_name"),
        restored_query.alias("restored_query"),
        (restored_query == F.col("query")).alias("lossless"),
        labels.sheet_name("query").alias("sheet_name"),
    )
    keyed_labels = query_labels.withColumn("sheet_key", F.lower("sheet_name"))
    file_counts = keyed_labels.groupBy("file_name").agg(F.count("*").alias("same_file"))
    sheet_counts = keyed_labels.groupBy("sheet_key").agg(
        F.count("*").alias("same_sheet")
    )
    return (
        keyed_labels.join(prepare_for_skew_join(file_counts), "file_name")
        .join(prepare_for_skew_join(sheet_counts), "sheet_key")
        .select(*query_labels.columns, "same_file", "same_sheet")
    )
