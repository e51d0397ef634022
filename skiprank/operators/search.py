"""TF-IDF cosine similarity search over a whole corpus.

Each query is scored as if it alone had been added to the corpus. This slightly lowers the IDF of
its terms, which changes the norm of every document that contains one. The corpus is still weighted
only once: each document's norm is computed without any query, then corrected for the terms it
shares with the query being scored. Summing over those terms,

    cosine = sum(tf * gain) / sqrt(squares - sum(tf^2 * discount))

where ``squares`` is the document's squared norm, and ``gain`` and ``discount`` are per query term.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiprank.functions.numbers import EPSILON, idf
from skiprank.functions.text import text_array, tokens
from skiprank.operators.codes import SEARCH_COLUMNS, CodeBook, combined_text
from skiprank.operators.ranking import TOP_K, ranking_order
from skiprank.plans.groups import GroupKey, top_k
from skiprank.plans.limits import BROADCAST_BYTES, task_count
from skiprank.plans.scratch import materialize, run_concurrently
from skiprank.plans.sizing import (
    repartition_across_cores,
    prepare_lookup_table,
    materialize_and_check_broadcast,
    shuffled,
)
from skiprank.schemas import DOC_ID, TEXT_FIELDS

# Estimated size of a typical term in a broadcast vocabulary.
_TERM_BYTES = 80
# Postings are quantized into this many levels so that their upper bound can be a join key.
_NUM_LEVELS = 16
# Generate candidate pairs at this fraction of the score threshold. Joining slightly more pairs than
# necessary tightens the bounds, so far fewer need exact scoring.
_CANDIDATE_PAIR_FRACTION = 0.8


class TextSearch:
    """Search a corpus of ``size`` documents for queries (``query_id``, ``query``).

    ``postings`` has one row per ``doc_id`` and ``term``, with the term frequency ``tf``. It is read
    twice and shuffled once. Later steps refer to terms by their id in the materialized vocabulary.
    """

    def __init__(self, postings: DataFrame, size: int, queries: DataFrame):
        self._corpus_size = F.lit(size + 1).cast("long")
        postings = postings.select("doc_id", F.col("term").alias("spelling"), "tf")
        query_terms = queries.select(
            "query_id", F.explode(tokens("query")).alias("spelling")
        )
        query_terms = query_terms.groupBy(*query_terms.columns).agg(
            F.count("*").alias("tf")
        )
        vocabulary, can_broadcast = materialize_and_check_broadcast(
            _build_vocabulary(postings, query_terms), "vocabulary"
        )
        documents = self._document_vectors(
            _with_document_frequencies(postings, vocabulary, can_broadcast)
        )
        self._documents, self._query_terms = run_concurrently(
            queries.sparkSession,
            lambda: materialize(documents, "document-vectors"),
            lambda: prepare_lookup_table(
                self._query_vectors(query_terms, vocabulary), "query-terms"
            ),
        )

    @classmethod
    def of_texts(
        cls, documents: DataFrame, text: Column | str, queries: DataFrame
    ) -> Self:
        """Build a search over ``text``, treating rows with the same ``doc_id`` as one document.

        Each text is tokenized once, and its terms are counted within its own row.
        """
        term_counts = _with_term_counts(
            repartition_across_cores(documents, "doc_id"), text
        )
        term_counts = materialize(term_counts, "counted-terms")
        size, num_doc_ids = term_counts.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        postings = term_counts.select("doc_id", F.inline("terms"))
        if num_doc_ids < size:
            postings = postings.groupBy("doc_id", "term").agg(F.sum("tf").alias("tf"))
        return cls(postings, size, queries)

    @classmethod
    def of_catalog(
        cls, catalog: DataFrame, codebook: CodeBook, queries: DataFrame
    ) -> Self:
        """Build a search over the catalog entries' combined text, with their codes expanded."""
        entries = codebook.spell_out(catalog.withColumnRenamed(DOC_ID, "doc_id"))
        return cls.of_texts(entries, combined_text(), queries)

    def exhaustive(self, k: int = TOP_K) -> DataFrame:
        """Return each query's top ``k`` documents by scoring all that share a term with it."""
        postings = self._documents.select("doc_id", "squares", F.inline("shared"))
        return _top_k_results(
            _cosine_scores(postings.join(self._query_terms, "term")), k
        )

    def pruned(self, k: int = TOP_K, quality: float = 1.0) -> DataFrame:
        """Return each query's top ``k`` documents by scoring only the pairs from ``candidates``.

        With ``quality`` below 1 the results are approximate: each score is at least that fraction
        of the exact score at the same position.
        """
        return _top_k_results(self._scores(self.candidates(k, quality)), k)

    def candidates(self, k: int = TOP_K, quality: float = 1.0) -> DataFrame:
        """Return the query-document pairs that upper bounds cannot prune from the top ``k``.

        Each term's champion list (its ``k`` highest-impact documents) is scored first, which sets a
        score threshold per query. A query and a document are then joined on a term only if that
        term and all more frequent ones could together reach ``threshold / quality``. Two upper
        bounds decide this: the terms' maximum impacts (Turtle and Flood's MaxScore, 1995), and the
        norms of both vectors over those terms (Anastasiu and Karypis's L2AP, 2014). Pairs are
        therefore joined on rare terms only, and are kept if their partial score plus the bound on
        the remaining terms reaches the threshold.
        """
        min_norm = F.sqrt("least_squares")
        postings = self._documents.select(
            "doc_id", "least_squares", F.inline("shared")
        ).select(
            "doc_id",
            "term",
            (F.col("tf") / min_norm).alias("impact"),
            (F.sqrt("commoner") / min_norm).alias("commoner_length"),
            F.least(
                F.ceil(_NUM_LEVELS * F.sqrt("so_far") / min_norm), F.lit(_NUM_LEVELS)
            ).alias("level"),
        )
        impacts = postings.select("doc_id", "term", "impact")
        champion_lists = materialize(
            top_k(impacts, "term", [F.desc("impact"), "doc_id"], k), "leaders"
        )
        seed_pairs = champion_lists.join(self._query_terms, "term").select(
            "query_id", "doc_id"
        )
        seed_results = materialize(
            _top_k_results(self._scores(_distinct_pairs(seed_pairs)), k), "seeded"
        )

        essential_terms, can_broadcast = materialize_and_check_broadcast(
            self._essential_terms(champion_lists, seed_results, k, quality), "terms"
        )
        postings = postings.withColumn("grade", _term_level_key())
        if can_broadcast:
            matches = postings.join(F.broadcast(essential_terms), "grade")
        else:
            matches = GroupKey.measure(postings, "grade").join(
                postings, essential_terms, "doc_id"
            )
        remaining_bound = F.least(
            F.col("commoner_length") * F.col("rest_length"), "rest_impact"
        )
        can_reach_threshold = F.sum(F.col("gain") * F.col("impact")) + F.min(
            remaining_bound
        ) > F.max("bar")
        candidate_pairs = (
            matches.groupBy("query_id", "doc_id")
            .agg(can_reach_threshold.alias("enough"))
            .filter("enough")
        )
        return _distinct_pairs(
            candidate_pairs.drop("enough").union(
                seed_results.select("query_id", "doc_id")
            )
        )

    def _rarities(self) -> tuple[Column, Column]:
        """Return a term's IDF when it is absent from the query, and when it is present."""
        return idf("df", self._corpus_size), idf(F.col("df") + 1, self._corpus_size)

    def _document_vectors(self, postings: DataFrame) -> DataFrame:
        """Compute each document's squared norm and the terms ``shared`` with any query.

        ``least_squares`` is the minimum squared norm, reached when a query contains all of the
        document's terms. Each shared term stores two prefix sums of it: ``commoner`` covers the
        more frequent shared terms, and ``so_far`` also includes the term itself.
        """
        base_weight, adjusted_weight = (
            F.col("tf") * term_idf for term_idf in self._rarities()
        )
        shared_weight_sq = F.when(F.col("asked"), adjusted_weight * adjusted_weight)
        prefix_window = Window.partitionBy("doc_id").orderBy(F.desc("df"), "spelling")
        postings = postings.repartition(task_count(postings.sparkSession), "doc_id")
        postings = postings.withColumn(
            "so_far", F.sum(shared_weight_sq).over(prefix_window)
        )
        term_struct = F.struct(
            "term",
            "tf",
            "so_far",
            (F.col("so_far") - shared_weight_sq).alias("commoner"),
        )
        vectors = postings.groupBy("doc_id").agg(
            F.sum(base_weight * base_weight).alias("squares"),
            F.sum(adjusted_weight * adjusted_weight).alias("least_squares"),
            F.collect_list(F.when(F.col("asked"), term_struct)).alias("shared"),
        )
        return vectors.filter(F.size("shared") > 0)

    def _query_vectors(
        self, query_terms: DataFrame, vocabulary: DataFrame
    ) -> DataFrame:
        """Compute each query term's dot product ``gain`` and squared norm ``discount`` factors."""
        base_idf, adjusted_idf = self._rarities()
        weight = F.col("tf") * adjusted_idf
        unit_weight = weight / F.sqrt(
            F.sum(weight * weight).over(Window.partitionBy("query_id"))
        )
        vectors = query_terms.join(vocabulary.filter("asked"), "spelling").select(
            "query_id",
            "term",
            "spelling",
            "df",
            unit_weight.alias("unit"),
            (unit_weight * adjusted_idf).alias("gain"),
            (base_idf * base_idf - adjusted_idf * adjusted_idf).alias("discount"),
        )
        return vectors.filter(F.col("df") > 0)

    def _essential_terms(
        self, champion_lists: DataFrame, seed_results: DataFrame, k: int, quality: float
    ) -> DataFrame:
        """Return one row per query term and posting level that can reach the query's threshold.

        A term's impact in an unscored document is bounded by the last entry in its champion list.
        """
        is_kth = F.col("position") == k
        impact_bounds = champion_lists.filter(is_kth).select("term", "impact")
        threshold = ((F.col("score") - 2 * EPSILON) / quality).alias("bar")
        prefix_window = Window.partitionBy("query_id").orderBy(F.desc("df"), "spelling")
        max_score = F.col("gain") * F.col("impact")
        weight_sq = F.col("unit") * F.col("unit")
        join_threshold = _CANDIDATE_PAIR_FRACTION * F.col("bar")
        min_level = F.floor(_NUM_LEVELS * join_threshold / F.sqrt("squares")) + 1
        # Terms and queries with fewer than k documents have already been fully scored.
        return (
            impact_bounds.join(self._query_terms, "term")
            .join(seed_results.filter(is_kth).select("query_id", threshold), "query_id")
            .withColumn("impacts", F.sum(max_score).over(prefix_window))
            .withColumn("squares", F.sum(weight_sq).over(prefix_window))
            .filter((F.col("impacts") > join_threshold) & (min_level <= _NUM_LEVELS))
            .withColumn("level", F.explode(F.sequence(min_level, F.lit(_NUM_LEVELS))))
            .select(
                "query_id",
                _term_level_key().alias("grade"),
                "gain",
                "bar",
                (F.col("impacts") - max_score).alias("rest_impact"),
                F.sqrt(F.col("squares") - weight_sq).alias("rest_length"),
            )
        )

    def _scores(self, candidates: DataFrame) -> DataFrame:
        """Compute each candidate pair's exact cosine similarity, looking up only its query terms."""
        term_counts = F.map_from_arrays("shared.term", "shared.tf").alias("counts")
        documents = self._documents.select("doc_id", "squares", term_counts)
        tf = F.coalesce(F.try_element_at("counts", F.col("term")), F.lit(0))
        return _cosine_scores(
            candidates.join(self._query_terms, "query_id")
            .join(shuffled(documents), "doc_id")
            .withColumn("tf", tf)
        )


def term_statistics(catalog: DataFrame, codebook: CodeBook) -> DataFrame:
    """Compute the occurrence count, document frequency and IDF of each term in each field."""
    fields = F.map_from_arrays(
        text_array(TEXT_FIELDS), F.array(*SEARCH_COLUMNS.values())
    )
    # Emit each field's tokens with and without duplicates to get both counts in one aggregation.
    token_lists = F.create_map(
        F.lit(True), "tokens", F.lit(False), F.array_distinct("tokens")
    )
    return (
        codebook.spell_out(repartition_across_cores(catalog, DOC_ID))
        .select(F.explode(fields).alias("field_name", "text"))
        .withColumn("tokens", tokens("text"))
        .select("field_name", F.explode(token_lists).alias("repeats", "terms"))
        .select("field_name", "repeats", F.explode("terms").alias("term"))
        .groupBy("field_name", "term")
        .agg(
            F.count_if("repeats").alias("occurrences"),
            F.count_if(~F.col("repeats")).alias("df"),
        )
        .withColumn("idf", idf("df", F.lit(catalog.count()).cast("long")))
    )


def _with_term_counts(documents: DataFrame, text: Column | str) -> DataFrame:
    """Compute each row's ``terms`` and their ``tf`` by run-length encoding its sorted tokens."""
    sorted_tokens = F.col("ordered")
    run_ends = F.col("ends")

    def mark_run_end(token: Column, index: Column) -> Column:
        return F.when(~token.eqNullSafe(F.get(sorted_tokens, index + 1)), index)

    def encode_run(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
        return F.struct(
            F.get(sorted_tokens, end_index).alias("term"),
            run_length.cast("long").alias("tf"),
        )

    return (
        documents.select("doc_id", F.sort_array(tokens(text)).alias("ordered"))
        .withColumn("ends", F.array_compact(F.transform(sorted_tokens, mark_run_end)))
        .select("doc_id", F.transform(run_ends, encode_run).alias("terms"))
    )


def _build_vocabulary(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Assign each term an id and compute its document frequency ``df``.

    Most terms occur in only one document, and these are dropped unless a query contains them.
    """
    return (
        postings.select("spelling", F.lit(False).alias("asked"))
        .union(query_terms.select("spelling", F.lit(True)))
        .groupBy("spelling")
        .agg(F.count_if(~F.col("asked")).alias("df"), F.bool_or("asked").alias("asked"))
        .filter((F.col("df") > 1) | F.col("asked"))
        .withColumn("term", F.monotonically_increasing_id())
    )


def _with_document_frequencies(
    postings: DataFrame, vocabulary: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Join postings to the vocabulary, broadcasting only its most frequent terms if it is large.

    Those terms cover nearly all postings and every hot key, so only rare terms are shuffled.
    """
    if can_broadcast:
        joined = postings.join(F.broadcast(vocabulary), "spelling", "left")
    else:
        max_broadcast_terms = max(
            1, BROADCAST_BYTES.get(postings.sparkSession) // _TERM_BYTES
        )
        common_terms = vocabulary.orderBy(F.desc("df"), "spelling").limit(
            max_broadcast_terms
        )
        common_terms = prepare_lookup_table(common_terms, "common-terms")
        rare_postings = postings.join(common_terms, "spelling", "left_anti").join(
            vocabulary, "spelling", "left"
        )
        joined = postings.join(common_terms, "spelling").unionByName(rare_postings)
    return joined.fillna({"df": 1, "asked": False})


def _term_level_key() -> Column:
    """Encode a term id and a level as a single numeric join key."""
    return F.col("term") * (_NUM_LEVELS + 1) + F.col("level")


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs at full parallelism, as scoring costs far more than their size suggests."""
    return pairs.repartition(task_count(pairs.sparkSession), "doc_id").distinct()


def _cosine_scores(shared_terms: DataFrame) -> DataFrame:
    tf = F.col("tf")
    dot_product = F.sum(tf * F.col("gain"))
    norm = F.sqrt(F.max("squares") - F.sum(tf * tf * F.col("discount")))
    return shared_terms.groupBy("doc_id", "query_id").agg(
        (dot_product / norm).alias("score")
    )


def _top_k_results(scored: DataFrame, k: int) -> DataFrame:
    top_results = top_k(scored, "query_id", ranking_order("score", "doc_id"), k)
    return top_results.select("query_id", "position", "doc_id", "score")
