"""Text features for candidate lists: query term counts and TF-IDF cosine similarities.

Each list is treated as a separate corpus of its candidates and its query, so the same document gets
different features for different queries.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skiprank.functions.numbers import idf, total
from skiprank.functions.text import find_substrings, or_empty, text_array, tokens, words
from skiprank.operators.codes import SEARCH_COLUMNS, CodeBook
from skiprank.plans.groups import GroupKey, SortOrder
from skiprank.plans.limits import GROUP_ROWS
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import prepare_lookup_table
from skiprank.schemas import (
    BASELINE_SCORE,
    DOCUMENT_COLUMNS,
    FEATURES,
    SCORE,
    TEXT_FIELDS,
    count_column_name,
    quoted,
    similarity_column_name,
)

# Document attributes and the click label, which are never features regardless of their type.
NON_FEATURE_COLUMNS = (*DOCUMENT_COLUMNS, "clicked")
# Numeric metadata columns that this library outputs alongside the features.
METADATA_COLUMNS = (
    "file_id",
    "list_id",
    "query_id",
    "sheet_id",
    "row_no",
    "position",
    SCORE,
)

# Cost of weighting a candidate's terms, relative to ranking the candidate.
_WEIGHTING_COST = 4
# Approximate memory footprint of a candidate's terms, measured in ordinary rows.
_TERM_ROWS = 20
_NO_FIELD = -1
_PART_COL = "_part"


def numeric_feature_names(rows: DataFrame) -> tuple[str, ...]:
    """Return the names of the numeric feature columns, in schema order."""
    numeric_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return tuple(
        name
        for name in numeric_cols
        if name not in (*NON_FEATURE_COLUMNS, *METADATA_COLUMNS)
    )


class CandidateLists:
    """Compute text features for candidates that have a ``query`` and four text fields.

    ``key`` is the column that identifies a list, and ``member`` identifies a row within it.

    Without skew, a single shuffle by list covers every step from tokenization to ranking. A heavy
    (skewed) list is salted into partitions, each weighted like a regular list. The partitions
    exchange only document frequencies, so each candidate's terms stay within one task.
    """

    def __init__(
        self, candidates: DataFrame, key: str, member: str, codebook: CodeBook
    ):
        self._member = member
        self._columns = candidates.columns
        self._rows = materialize(codebook.spell_out(candidates), "candidates")
        self.groups = GroupKey.measure(self._rows, key, _WEIGHTING_COST)

    def with_features(
        self, baseline_fields: Sequence[str] = TEXT_FIELDS, order: SortOrder = ()
    ) -> DataFrame:
        """Add a query word count and a similarity for each field, plus the baseline score.

        Counts use substring matching, so 'in' matches 'urine'. If ``order`` is given, also add each
        candidate's ``position`` within its list.
        """
        texts = {similarity_column_name(f): [f] for f in TEXT_FIELDS} | {
            BASELINE_SCORE: baseline_fields
        }
        lowercase_texts = F.array(*map(F.lower, SEARCH_COLUMNS.values()))
        match_counts = F.zip_with(
            lowercase_texts,
            F.array_repeat(words(F.lower("query")), len(TEXT_FIELDS)),
            lambda text, query_words: F.size(find_substrings(text, query_words)).cast(
                "long"
            ),
        )

        def compute_features(rows: DataFrame, lists: GroupKey) -> DataFrame:
            featurized = (
                _with_cosine_similarities(rows, lists, self._member, texts)
                .withColumn("_found", match_counts)
                .withColumns(
                    {
                        count_column_name(f): F.get("_found", i)
                        for i, f in enumerate(TEXT_FIELDS)
                    }
                )
                .select(*self._columns, *FEATURES)
            )
            return lists.with_position(featurized, order) if order else featurized

        return self.groups.separately(self._rows, compute_features)

    def with_similarities(self, texts: Mapping[str, Sequence[str]]) -> DataFrame:
        """Add cosine similarities. ``texts`` maps each output column to the fields it combines."""
        compute_similarities = partial(
            _with_cosine_similarities, member=self._member, texts=texts
        )
        return self.groups.separately(self._rows, compute_similarities).select(
            *self._columns, *texts
        )

    def term_weights(self, query_member: int | str) -> DataFrame:
        """Return L2-normalized weights per member and field. The query's id is ``query_member``."""
        compute_weights = partial(
            _term_weights, member=self._member, query_member=query_member
        )
        return self.groups.separately(self._rows, compute_weights)


def _split_heavy_lists(rows: DataFrame, lists: GroupKey, member: str) -> DataFrame:
    """Add the list ``_size`` and a salt column that splits heavy lists into task-sized partitions."""
    if not lists.heavy:
        return rows
    list_sizes = rows.groupBy(lists.key).agg(F.count("*").alias("_size"))
    num_partitions = F.ceil(
        F.col("_size") * _TERM_ROWS / GROUP_ROWS.get(rows.sparkSession)
    )
    rows_with_size = rows.join(
        prepare_lookup_table(list_sizes, "list-sizes"), lists.key
    )
    return rows_with_size.withColumn(
        _PART_COL, F.pmod(F.xxhash64(member), num_partitions)
    )


def _partition_key(lists: GroupKey) -> list[str]:
    """Return the partition columns: the list key, plus the salt column for heavy lists."""
    return [lists.key, _PART_COL] if lists.heavy else [lists.key]


def _explode_tokens(
    rows: DataFrame,
    lists: GroupKey,
    member: str,
    other_doc_freqs: DataFrame | None = None,
) -> DataFrame:
    """Explode the text fields into one row per token.

    Each partition includes the query as a null member, with the query text in every field.

    Each candidate gets an extra row, with ``_NO_FIELD`` and an empty term, that holds the full
    ``candidate`` struct to avoid joining it back later. Likewise, ``other_doc_freqs`` is unioned
    with the candidates to avoid a join. Its rows become terms of the null member in ``_NO_FIELD``.
    """
    partition_cols = _partition_key(lists)
    field = F.col("field")
    is_query = F.col("_is_query")
    candidate_struct = F.struct(
        *map(quoted, rows.drop(*partition_cols, member, "_size").columns)
    )
    field_ids = F.lit([*range(len(TEXT_FIELDS)), _NO_FIELD])
    no_field_term = F.lit("")
    doc_freq_cols = []
    if other_doc_freqs is not None:
        rows = rows.unionByName(other_doc_freqs, allowMissingColumns=True)
        field_ids = F.when(F.isnull("_term"), field_ids).otherwise(F.lit([_NO_FIELD]))
        no_field_term = or_empty("_term")
        doc_freq_cols = other_doc_freqs.drop(*partition_cols, "_term").columns
    stats = {"_first": F.min(member)} | ({} if lists.heavy else {"_size": F.count("*")})
    stats = {
        name: expr.over(Window.partitionBy(*partition_cols))
        for name, expr in stats.items()
    }
    rows_with_stats = lists.spread(rows, partition_cols, _TERM_ROWS).withColumns(stats)

    query_flags = F.when(
        F.col(member) == F.col("_first"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    text = F.when(is_query, F.col("query")).otherwise(
        F.get(F.array(*SEARCH_COLUMNS.values()), field)
    )
    terms = F.when(field == _NO_FIELD, F.array(no_field_term)).otherwise(tokens(text))
    return (
        rows_with_stats.withColumn("_is_query", F.explode(query_flags))
        .withColumn("field", F.explode(field_ids))
        .select(
            *partition_cols,
            *doc_freq_cols,
            F.when(~is_query, F.col(member)).alias(member),
            (F.col("_size") + 1).alias("corpus_size"),
            field,
            F.when((field == _NO_FIELD) & ~is_query, candidate_struct).alias(
                "candidate"
            ),
            F.explode(terms).alias("term"),
        )
    )


def _term_weights(
    rows: DataFrame, lists: GroupKey, member: str, query_member: int | str
) -> DataFrame:
    token_rows = _explode_tokens(_split_heavy_lists(rows, lists, member), lists, member)
    token_rows = token_rows.filter(F.col("field") != _NO_FIELD).drop("candidate")
    token_rows = token_rows.fillna({member: query_member})
    terms = token_rows.groupBy(*token_rows.columns).agg(F.count("*").alias("tf"))
    if lists.heavy:
        # Deduplicate the query terms, which are replicated in every partition.
        terms = terms.drop(_PART_COL).distinct()
    terms = lists.with_totals(terms, {"df": F.lit(1)}, member, ["field", "term"])
    weight = F.col("tf") * idf("df", "corpus_size")
    # This window is safe from skew: a single text has few terms, regardless of list size.
    norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(lists.key, member, "field"))
    )
    return terms.select(
        lists.key,
        F.get(text_array(TEXT_FIELDS), "field").alias("field_name"),
        member,
        "term",
        "tf",
        "df",
        (weight / norm).alias("weight"),
    )


def _counts_per_field() -> list[Column]:
    return [F.count_if(F.col("field") == i).alias(f) for i, f in enumerate(TEXT_FIELDS)]


def _window_sums(
    partition_cols: Sequence[str], exprs: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        name: F.sum(expr).over(Window.partitionBy(*partition_cols))
        for name, expr in exprs.items()
    }


def _doc_freq_in_other_parts(
    rows: DataFrame, lists: GroupKey, member: str, has_term: Mapping[str, Column]
) -> DataFrame:
    """For each partition's terms, return their document frequencies in the rest of the list.

    Terms that do not occur in any other partition's candidates are omitted.
    """
    local_counts = (
        F.count_if(F.isnotnull(member) & cond).alias(name)
        for name, cond in has_term.items()
    )
    term_window = Window.partitionBy(lists.key, "_term")
    doc_freqs = (
        _explode_tokens(rows, lists, member)
        .groupBy(*_partition_key(lists), member, "term")
        .agg(*_counts_per_field())
        .groupBy(*_partition_key(lists), F.col("term").alias("_term"))
        .agg(*local_counts)
    )
    return (
        lists.spread(doc_freqs, [lists.key, "_term"])
        .withColumns(
            {name: F.sum(name).over(term_window) - F.col(name) for name in has_term}
        )
        .filter(total(map(F.col, has_term)) > 0)
    )


def _with_cosine_similarities(
    rows: DataFrame, lists: GroupKey, member: str, texts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute all cosine similarities from one term table, summing counts across combined fields."""
    rows = _split_heavy_lists(rows, lists, member)
    partition_cols = _partition_key(lists)
    is_query = F.isnull(member)
    # This counts the query once per combined field, but cosine similarity is scale-invariant.
    tf = {name: total(map(F.col, fields)) for name, fields in texts.items()}
    has_term = {f"_df_{name}": tf[name] > 0 for name in texts}
    frequencies = {name: cond.cast("int") for name, cond in has_term.items()}
    other_doc_freqs, other_freq_aggs = None, []
    if lists.heavy:
        other_doc_freqs = _doc_freq_in_other_parts(rows, lists, member, has_term)
        other_freq_aggs = [F.sum(name).alias(name) for name in has_term]
        frequencies = {
            name: local + F.coalesce(name, F.lit(0))
            for name, local in frequencies.items()
        }
    frequencies["query_tf"] = F.when(is_query, F.col(TEXT_FIELDS[0]))
    posting_cols = *partition_cols, member, "corpus_size", "term", "candidate"
    terms = (
        _explode_tokens(rows, lists, member, other_doc_freqs)
        .groupBy(*posting_cols)
        .agg(*_counts_per_field(), *other_freq_aggs)
    )
    terms = terms.withColumns(_window_sums([*partition_cols, "term"], frequencies))

    idf_exprs = {
        f"idf_{n}": F.when(tf[n] > 0, idf(f"_df_{n}", "corpus_size")) for n in texts
    }
    vector_aggs = {}
    for name, fields in texts.items():
        term_idf = F.col(f"idf_{name}")
        weight = tf[name] * term_idf
        query_weight = len(fields) * F.col("query_tf") * term_idf
        vector_aggs[f"dot_{name}"] = F.sum(weight * query_weight)
        vector_aggs[f"length_{name}"] = F.sqrt(F.sum(weight * weight))
    # Taking the first candidate struct needs a sort, so hash-aggregate the many term rows first.
    vectors = (
        terms.withColumns(idf_exprs)
        .groupBy(*partition_cols, member, "candidate")
        .agg(*(expr.alias(name) for name, expr in vector_aggs.items()))
        .groupBy(*partition_cols, member)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("candidate", *vector_aggs)
            )
        )
    )

    query_norms = {f"query_{n}": F.when(is_query, F.col(f"length_{n}")) for n in texts}
    vectors = vectors.withColumns(_window_sums(partition_cols, query_norms))
    similarities = (
        F.try_divide(f"dot_{n}", F.col(f"length_{n}") * F.col(f"query_{n}")).alias(n)
        for n in texts
    )
    # Cosine similarity is undefined for a candidate without tokens, so default to 0.
    scored = vectors.filter(~is_query).select(
        lists.key, member, "candidate.*", *similarities
    )
    return scored.fillna(0.0, list(texts))
