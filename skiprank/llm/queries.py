"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
stored as ``<name>.parquet``. Every query takes ``(spark, data_dir)`` and runs on the full tables.
"""

import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.llm.collocations import find_collocations
from skiprank.llm.decontamination import find_benchmark_matches
from skiprank.llm.exact_duplicates import (
    GROUP_COLUMNS,
    find_duplicate_groups,
    normalised_text,
)
from skiprank.llm.language_id import LanguageModel
from skiprank.llm.main_text import with_main_text
from skiprank.llm.mixing import compute_damped_shares, interleave_sources
from skiprank.llm.near_duplicates import find_duplicate_clusters
from skiprank.llm.pseudonyms import pseudonymize
from skiprank.llm.repeated_passages import remove_repeated_passages
from skiprank.llm.toxicity import ToxicityModel
from skiprank.llm.vector_search import top_inner_products
from skiprank.llm.whitening import Quantiser, Whitening, is_valid_embedding
from skiprank.plans.sizing import repartition_across_cores

TOXICITY_THRESHOLD = 0.3
PSEUDONYM_KEY_CONF = "spark.skiprank.pseudonymSecret"
PSEUDONYM_KEY_ENV_VAR = "SKIPRANK_PSEUDONYM_SECRET"

_log = logging.getLogger(__name__)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_across_cores(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, falling back to the driver environment.

    If neither is set, a random key is generated for the session. The resulting pseudonyms are safe,
    but are not consistent across sessions and cannot be reversed later.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None) or os.environ.get(
        PSEUDONYM_KEY_ENV_VAR
    )
    if not key:
        _log.warning(
            "%s is not set; pseudonyms hold for this session only", PSEUDONYM_KEY_CONF
        )
        key = secrets.token_hex()
        spark.conf.set(PSEUDONYM_KEY_CONF, key)
    return key


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantised inner product for each id divisible by 20."""
    vectors = load(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, scale=64
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    model = ToxicityModel.fit(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.with_score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical one to keep."""
    clusters = find_duplicate_clusters(load(spark, data_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_passages(
        load(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights the largest sources."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return interleave_sources(docs, compute_damped_shares(docs))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = with_main_text(load(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a third of the documents held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _fold_id(3) == 1
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).with_language(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark match count, lowest matched item id and highest similarity."""
    matches = find_benchmark_matches(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_min("matches.item_id").alias("first_item_id"),
        F.array_max("matches.similarity").alias("similarity"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the number of replacements."""
    docs = pseudonymize(load(spark, data_dir, "documents"), get_pseudonym_key(spark))
    return docs.select(
        "doc_id", "text", F.size("pii_kinds").cast("long").alias("n_replaced")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 4 words that occur at least 30 times."""
    docs = load(spark, data_dir, "documents")
    return find_collocations(
        docs, top=2000, max_words=4, min_count=30, subsumed_percent=80
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep, and its normalised text hash."""
    digest = F.sha2(normalised_text(), 256).alias("text_sha256")
    docs = load(spark, data_dir, "documents").select("doc_id", "text", digest)
    return find_duplicate_groups(docs).select("doc_id", *GROUP_COLUMNS, "text_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 16 whitened components of each valid vector, one per row, with fit metrics.

    If ``deviation`` overflows a long, it is null and the value is reported in ``large_deviation``.
    """
    vectors = load(spark, data_dir, "embeddings").filter(is_valid_embedding())
    model = Whitening.fit(
        vectors, components=16, quantiser=Quantiser(scale=64, offset=1_000_000)
    )
    deviation = F.col("deviation").try_cast("long")
    large_deviation = F.when(deviation.isNull(), F.col("deviation")).alias(
        "large_deviation"
    )
    # A non-outer explode would add a filter that makes Spark compute each vector's projection twice.
    exploded_components = F.posexplode_outer("whitened").alias("place", "whitened")
    return (
        model.with_whitened(vectors)
        .select("vec_id", deviation.alias("deviation"), large_deviation, "whitened")
        .select("vec_id", "deviation", "large_deviation", exploded_components)
        .filter(F.isnotnull("place"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(list(model.explained)).cast("array<double>"), "place").alias(
                "explained"
            ),
            F.lit(model.identity_error).alias("identity_error"),
            "large_deviation",
        )
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
