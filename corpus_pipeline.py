"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All but the
last preserve the columns of ``docs``. Nulls, duplicate rows and extra columns are handled as
documented by each operator, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.llm.decontamination import drop_contaminated
from skiprank.llm.mixing import compute_damped_shares, interleave_sources
from skiprank.llm.near_duplicates import drop_near_duplicates
from skiprank.llm.pseudonyms import pseudonymize
from skiprank.llm.queries import TOXICITY_THRESHOLD, load, get_pseudonym_key
from skiprank.llm.toxicity import ToxicityModel
from skiprank.plans.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop every document it flags."""
    return ToxicityModel.fit(docs, load(spark, sf_dir, "labels")).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and adjust ``n_chars`` by the change in text length."""
    pseudonymized = pseudonymize(
        docs.select(F.struct("*").alias("row"), "text"), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return pseudonymized.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, stopping once a source cannot meet its target weight.

    Schedule columns, such as ``position``, overwrite input columns with the same name.
    """
    mix = interleave_sources(docs, compute_damped_shares(docs)).filter("in_mix")
    return mix.drop("in_mix").orderBy("position")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
