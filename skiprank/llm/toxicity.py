"""Score toxicity by the likelihood ratio of a toxic and a non-toxic language model.

The toxic minus the non-toxic log-likelihood is divided by the text's word count, then calibrated
to a probability with a logistic function. The language models come from ``kneser_ney``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.llm.columns import sanitize_utf8
from skiprank.llm.kneser_ney import ClassModels, SmoothingConfig, estimate_models, terms
from skiprank.llm.term_weights import Scorer, mean_weight_scorer
from skiprank.plans.sizing import prepare_lookup_table

_CALIBRATION_DECIMALS = 3
_CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration of their log-likelihood ratio."""

    models: ClassModels
    with_log_ratio: Scorer
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        smoothing: SmoothingConfig = SmoothingConfig(),
    ) -> Self:
        """Train on the full ``text`` of every document that has a ``toxic`` label of 0 or 1.

        ``doc_id`` is used only as the join key. Rows with a null id or label are ignored, and a
        document with conflicting labels counts as toxic. If there are no toxic examples, the model
        scores every text 0.
        """
        doc_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.bool_or(F.col("toxic").cast("int") == 1).alias("is_toxic"))
        )
        texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
        examples = texts.join(
            prepare_lookup_table(doc_labels, "labels"), "doc_id"
        ).drop("doc_id")
        models = estimate_models(examples, smoothing)
        with_log_ratio = mean_weight_scorer(models.log_ratio_weights(), terms)
        # Ratios are bounded by the log of the corpus size, so rounding leaves few distinct values.
        ratio = F.round("ratio", _CALIBRATION_DECIMALS).alias("ratio")
        histogram = with_log_ratio(examples, "ratio").groupBy(ratio, "is_toxic").count()
        bins = histogram.dropna().toArrow().sort_by("ratio")
        calibration = _fit_platt_scaling(
            *(column.to_numpy() for column in bins.columns)
        )
        return cls(models, with_log_ratio, *calibration)

    def with_score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace column ``name`` with the probability that the full ``text`` is toxic.

        A text that is null or has no words scores 0. Duplicate rows get the same score, and an
        empty input returns no rows.
        """
        odds_against = F.exp(-(self.slope * F.col(name) + self.intercept))
        ratio_df = self.with_log_ratio(docs, name)
        return ratio_df.withColumn(name, F.coalesce(1 / (1 + odds_against), F.lit(0.0)))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        scored = self.with_score(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") < threshold).select("row.*")


def _fit_platt_scaling(
    ratio: np.ndarray, is_toxic: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, whose soft targets keep both finite."""
    num_toxic = count[is_toxic].sum()
    num_non_toxic = count[~is_toxic].sum()
    if not num_toxic:
        return 0.0, -np.inf
    target = np.where(
        is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    inputs = np.stack([ratio, np.ones(len(ratio))])

    def loss(params: np.ndarray) -> float:
        logits = params @ inputs
        return count @ (np.logaddexp(0, logits) - target * logits)

    params = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = np.exp(-np.logaddexp(0, -params @ inputs))
        hessian = inputs * (count * probs * (1 - probs)) @ inputs.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (count * (probs - target)))
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
