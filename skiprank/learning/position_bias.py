"""Position bias estimation: separates examination probability from document attractiveness.

In the position-based click model, a result is clicked if its position is examined and the document
is attractive for the query. Both probabilities are fitted by expectation-maximization (Chuklin,
Markov and de Rijke, "Click Models for Web Search", 2015), which runs on aggregated exposure counts
rather than on the raw click log.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.operators.clicks import exposures
from skiprank.plans.limits import BROADCAST_BYTES, task_count
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import create_local_df
from skiprank.plans.tasks import cached_blocks
from skiprank.schemas import DOC_ID, DOUBLE, LONG, build_schema

ITERATIONS = 20

_INITIAL_PROBABILITY = 0.5
_ITEM_KEY = ["query", DOC_ID]
# Avoids 0/0 in the update when every impression of a position and a document was clicked.
_EPSILON = 1e-300


def estimate_position_bias(
    click_log: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate each position's examination probability, absolute and relative to the top one."""
    exposure_counts = materialize(exposures(click_log, *_ITEM_KEY), "exposures")
    positions = exposure_counts.groupBy("position").agg(F.sum("shown").alias("shown"))
    max_positions = BROADCAST_BYTES.get(exposure_counts.sparkSession) // (
        8 * (iterations + 1)
    )
    top_positions = positions.orderBy("position").limit(max_positions + 1).collect()
    if len(top_positions) <= max_positions:
        fitted = _fit_in_blocks(exposure_counts, dict(top_positions), iterations)
    else:
        fitted = positions.join(_fit_by_joins(exposure_counts, iterations), "position")
    top_examination = fitted.agg(F.min_by("examination", "position")).scalar()
    return fitted.withColumn(
        "relative_examination", F.try_divide("examination", top_examination)
    )


def _expected_event_count[T: (np.ndarray, Column)](
    event_prob: T, other_prob: T, clicks: T, impressions: T
) -> T:
    """E-step: return the expected count of the event with prior ``event_prob``, given clicks."""
    return clicks + (impressions - clicks) * event_prob * (1 - other_prob) / (
        1 - event_prob * other_prob + _EPSILON
    )


def _fit_in_blocks(
    exposure_counts: DataFrame, impressions_by_position: dict[int, int], iterations: int
) -> DataFrame:
    """Run EM without a shuffle per iteration, when there are few enough positions to broadcast.

    An item's attractiveness depends only on its own exposure counts and on the examination
    probabilities of earlier iterations. Each task recomputes it from that short history, so no
    per-item state is stored.
    """
    spark = exposure_counts.sparkSession
    positions = np.array(list(impressions_by_position))
    impressions = np.array(list(impressions_by_position.values()))
    items = (
        exposure_counts.repartition(task_count(spark), *_ITEM_KEY)
        .groupBy(*_ITEM_KEY)
        .agg(F.collect_list(F.struct("position", "clicks", "shown")).alias("cells"))
    )
    history = [np.full(len(positions), _INITIAL_PROBABILITY)]
    with cached_blocks(
        items.select("cells"), partial(_pack_blocks, positions)
    ) as blocks:
        for _ in range(iterations):
            history.append(
                blocks.total(
                    partial(_accumulate_examinations, history), impressions.shape
                )
                / impressions
            )
    rows = zip(
        impressions_by_position,
        impressions_by_position.values(),
        history[-1].tolist(),
        strict=True,
    )
    return create_local_df(
        spark, rows, build_schema(position=LONG, shown=LONG, examination=DOUBLE)
    )


def _pack_blocks(positions: np.ndarray, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    item_idx = batch["cells"].value_parent_indices().to_numpy()
    position, clicks, impressions = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    yield np.column_stack(
        [item_idx, np.searchsorted(positions, position), clicks, impressions]
    )


def _accumulate_examinations(
    history: list[np.ndarray], sums: np.ndarray, block: np.ndarray
) -> None:
    item_idx = block[:, 0].astype(int)
    position_idx = block[:, 1].astype(int)
    clicks = block[:, 2].copy()
    impressions = block[:, 3].copy()
    item_impressions = np.bincount(item_idx, impressions)
    attractiveness = np.full(len(item_impressions), _INITIAL_PROBABILITY)
    for examination in history[:-1]:
        expected_attractions = _expected_event_count(
            attractiveness[item_idx], examination[position_idx], clicks, impressions
        )
        attractiveness = np.bincount(item_idx, expected_attractions) / item_impressions
    expected_examinations = _expected_event_count(
        history[-1][position_idx], attractiveness[item_idx], clicks, impressions
    )
    sums += np.bincount(position_idx, expected_examinations, len(sums))


def _fit_by_joins(exposure_counts: DataFrame, iterations: int) -> DataFrame:
    """Run EM with joins, keeping both sets of probabilities in DataFrames."""

    def update_probabilities(
        state: DataFrame, keys: list[str], target_col: str, other_col: str
    ) -> DataFrame:
        expected_count = _expected_event_count(
            *map(F.col, (target_col, other_col, "clicks", "shown"))
        )
        probabilities = state.groupBy(*keys).agg(
            (F.sum(expected_count) / F.sum("shown")).alias(target_col)
        )
        return materialize(probabilities, target_col)

    state = exposure_counts.withColumns(
        {
            "examination": F.lit(_INITIAL_PROBABILITY),
            "appeal": F.lit(_INITIAL_PROBABILITY),
        }
    )
    examination = state.select("position", "examination").distinct()
    for _ in range(iterations):
        examination = update_probabilities(state, ["position"], "examination", "appeal")
        attractiveness = update_probabilities(state, _ITEM_KEY, "appeal", "examination")
        state = exposure_counts.join(examination, "position").join(
            attractiveness, _ITEM_KEY
        )
    return examination
