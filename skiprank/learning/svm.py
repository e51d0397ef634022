"""Ranking SVM training on scaled feature differences.

Every fit minimizes ``|w|^2/2 + C * sum(hinge)`` over mirrored rows. Both rows of a pair have the
same loss, so each pair is stored once and counted twice.

Cross-validation, ablations and backtests need many fits on overlapping rows. These fits share
their passes over the data, so together they need about as many scans as a single fit, and each
returns a lower bound certifying that it is within tolerance of its minimum. MLlib's ``LinearSVC``
supports neither.
"""

from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.learning.hinge import (
    DEFAULT_TOLERANCE,
    HingeOptimizer,
    num_sum_columns,
    compute_trial_sums,
)
from skiprank.plans.limits import GROUP_ROWS, task_count
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import create_local_df
from skiprank.plans.tasks import (
    CachedBlocks,
    apply_per_group,
    cached_blocks,
    split_by_group_size,
)
from skiprank.schemas import DOUBLE, LONG, STRING, diff_column, build_schema

ROWS_PER_PAIR = 2

# Pairs per block, small enough to keep the working set of many fits in the CPU cache.
_BLOCK_ROWS = 1024
_GROUPS_PER_PASS = 256


@dataclass(frozen=True)
class FitSpec:
    """Settings for one fit: C, the cells to train on (default all) and the features to exclude."""

    c: float = 1.0
    cells: Container[int] | None = None
    without: Container[str] = ()


@dataclass(frozen=True)
class FitResult:
    """Fitted weights, their objective value, and a lower bound on the optimal objective."""

    weights: tuple[float, ...]
    objective: float
    lower_bound: float


@dataclass(frozen=True)
class PairMetrics:
    """Counts of evaluated, correctly ordered and tied pairs."""

    pairs: int
    won: int
    tied: int

    @property
    def accuracy(self) -> float | None:
        """The fraction of mirrored rows predicted correctly; a tie counts as half correct."""
        return (self.won + self.tied / 2) / self.pairs if self.pairs else None


class TrainingSet:
    """Training pairs cached on the executors, each in a numbered cell such as a fold or a week."""

    def __init__(self, blocks: CachedBlocks, features: Sequence[str]):
        self._blocks = blocks
        self.features = tuple(features)

    def fit(
        self,
        specs: Sequence[FitSpec],
        start: Sequence[float] | None = None,
        tolerance: float = DEFAULT_TOLERANCE,
    ) -> list[FitResult]:
        """Fit all specs together, with one pass over the pairs per Newton step."""
        initial_weights = (
            np.zeros(len(self.features))
            if start is None
            else np.array(start, dtype=float)
        )
        optimizers = [
            HingeOptimizer(ROWS_PER_PAIR * spec.c, initial_weights, tolerance)
            for spec in specs
        ]
        running = list(zip(specs, optimizers, strict=True))
        while running := [
            (spec, optimizer) for spec, optimizer in running if not optimizer.done
        ]:
            trials = np.stack([optimizer.trials for _, optimizer in running])
            sums = self._trial_sums([spec.cells for spec, _ in running], trials)
            for (spec, optimizer), fit_sums in zip(running, sums, strict=True):
                optimizer.advance(
                    fit_sums, np.array([f not in spec.without for f in self.features])
                )
        return [
            FitResult(tuple(opt.weights.tolist()), opt.objective, opt.lower_bound)
            for opt in optimizers
        ]

    def evaluate(
        self,
        fits: Sequence[FitResult],
        cells: Sequence[Container[int] | None],
        tie_margin: float = 0.0,
    ) -> list[PairMetrics]:
        """Evaluate each fit on the pairs in its ``cells``, in a single pass."""
        weights = np.array([fit.weights for fit in fits]).reshape(
            len(fits), len(self.features)
        )

        def accumulate(counts: np.ndarray, block: np.ndarray) -> None:
            fit_mask, votes, x = _unpack_block(block, cells)
            margins = weights[fit_mask] @ x.T
            indicators = (
                np.ones_like(margins),
                margins > tie_margin,
                np.abs(margins) <= tie_margin,
            )
            counts[fit_mask] += np.column_stack(
                [indicator @ votes for indicator in indicators]
            )

        return [
            PairMetrics(*map(round, row))
            for row in self._blocks.total(accumulate, (len(fits), 3))
        ]

    def _trial_sums(
        self, cells: Sequence[Container[int] | None], trials: np.ndarray
    ) -> np.ndarray:
        shape = (*trials.shape[:2], num_sum_columns(len(self.features)))

        def accumulate(sums: np.ndarray, block: np.ndarray) -> None:
            fit_mask, votes, x = _unpack_block(block, cells)
            block_sums = compute_trial_sums(
                x, votes, trials[fit_mask].reshape(-1, trials.shape[2])
            )
            sums[fit_mask] += block_sums.reshape(-1, *shape[1:])

        return self._blocks.total(accumulate, shape)


@contextmanager
def training_set(
    differences: DataFrame, features: Sequence[str]
) -> Iterator[TrainingSet]:
    """Cache each pair's scaled differences, along with its ``cell`` and ``votes`` if present."""
    defaults = {"cell": 0, "votes": 1}
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in differences.columns
    }
    pairs = differences.withColumns(missing_cols).select(
        *defaults, *_alias_features_by_index(features)
    )
    # Repartition evenly to avoid stragglers, since every pass waits for its slowest task.
    with cached_blocks(
        pairs.repartition(task_count(pairs.sparkSession)), _pack_blocks
    ) as blocks:
        yield TrainingSet(blocks, features)


def fit_per_group(
    differences: DataFrame, features: Sequence[str], key: str, c: float = 1.0
) -> DataFrame:
    """Fit one model per value of the string column ``key``, returning a row per value and feature.

    Each small group is solved within a single task. Large groups are distributed across the
    cluster and share their passes over the data.
    """
    spark = differences.sparkSession
    schema = build_schema(
        **{key: STRING},
        feature=STRING,
        training_rows=LONG,
        objective=DOUBLE,
        weight=DOUBLE,
    )
    column_names = schema.names

    def build_rows(
        group: str, num_pairs: int, objective: float, weights: Sequence[float]
    ) -> list[tuple]:
        feature_weights = zip(features, weights, strict=True)
        return [
            (group, f, ROWS_PER_PAIR * num_pairs, objective, weight)
            for f, weight in feature_weights
        ]

    def fit_group(table: pa.Table) -> pa.Table:
        x = np.column_stack(
            [column.to_numpy() for column in table.drop_columns(key).columns]
        )
        optimizer = HingeOptimizer(ROWS_PER_PAIR * c, np.zeros(len(features)))
        while not optimizer.done:
            optimizer.advance(
                sum(
                    compute_trial_sums(b, np.ones(len(b)), optimizer.trials)
                    for b in _split_into_blocks(x)
                )
            )
        rows = build_rows(
            table[key][0].as_py(),
            len(x),
            optimizer.objective,
            optimizer.weights.tolist(),
        )
        return pa.table([pa.array(column) for column in zip(*rows)], column_names)

    materialized = materialize(
        differences.select(key, *map(diff_column, features)), "grouped-pairs"
    )
    small_groups, large_groups = split_by_group_size(materialized, key, GROUP_ROWS)
    fitted = apply_per_group(
        small_groups.select(key, *_alias_features_by_index(features)),
        [key],
        fit_group,
        schema,
    )
    if large_groups is None:
        return fitted
    for groups in batched(
        large_groups.groupBy(key).count().toLocalIterator(), _GROUPS_PER_PASS
    ):
        cell = F.array_position(F.lit([name for name, _ in groups]), F.col(key)) - 1
        with training_set(
            large_groups.withColumn("cell", cell).filter(cell >= 0), features
        ) as pairs:
            fits = pairs.fit([FitSpec(c, {i}) for i in range(len(groups))])
        rows_per_group = (
            build_rows(*g, fit.objective, fit.weights) for g, fit in zip(groups, fits)
        )
        fitted = fitted.union(
            create_local_df(spark, (r for rows in rows_per_group for r in rows), schema)
        )
    return fitted


def _alias_features_by_index(features: Sequence[str]) -> list[Column]:
    """Alias the difference columns by index, as Spark's Arrow functions accept only plain names."""
    return [diff_column(feature).alias(f"x{i}") for i, feature in enumerate(features)]


def _pack_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    matrix = np.column_stack([column.to_numpy() for column in batch.columns])
    for cell in np.unique(matrix[:, 0]):
        yield from _split_into_blocks(matrix[matrix[:, 0] == cell])


def _split_into_blocks(matrix: np.ndarray) -> Iterator[np.ndarray]:
    return (
        matrix[start : start + _BLOCK_ROWS]
        for start in range(0, len(matrix), _BLOCK_ROWS)
    )


def _unpack_block(
    block: np.ndarray, cells: Sequence[Container[int] | None]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the fits that use this block, its votes and its feature differences."""
    cell = int(block[0, 0])
    fit_mask = np.array(
        [fit_cells is None or cell in fit_cells for fit_cells in cells], dtype=bool
    )
    return fit_mask, block[:, 1].copy(), block[:, 2:].copy()
