"""Skew-aware window functions and joins over groups.

A window partitioned by a key sends all rows of a group to one task. That is the cheapest plan for
typical result lists, but a bottleneck for a hot query. ``GroupKey.measure`` detects heavy (skewed)
keys by sampling the key column; the methods then split only those groups, with identical results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiprank.plans.limits import (
    GROUP_ROWS,
    exceeds_core_capacity,
    task_count,
    task_count_for_rows,
)
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import (
    repartition_if_large,
    prepare_lookup_table,
    materialize_and_check_broadcast,
    shuffled,
)
from skiprank.plans.tiles import StripedSide

SortOrder = Sequence[Column | str]

# Expected number of sampled rows for a group at the size limit. Determines the sampling fraction.
_HEAVY_KEY_SAMPLE_HITS = 100
_MAX_SALTS = 1024
_HEAVY_KEY_COL = "_heavy_key"
_SALT_COL = "_salt"
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class GroupKey:
    """A non-null grouping column, and whether any of its groups is too large for one task.

    ``heavy_keys`` holds the keys of those groups. If it is ``None``, ``heavy`` applies to all groups.
    ``size`` is the estimated total row count, or 0 if it was not measured.
    """

    key: str
    heavy: bool = False
    heavy_keys: DataFrame | None = None
    size: int = 0

    @classmethod
    def measure(cls, rows: DataFrame, key: str, cost: int = 1) -> Self:
        """Detect heavy keys by sampling. ``cost`` is the fan-out: rows processed per input row.

        Measure the cheapest table that has the key; the result applies to all tables derived from it.
        """
        max_group_rows = max(1, GROUP_ROWS.get(rows.sparkSession) // cost)
        fraction = min(1.0, _HEAVY_KEY_SAMPLE_HITS / max_group_rows)
        sample_counts = (
            rows.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
        )
        is_heavy = F.col("count") > max_group_rows * fraction
        sample_size, has_heavy_keys = sample_counts.agg(
            F.sum("count"), F.bool_or(is_heavy)
        ).first()
        estimated_rows = round((sample_size or 0) / fraction)
        if not has_heavy_keys:
            return cls(key, size=estimated_rows)
        heavy_keys = sample_counts.filter(is_heavy).select(
            F.col(key).alias(_HEAVY_KEY_COL)
        )
        return cls(
            key, True, prepare_lookup_table(heavy_keys, "heavy-keys"), estimated_rows
        )

    def separately(
        self, rows: DataFrame, transform: Callable[[DataFrame, Self], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step transform to light and heavy groups separately and union the results.

        Light groups keep their cheaper plan, at the cost of reading ``rows`` twice.
        """
        if self.heavy_keys is None:
            return transform(rows, self)
        all_heavy = replace(self, heavy_keys=None)
        light_result = transform(
            self._with_heavy_keys(rows, "left_anti"), replace(all_heavy, heavy=False)
        )
        heavy_result = transform(self._with_heavy_keys(rows, "left_semi"), all_heavy)
        return light_result.unionByName(heavy_result)

    def gather(self, rows: DataFrame, member: str | None = None) -> DataFrame:
        """Repartition by the key once, so that later per-group steps need no shuffle.

        Large tables get a partition count based on row count. Spark would coalesce partitions by
        compressed size, which is far below the memory needed for a task's hash tables and sorts.
        With heavy groups, ``member`` is added to the partition key. If it is omitted, the rows are
        returned unchanged and each step shuffles on its own, finer-grained key.
        """
        if self.heavy:
            return (
                repartition_if_large(rows, self.size, self.key, member)
                if member
                else rows
            )
        if exceeds_core_capacity(rows.sparkSession, self.size):
            return self.spread(rows, [self.key])
        return rows.repartition(self.key)

    def spread(
        self, rows: DataFrame, partition_cols: Sequence[str], cost: int = 1
    ) -> DataFrame:
        """Repartition across all cores, with enough partitions for a fan-out of ``cost`` per row."""
        return rows.repartition(
            task_count_for_rows(rows.sparkSession, self.size * cost), *partition_cols
        )

    def stripes(self, rows: DataFrame, member: str) -> StripedSide:
        """Build one side of a tiled join, salting only the heavy groups by ``member``."""
        if not self.heavy:
            return StripedSide(rows, [self.key], task_count(rows.sparkSession))
        salted = self._salted(
            rows, lambda num_salts: F.pmod(F.xxhash64(member), num_salts)
        )
        return StripedSide(salted, [self.key, _SALT_COL], task_count(rows.sparkSession))

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        member: str,
        how: str = "inner",
        side_size: int = 0,
    ) -> DataFrame:
        """Join on the key, salting heavy groups by ``member`` and replicating their ``other`` rows.

        Pass the row count of ``other`` as ``side_size`` to size partitions for the replicas too.
        """
        if not self.heavy:
            return rows.join(shuffled(other), self.key, how)
        salted = self._salted(
            rows, lambda num_salts: F.pmod(F.xxhash64(member), num_salts)
        )
        replicated = self._salted(
            other, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        if side_size:
            total_rows = self.size + side_size * _num_salts(rows)
            salted, replicated = (
                repartition_if_large(side, total_rows, self.key, _SALT_COL)
                for side in (salted, replicated)
            )
        return salted.join(shuffled(replicated), [self.key, _SALT_COL], how).drop(
            _SALT_COL
        )

    def with_totals(
        self,
        rows: DataFrame,
        totals: Mapping[str, Column],
        member: str,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add the per-group sums of ``totals`` to each row. ``within`` adds grouping columns."""
        group_cols = [self.key, *within]
        group_window = Window.partitionBy(*group_cols)
        if not self.heavy:
            return rows.withColumns(
                {name: F.sum(expr).over(group_window) for name, expr in totals.items()}
            )
        rows = materialize(rows, "summands")
        sums, can_broadcast = materialize_and_check_broadcast(
            rows.groupBy(*group_cols).agg(*_sums(totals)), "totals"
        )
        if can_broadcast:
            return rows.drop(*totals).join(F.broadcast(sums), group_cols)
        salted = self._salted(
            rows, lambda num_salts: F.pmod(F.xxhash64(member), num_salts)
        )
        partial_sums = salted.groupBy(*group_cols, _SALT_COL).agg(*_sums(totals))
        sums = partial_sums.withColumns(
            {name: F.sum(name).over(group_window) for name in totals}
        )
        return (
            salted.drop(*totals)
            .join(shuffled(sums), [*group_cols, _SALT_COL])
            .drop(_SALT_COL)
        )

    def with_running_totals(
        self,
        rows: DataFrame,
        order: SortOrder,
        totals: Mapping[str, Column],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add per-group cumulative sums of ``totals``, whose values must not be null."""

        def add_running_totals(subset: DataFrame, group_key: GroupKey) -> DataFrame:
            strategy = (
                _with_sliced_running_totals if group_key.heavy else _with_running_totals
            )
            return strategy(subset, [self.key, *within], order, totals)

        return self.separately(
            materialize(rows, "unordered") if self.heavy else rows, add_running_totals
        )

    def with_position(
        self,
        rows: DataFrame,
        order: SortOrder,
        output_col: str = "position",
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add a 1-based row number within each group. ``order`` must have no ties."""

        def add_positions(subset: DataFrame, group_key: GroupKey) -> DataFrame:
            if group_key.heavy:
                return _with_sliced_positions(
                    subset, [self.key, *within], order, output_col, self.size
                )
            return group_key.with_running_totals(
                subset, order, {output_col: F.lit(1)}, within
            )

        return self.separately(
            materialize(rows, "unordered") if self.heavy else rows, add_positions
        )

    def _with_heavy_keys(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.heavy_keys, F.col(self.key) == F.col(_HEAVY_KEY_COL), how)

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a salt column, with many salt values for heavy groups and one for light groups."""
        num_salts = _num_salts_literal(rows)
        if self.heavy_keys is not None:
            rows = self._with_heavy_keys(rows, "left")
            num_salts = F.when(F.isnull(_HEAVY_KEY_COL), 1).otherwise(num_salts)
        return rows.withColumn(_SALT_COL, salt_fn(num_salts)).drop(_HEAVY_KEY_COL)


def with_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    stats: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy ``having``.

    No skew detection is needed: every row is salted by ``member``, and a group's aggregates are
    replicated only to the salts present in that group. ``rows`` is read twice.
    """
    salted = rows.withColumn(
        _SALT_COL, F.pmod(F.xxhash64(member), _num_salts_literal(rows))
    )
    agg_exprs = (expr.alias(name) for name, expr in stats.items())
    group_stats = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set(_SALT_COL).alias(_SALT_COL)
    )
    if having is not None:
        group_stats = group_stats.filter(having)
    replicated = group_stats.withColumn(_SALT_COL, F.explode(_SALT_COL))
    return salted.join(shuffled(replicated), [*keys, _SALT_COL]).drop(_SALT_COL)


def top_k(
    rows: DataFrame, key: str, order: SortOrder, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Up to the window group limit threshold, Spark keeps only ``k`` rows per group in each task
    before the shuffle, so skew adds no cost. A larger ``k`` requires ranking all rows.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = GroupKey.measure(rows, key).with_position(rows, order, output_col)
    else:
        window = Window.partitionBy(key).orderBy(*order)
        ranked = rows.withColumn(output_col, F.row_number().over(window))
    return ranked.filter(F.col(output_col) <= k).withColumn(
        output_col, F.col(output_col).cast("long")
    )


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. As in ``top_k``, rows are pruned before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def with_ordinal(
    rows: DataFrame,
    order: SortOrder,
    output_col: str = "ordinal",
    at_most: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number, in parallel unless the row bound ``at_most`` fits one task."""
    is_small = at_most is not None and at_most <= GROUP_ROWS.get(rows.sparkSession)
    strategy = _with_running_totals if is_small else _with_sliced_running_totals
    # Spark would constant-fold a plain literal and then warn about an unpartitioned window.
    single_group = rows.withColumn("_all", F.explode(F.array(F.lit(0))))
    return strategy(single_group, ["_all"], order, {output_col: F.lit(1)}).drop("_all")


def _num_salts(rows: DataFrame) -> int:
    return min(_MAX_SALTS, 4 * task_count(rows.sparkSession))


def _num_salts_literal(rows: DataFrame) -> Column:
    return F.lit(_num_salts(rows)).cast("long")


def _sums(totals: Mapping[str, Column]) -> list[Column]:
    return [F.sum(expr).alias(name) for name, expr in totals.items()]


def _with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(expr).over(window) for name, expr in totals.items()}
    )


def _with_sliced_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals per range partition (slice), offset by the sums of earlier slices."""
    partitioned = rows.repartitionByRange(task_count(rows.sparkSession), *group, *order)
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced = materialize(
        partitioned.withColumn(_SLICE_COL, F.spark_partition_id()), "slices"
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in totals
    ]
    offsets = (
        sliced.groupBy(*group, _SLICE_COL)
        .agg(*_sums(totals))
        .select(*group, _SLICE_COL, F.struct(*offset_exprs).alias("_before"))
    )
    slice_keys = [*group, _SLICE_COL]
    return (
        _with_running_totals(sliced, slice_keys, order, totals)
        .join(offsets, slice_keys)
        .withColumns({name: F.col(name) + F.col("_before")[name] for name in totals})
        .drop(_SLICE_COL, "_before")
    )


def _with_sliced_positions(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    output_col: str,
    num_rows: int,
) -> DataFrame:
    """Number rows using per-slice offsets. Sorted slices are numbered without another shuffle."""
    partitioned = rows.repartitionByRange(
        task_count_for_rows(rows.sparkSession, num_rows), *group, *order
    )
    id_exprs = {
        _SLICE_COL: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced = materialize(
        partitioned.sortWithinPartitions(*group, *order).withColumns(id_exprs), "slices"
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy(_SLICE_COL))
    slice_keys = [*group, _SLICE_COL]
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.count("*").alias("_rows"), F.max(output_col).alias("_last"))
        .select(*slice_keys, (running_count - F.col("_last")).alias("_shift"))
    )
    return (
        sliced.join(prepare_lookup_table(offsets, "slice-shifts"), slice_keys)
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(_SLICE_COL, "_shift")
    )
