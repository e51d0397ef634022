"""Bradley-Terry strengths for each query's documents, fitted from pairwise wins and losses.

A document of strength s beats one of strength t with probability s / (s + t). A prior of one
virtual win and one virtual loss against strength 1 keeps the estimates finite for documents with
no losses or no wins.

Queries that fit in one task are solved with Newton's method. Larger queries take Newton steps in a
subspace of four search directions: Newman's update ("Efficient computation of rankings from
pairwise comparisons", 2023), the previous step, and a shift and a scaling of all log-strengths,
along which local updates converge slowest. The curvature in this subspace is computed from the
same two joins as the gradient.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.numbers import total
from skiprank.plans.groups import GroupKey
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import materialize_and_check_broadcast
from skiprank.plans.tasks import apply_per_group, split_by_group_size
from skiprank.schemas import DOC_ID

# A fit converges when each document's expected and actual wins agree to this relative tolerance.
TOLERANCE = 0.005

_MAX_ITERATIONS = 2000
# Largest log-strength at which two strengths can be added and divided without overflow.
_LOG_RANGE = 350
# Exact strengths exceed that range on long chains of one-sided votes. This many extra virtual games
# per real win regularize them, and change expected wins by at most this fraction.
_REGULARIZATION = 0.004
_MAX_STEP_SIZE = 2.0
# The join-based fit has only a loose bound on how much a step changes a log-strength difference,
# so it uses a higher limit.
_MAX_STEP_BOUND = 2 * _MAX_STEP_SIZE
_SCHEMA = f"query string, {DOC_ID} string, wins long, losses long, strength double, settled boolean"


def fit_strengths(tallies: DataFrame) -> DataFrame:
    """Return wins, losses and strength per query and document from ``votes.tally_votes`` output.

    Small queries are fitted in memory and large ones with joins. A query that reaches the
    iteration limit before converging gets its latest strengths, with rows that are not ``settled``.
    """
    tallies = materialize(
        tallies.select("query", "doc_a", "doc_b", "a_wins", "b_wins"), "tallies"
    )
    small_groups, large_groups = split_by_group_size(tallies, "query")
    fitted = apply_per_group(
        _symmetrize_tallies(small_groups), ["query"], _fit_in_memory, _SCHEMA
    )
    return (
        fitted
        if large_groups is None
        else fitted.unionByName(_fit_by_joins(_symmetrize_tallies(large_groups)))
    )


def _symmetrize_tallies(tallies: DataFrame) -> DataFrame:
    record_type = f"struct<{DOC_ID}: string, opponent: string, won: long, lost: long>"
    sides = ("doc_a", "doc_b", "a_wins", "b_wins"), (
        "doc_b",
        "doc_a",
        "b_wins",
        "a_wins",
    )
    return tallies.select(
        "query", F.inline(F.array(*(F.struct(*s).cast(record_type) for s in sides)))
    )


def _fit_in_memory(records: pa.Table) -> pa.Table:
    documents = pc.unique(records[DOC_ID])
    doc_idx, opponent_idx = (
        pc.index_in(records[name], documents).to_numpy()
        for name in (DOC_ID, "opponent")
    )
    won = records["won"].to_numpy()
    lost = records["lost"].to_numpy()
    wins, losses = (
        np.bincount(doc_idx, counts).astype(np.int64) for counts in (won, lost)
    )
    for regularization in (0, _REGULARIZATION):
        log_strengths, converged = _fit_log_strengths(
            doc_idx, opponent_idx, won + lost, wins, 1 + regularization * wins
        )
        if np.abs(log_strengths).max() <= _LOG_RANGE:
            break
    query = pa.repeat(records["query"][0], len(documents))
    columns = [
        query,
        documents,
        wins,
        losses,
        np.exp(log_strengths.clip(-2 * _LOG_RANGE, 2 * _LOG_RANGE)),
    ]
    columns.append(pa.repeat(converged, len(documents)))
    return pa.table(columns, ["query", DOC_ID, "wins", "losses", "strength", "settled"])


def _fit_log_strengths(
    doc_idx: np.ndarray,
    opponent_idx: np.ndarray,
    games: np.ndarray,
    wins: np.ndarray,
    prior_weight: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Run damped Newton steps, capping the change in any pair's log-strength difference."""
    log_strengths = np.zeros(len(wins))
    for _ in range(_MAX_ITERATIONS):
        expected_margin = np.tanh(
            (log_strengths[doc_idx] - log_strengths[opponent_idx]) / 2
        )
        gradient = (
            np.bincount(doc_idx, games * (1 + expected_margin) / 2)
            - wins
            + prior_weight * np.tanh(log_strengths / 2)
        )
        if np.all(np.abs(gradient) <= TOLERANCE * (wins + 1)):
            return log_strengths, True
        # Use a quadratic upper bound on the prior's loss, so any step size is safe for that term.
        prior_curvature = prior_weight / np.maximum(np.abs(log_strengths), 2)
        step = _solve_laplacian(
            doc_idx,
            opponent_idx,
            games * (1 - expected_margin * expected_margin) / 4,
            prior_curvature,
            gradient,
        )
        log_strengths -= step / max(
            1, np.abs(step[doc_idx] - step[opponent_idx]).max() / _MAX_STEP_SIZE
        )
    return log_strengths, False


def _solve_laplacian(
    doc_idx: np.ndarray,
    opponent_idx: np.ndarray,
    edge_weights: np.ndarray,
    diagonal_shift: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a weighted Laplacian plus diagonal system by preconditioned conjugate gradients."""
    diagonal = np.bincount(doc_idx, edge_weights) + diagonal_shift
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(2 * len(rhs)):
        matvec = diagonal * direction - np.bincount(
            doc_idx, edge_weights * direction[opponent_idx]
        )
        step_size = norm_sq / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        if norm_sq <= 1e-8 * initial_norm_sq:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def _fit_by_joins(records: DataFrame) -> DataFrame:
    """Fit large queries with joins, regularizing from the start because a refit is expensive."""
    endpoints = _node_key(DOC_ID).alias("own"), _node_key("opponent").alias("opponent")
    records = materialize(records.select(*endpoints, "won", "lost"), "records")
    # Both endpoints have the same hot keys, but each join needs them under its own column name.
    join_keys = [
        GroupKey.measure(records, endpoint) for endpoint in ("own", "opponent")
    ]
    state = records.select("own.*").distinct().toDF("query", DOC_ID)
    query_key = GroupKey.measure(state, "query")
    state = state.withColumns({"log": F.lit(0.0), "last": F.lit(0.0)})
    step = total(
        F.col("mix")[i] * direction for i, direction in enumerate(_search_directions())
    )

    for _ in range(_MAX_ITERATIONS):
        stats = _aggregate_step_statistics(records, state, *join_keys)
        stats, converged = materialize_with_aggregates(
            stats, "strengths", F.bool_and("settled")
        )
        if converged:
            break
        coefficients, can_broadcast = materialize_and_check_broadcast(
            _compute_newton_coefficients(stats), "mixes"
        )
        if can_broadcast:
            state = stats.join(F.broadcast(coefficients), "query")
        else:
            state = query_key.join(stats, coefficients, DOC_ID)
        updated_log = (F.col("log") + step).alias("log")
        state = state.select("query", DOC_ID, updated_log, step.alias("last"))
    clipped_log = F.least(
        F.greatest("log", F.lit(-2 * _LOG_RANGE)), F.lit(2 * _LOG_RANGE)
    )
    strength = F.exp(clipped_log).alias("strength")
    return stats.select("query", DOC_ID, "wins", "losses", strength, "settled")


def _aggregate_step_statistics(
    records: DataFrame, state: DataFrame, doc_key: GroupKey, opponent_key: GroupKey
) -> DataFrame:
    """Aggregate the per-document statistics for the next step in one pass over the games.

    ``up`` and ``down`` are the wins and losses, each weighted by the probability of the opposite
    outcome, and are equal at the optimum. ``ties`` and ``anchoring`` are the curvature of the real
    games and of the prior. For the differences from opponents in ``log`` and in the ``last`` step,
    ``curved_*`` is the curvature-weighted sum and ``widest_*`` is the maximum.
    """
    log_strength, wins = F.col("log"), F.col("wins")
    opponents = state.select(_node_key(DOC_ID), F.struct("log", "last")).toDF(
        "opponent", "other"
    )
    with_opponents = opponent_key.join(records, opponents, "own")
    games = doc_key.join(
        with_opponents, state.withColumn("own", _node_key(DOC_ID)), "opponent"
    )

    diffs = {name: F.col(name) - F.col("other")[name] for name in ("log", "last")}
    win_prob = _sigmoid(diffs["log"])
    loss_prob = _sigmoid(-diffs["log"])
    curvature = (F.col("won") + F.col("lost")) * win_prob * loss_prob
    sums = games.groupBy(*state.columns).agg(
        F.sum("won").alias("wins"),
        F.sum("lost").alias("losses"),
        F.sum(F.col("won") * loss_prob).alias("up"),
        F.sum(F.col("lost") * win_prob).alias("down"),
        F.sum(curvature).alias("ties"),
        *(
            F.sum(curvature * diff).alias(f"curved_{name}")
            for name, diff in diffs.items()
        ),
        *(F.max(diff).alias(f"widest_{name}") for name, diff in diffs.items()),
    )
    prior_weight = 1 + _REGULARIZATION * wins
    regularized_cols = {
        "up": F.col("up") + prior_weight * _sigmoid(-log_strength),
        "down": F.col("down") + prior_weight * _sigmoid(log_strength),
        "anchoring": prior_weight / F.greatest(F.abs(log_strength), F.lit(2)),
    }
    converged = F.abs(F.col("up") - F.col("down")) <= TOLERANCE * (wins + 1)
    return sums.withColumns(regularized_cols).withColumn("settled", converged)


def _search_directions() -> list[Column]:
    return [F.log(F.col("up") / F.col("down")), F.col("last"), F.lit(1.0), F.col("log")]


def _compute_newton_coefficients(stats: DataFrame) -> DataFrame:
    """Return each query's next step as coefficients (``mix``) of ``_search_directions``.

    Converged queries get zeros. Only the curvature along the first direction would need another
    pass, so it is approximated using twice the diagonal, an upper bound on a Laplacian.
    """
    directions = _search_directions()
    newman_update = directions[0]
    num_directions = len(directions)
    laplacian_products = [
        2 * F.col("ties") * newman_update,
        F.col("curved_last"),
        F.lit(0.0),
        F.col("curved_log"),
    ]
    hessian_products = [
        product + F.col("anchoring") * direction
        for product, direction in zip(laplacian_products, directions, strict=True)
    ]
    upper_indices = combinations_with_replacement(range(num_directions), 2)
    curvature = [
        F.sum(directions[row] * hessian_products[column])
        for row, column in upper_indices
    ]
    is_active = (~F.bool_and("settled")).cast("int")
    gradients = [
        is_active * F.sum(direction * (F.col("up") - F.col("down")))
        for direction in directions
    ]
    max_diffs = [
        F.max(newman_update) - F.min(newman_update),
        F.max("widest_last"),
        F.lit(0.0),
        F.max("widest_log"),
    ]

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        values = sums.flatten().to_numpy().reshape(len(sums), -1)
        coefficients = _solve_damped_systems(
            *np.split(values, [num_directions, 2 * num_directions], axis=1)
        )
        return pa.array(coefficients.tolist(), pa.list_(pa.float64()))

    sums = stats.groupBy("query").agg(
        F.array(*gradients, *max_diffs, *curvature).alias("sums")
    )
    return sums.select("query", solve("sums").alias("mix"))


def _solve_damped_systems(
    gradients: np.ndarray, max_diffs: np.ndarray, upper_triangles: np.ndarray
) -> np.ndarray:
    """Solve one small symmetric system per row, allowing for linearly dependent directions."""
    num_systems, num_directions = gradients.shape
    matrices, (row, column) = np.zeros(
        (num_systems, num_directions, num_directions)
    ), np.triu_indices(num_directions)
    matrices[:, row, column] = matrices[:, column, row] = upper_triangles
    scales = np.sqrt(matrices.diagonal(axis1=1, axis2=2).clip(0))
    scales[scales == 0] = 1
    inverses = np.linalg.pinv(
        matrices / scales[:, None] / scales[..., None], 1e-10, hermitian=True
    )
    coefficients = np.einsum("qij,qj->qi", inverses, gradients / scales) / scales
    step_bound = (np.abs(coefficients) * max_diffs).sum(axis=1, keepdims=True)
    return coefficients / np.maximum(1, step_bound / _MAX_STEP_BOUND)


def _node_key(doc_col: str) -> Column:
    return F.struct("query", F.col(doc_col).alias("document"))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
