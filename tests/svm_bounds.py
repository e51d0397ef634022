"""Independent reference for bounding the minimum SVM objective using the dual problem."""

import numpy as np


def objective(x, weights, costs):
    return weights @ weights / 2 + np.sum(costs * np.maximum(0, 1 - x @ weights))


def accuracy(x, weights, tie_margin=0.0):
    margins = x @ weights
    return np.mean((margins > tie_margin) + (np.abs(margins) <= tie_margin) / 2)


def lower_bound(x, costs):
    """Return a lower bound on the primal objective from an interior-point solve of the dual."""
    costs = np.broadcast_to(np.asarray(costs, dtype=float), len(x))
    scaled_x = x * costs[:, None]
    alphas = np.full(len(x), 0.5)
    barrier = costs.mean()
    for _ in range(400):
        grad = (
            costs
            - scaled_x @ (alphas @ scaled_x)
            + barrier * (1 / alphas - 1 / (1 - alphas))
        )
        inv_diag = 1 / (barrier * (alphas**-2 + (1 - alphas) ** -2))
        schur = np.eye(x.shape[1]) + (scaled_x.T * inv_diag) @ scaled_x
        step = inv_diag * (
            grad - scaled_x @ np.linalg.solve(schur, (inv_diag * grad) @ scaled_x)
        )
        max_step_ratio = np.max(
            np.maximum(-step / alphas, step / (1 - alphas)), initial=0.0
        )
        alphas += step * min(1.0, 0.8 / max(max_step_ratio, 1e-12))
        dual_objective = alphas @ costs - np.sum((alphas @ scaled_x) ** 2) / 2
        if max_step_ratio < 0.8:
            if barrier * len(x) < 1e-5 * dual_objective:
                break
            barrier /= 3
    return dual_objective


def assert_near_minimum(x, weights, costs, reported_objective=None):
    primal_objective = objective(x, weights, costs)
    assert primal_objective <= 1.005 * lower_bound(x, costs)
    if reported_objective is not None:
        np.testing.assert_allclose(reported_objective, primal_objective, rtol=1e-7)
