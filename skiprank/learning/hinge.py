"""Ranking SVM solver: minimizes ``|w|^2/2 + cost * sum(votes * max(0, 1 - w.x))``.

The hinge loss is approximated by ``(z + sqrt(z^2 + width^2)) / 2`` and minimized with Newton's
method while the smoothing width decays (after Chapelle, "Training a Support Vector Machine in the
Primal", 2007). Each step needs only sums over the rows, which can be aggregated across tasks. The
derivatives of the smoothed loss are a feasible point of the SVM dual, so the same sums also give a
lower bound on the true minimum, and a fit stops once the duality gap is within tolerance. If
rounding errors prevent convergence, the solver logs a warning and keeps its best weights, whose
quality can be judged from the objective and the lower bound.
"""

import logging

import numpy as np

log = logging.getLogger(__name__)

DEFAULT_TOLERANCE = 0.002

# Line search fractions of the Newton step, all evaluated in one pass over the rows. Including 0
# guarantees that a step never increases the loss.
_STEP_FRACTIONS = np.array([1.0, 0.5, 0.15, 0.0])
# The step scale shrinks by this factor when no step improves the loss, and grows back when the
# longest step is chosen.
_REACH_FACTOR = 5
_SMOOTHING_DECAY = 0.3
_MAX_STEPS = 300


def compute_trial_sums(
    x: np.ndarray, votes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Return one row of sums over ``x`` per trial (a weight vector and a smoothing width).

    The columns are the hinge loss, the smoothed loss and its slope, then ``slope * x`` and
    ``curvature * slack * x`` per feature, and ``curvature * x * x`` per pair of features.
    """
    slack = 1.0 - trials[:, :-1] @ x.T
    width_squared = trials[:, -1:] ** 2
    root = np.sqrt(slack * slack + width_squared)
    hinge_loss = np.maximum(slack, 0.0)
    # Equivalent to (slack + root) / 2, but avoids catastrophic cancellation at very negative slack.
    smooth_loss = hinge_loss + width_squared / 2 / (root + np.abs(slack))
    slope = smooth_loss / root * votes
    curvature = width_squared / 2 / (root * root * root) * votes
    outer_products = (x[:, :, None] * x[:, None, :]).reshape(len(x), x.shape[1] ** 2)
    scalar_sums = hinge_loss @ votes, smooth_loss @ votes, slope.sum(axis=1)
    return np.column_stack(
        [*scalar_sums, slope @ x, (curvature * slack) @ x, curvature @ outer_products]
    )


def num_sum_columns(num_features: int) -> int:
    """Return the number of columns produced by ``compute_trial_sums``."""
    return 3 + 2 * num_features + num_features**2


class HingeOptimizer:
    """State of one fit. Evaluate ``trials`` over all rows and call ``advance`` until ``done``."""

    def __init__(
        self, cost: float, start: np.ndarray, tolerance: float = DEFAULT_TOLERANCE
    ):
        self.cost = cost
        self.tolerance = tolerance
        self.weights = start
        self.objective = np.inf
        self.lower_bound = 0.0
        self.trials = np.append(start, 1.0)[None, :]
        self._reach = 1.0
        self._steps = 0

    @property
    def proved(self) -> bool:
        return self.objective <= self.lower_bound * (1.0 + self.tolerance)

    @property
    def done(self) -> bool:
        return self.proved or self._steps >= _MAX_STEPS

    def advance(self, sums: np.ndarray, feature_mask: np.ndarray | bool = True) -> None:
        """Accept the best trial and generate the next ones. Excluded features keep weight 0."""
        best_index = self._best_trial(self.cost * sums[:, 1])
        weights = self.trials[best_index, :-1]
        width = self.trials[best_index, -1]
        num_features = len(weights)
        parts = np.split(
            self.cost * sums[best_index], [3, 3 + num_features, 3 + 2 * num_features]
        )
        (hinge_loss, _, dual_sum), dual_weights, width_sensitivity, hessian = parts
        dual_weights = dual_weights * feature_mask
        width_sensitivity = width_sensitivity * feature_mask
        hessian = hessian.reshape(num_features, num_features)

        objective = weights @ weights / 2 + hinge_loss
        self._record(
            weights,
            objective,
            dual_objective=dual_sum - dual_weights @ dual_weights / 2,
        )

        gradient = weights - dual_weights
        active_mask = feature_mask & (hessian.diagonal() > 0)
        smoothing_gap = hinge_loss - dual_sum + weights @ dual_weights
        is_centered = (
            gradient @ _newton_step(gradient, hessian, active_mask) <= smoothing_gap
        )
        if is_centered and smoothing_gap > 0.5 * self.tolerance * objective:
            # Reduce the smoothing width and correct the gradient for the shift in the minimum.
            gradient = gradient - (1.0 - _SMOOTHING_DECAY) * width_sensitivity
            width *= _SMOOTHING_DECAY
        steps = np.outer(
            self._reach * _STEP_FRACTIONS, _newton_step(gradient, hessian, active_mask)
        )
        self.trials = np.column_stack([weights - steps, np.full(len(steps), width)])

    def _best_trial(self, smooth_losses: np.ndarray) -> int:
        """Return the best trial's index, preferring the longest step within rounding error."""
        objectives = (self.trials[:, :-1] ** 2).sum(axis=1) / 2 + smooth_losses
        best_index = int(np.argmax(objectives <= objectives.min() * (1.0 + 1e-13)))
        if _STEP_FRACTIONS[best_index] == 0:
            self._reach /= _REACH_FACTOR
        elif _STEP_FRACTIONS[best_index] == 1:
            self._reach = min(1.0, self._reach * _REACH_FACTOR)
        return best_index

    def _record(
        self, weights: np.ndarray, objective: float, dual_objective: float
    ) -> None:
        if objective < self.objective:
            self.weights, self.objective = weights + 0.0, float(objective)
        self.lower_bound = max(self.lower_bound, float(dual_objective))
        self._steps += 1
        if self.done and not self.proved:
            log.warning(
                "objective %g stays above its bound %g",
                self.objective,
                self.lower_bound,
            )


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Solve ``(I + hessian) step = gradient``.

    On large datasets ``hessian`` dominates the identity, the only term that keeps the system
    nonsingular when features are collinear. Adding them in the eigenbasis avoids losing precision.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        hessian[np.ix_(active_mask, active_mask)]
    )
    step = gradient.copy()
    step[active_mask] = eigenvectors @ (
        gradient[active_mask] @ eigenvectors / (1.0 + np.maximum(eigenvalues, 0.0))
    )
    return step
