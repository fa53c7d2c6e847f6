"""Damped Newton solver for a batch of L2-regularized logistic regressions.

Each model minimizes its weighted log loss plus half the sum of its squared coefficients, excluding
the intercept. The minimum is unique when both classes are present. Parameters are ordered intercept first.
"""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors need only NumPy installed, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (indices of unconverged models, their parameters) -> their unregularized loss, gradient and Hessian.
Objective = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_DAMPING = 1e-14
# Damping dominates the curvature between rows that differ by less than this fraction of a feature's scale.
_RESOLUTION = _DAMPING**0.5


def minimize(
    objective_fn: Objective, scale: np.ndarray, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize each model's objective and return the fitted parameters and convergence flags.

    ``objective_fn`` uses features divided by ``scale``, of shape (n_models, n_features), to prevent
    overflow. The penalty is scaled to match, so the returned parameters apply to unscaled features.
    A step that increases the objective is halved. A model converges when the expected relative
    improvement of its next step is below ``tolerance``. Very large, nearly collinear features can prevent
    this, so a model that reaches ``max_iterations`` also counts as converged if its gradient is negligible.
    """
    n_models = scale.shape[0]
    n_params = scale.shape[1] + 1
    penalty = np.column_stack([np.zeros(n_models), (1 / scale) ** 2])
    theta = np.zeros((n_models, n_params))
    step = np.zeros((n_models, n_params))
    best_objective = np.full(n_models, np.inf)
    converged = np.zeros(n_models, dtype=bool)
    stationary = np.zeros(n_models, dtype=bool)
    for _ in range(max_iterations):
        active = np.flatnonzero(~converged)
        if not active.size:
            break
        candidate = theta[active] + step[active]
        loss, gradient, hessian = objective_fn(active, candidate)
        objective = loss + (penalty[active] * candidate**2).sum(axis=1) / 2
        accepted = objective <= best_objective[active] + 1e-12 * np.maximum(
            best_objective[active], 1
        )
        step[active[~accepted]] /= 2

        updated = active[accepted]
        gradient = gradient[accepted] + penalty[updated] * candidate[accepted]
        theta[updated], best_objective[updated] = (
            candidate[accepted],
            objective[accepted],
        )
        step[updated] = -_solve(
            hessian[accepted] + penalty[updated, :, None] * np.eye(n_params), gradient
        )
        converged[updated] = -(gradient * step[updated]).sum(
            axis=1
        ) <= tolerance * np.maximum(best_objective[updated], 1)
        stationary[updated] = np.abs(gradient).max(axis=1) <= _RESOLUTION
    theta[converged] += step[converged]
    theta[:, 1:] /= scale
    return theta, converged | stationary


def _solve(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    # Scale to a unit diagonal and add slight damping so the system is solvable with nearly collinear features.
    scaling = 1 / np.sqrt(np.maximum(np.diagonal(hessian, axis1=1, axis2=2), 1e-300))
    scaled_hessian = hessian * scaling[:, :, None] * scaling[
        :, None, :
    ] + _DAMPING * np.eye(gradient.shape[1])
    return (
        np.linalg.solve(scaled_hessian, (gradient * scaling)[:, :, None])[:, :, 0]
        * scaling
    )


def fit_batch(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    group_sizes: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit many small models in one vectorized batch.

    ``features`` has shape (n_features, n_observations). Each model's observations are contiguous,
    and ``group_sizes`` gives the number of observations per model.
    """
    offsets = np.cumsum(group_sizes) - group_sizes
    mins = np.minimum.reduceat(features, offsets, axis=1)
    maxs = np.maximum.reduceat(features, offsets, axis=1)
    scale = np.maximum(np.maximum(-mins, maxs), 1.0)
    # The unpenalized intercept absorbs constant features, so their coefficients are exactly 0.
    design = np.vstack(
        [
            np.ones(labels.size),
            features * np.repeat((mins < maxs) / scale, group_sizes, axis=1),
        ]
    )
    # Multiply by the label's sign so a positive margin always means a correct prediction.
    signed_design = design * (2 * labels - 1)
    upper_indices = np.triu_indices(design.shape[0])

    def evaluate_objective(
        active: np.ndarray, theta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = signed_design
        weight = weights
        counts = group_sizes[active]
        if active.size < group_sizes.size:
            sample_indices = np.flatnonzero(
                np.repeat(np.isin(np.arange(group_sizes.size), active), group_sizes)
            )
            x = signed_design.take(sample_indices, axis=1)
            weight = weights[sample_indices]
        active_offsets = np.cumsum(counts) - counts
        margin = np.einsum("ij,ij->j", x, np.repeat(theta.T, counts, axis=1))
        exp_term = np.exp(-np.abs(margin))
        loss = np.add.reduceat(
            weight * (np.maximum(-margin, 0) + np.log1p(exp_term)), active_offsets
        )
        gradient = -np.add.reduceat(
            x * (weight * np.where(margin > 0, exp_term, 1) / (1 + exp_term)),
            active_offsets,
            axis=1,
        ).T
        weighted_x = x * (weight * exp_term / (1 + exp_term) ** 2)
        hessian = np.empty((active.size, x.shape[0], x.shape[0]))
        for i, j in zip(*upper_indices):
            hessian[:, i, j] = hessian[:, j, i] = np.add.reduceat(
                weighted_x[i] * x[j], active_offsets
            )
        return loss, gradient, hessian

    return minimize(evaluate_objective, scale.T, max_iterations, tolerance=1e-18)
