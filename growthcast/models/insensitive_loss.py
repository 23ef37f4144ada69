"""Distributed solver for the support vector regression objective.

The objective is  |w|^2 / 2 + cost * sum(max(0, |y - w.x - b| - epsilon)).  Following Chapelle,
"Training a Support Vector Machine in the Primal" (2007), the loss is smoothed at its two
non-differentiable points and minimised with Newton's method. Each iteration aggregates the gradient
and Hessian in one scan. Smoothing is reduced until the duality gap shows that the unsmoothed
objective is near its minimum.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from growthcast.operators.blocks import reduce_blocks

# Candidate step sizes for the line search, all evaluated in a single scan.
_STEP_SIZES = np.array([*0.5 ** np.arange(12), 0.0])
_FIRST_SMOOTHING = 1.0
_SHRINK_FACTOR = 3.0


@dataclass(frozen=True)
class Solution:
    weights: np.ndarray
    intercept: float
    objective: float
    gap: float
    scans: int


def _compute_loss_terms(
    prepare: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    start: np.ndarray,
    step: np.ndarray,
    epsilon: float,
    smoothing: float,
    block: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the smoothed loss per step size, and the exact loss and derivatives at the full step."""
    features, labels = prepare(block)
    design = np.column_stack([features, np.ones(len(labels))])
    residuals = (labels - design @ start) - _STEP_SIZES[:, None] * (design @ step)
    upper = residuals - epsilon
    lower = residuals + epsilon
    upper_dist = np.sqrt(upper**2 + smoothing**2)
    lower_dist = np.sqrt(lower**2 + smoothing**2)

    slope = (upper[0] / upper_dist[0] + lower[0] / lower_dist[0]) / 2
    curvature = smoothing**2 * (upper_dist[0] ** -3 + lower_dist[0] ** -3) / 2
    loss = np.maximum(np.abs(residuals[0]) - epsilon, 0.0)
    weighted_design = design * np.sqrt(curvature)[:, None]
    return {
        "smoothed": ((upper_dist + lower_dist) / 2).sum(axis=1),
        "loss": loss.sum(),
        "gap": (loss - slope * residuals[0] + epsilon * np.abs(slope)).sum(),
        "gradient": -slope @ design,
        "hessian": weighted_design.T @ weighted_design,
    }


def _merge_loss_terms(
    a: dict[str, np.ndarray], b: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {name: a[name] + b[name] for name in a}


def minimise(
    doubles_df: DataFrame,
    prepare: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    num_features: int,
    cost: float,
    epsilon: float,
    tolerance: float,
    max_scans: int,
) -> Solution:
    """Minimise the objective until its estimated relative gap is at most `tolerance`.

    `prepare` runs on the executors and converts a block of `doubles_df` into a matrix with
    `num_features` columns and a label vector. Raises RuntimeError if the solver does not converge
    within `max_scans` scans.
    """
    penalty_mask = np.append(np.ones(num_features), 0.0)
    coefs = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    smoothing = _FIRST_SMOOTHING

    for scans in range(1, max_scans + 1):
        summarise = partial(
            _compute_loss_terms, prepare, coefs, step, epsilon, smoothing
        )
        loss_terms = reduce_blocks(doubles_df, summarise, _merge_loss_terms)

        candidates = coefs + _STEP_SIZES[:, None] * step
        smoothed_objectives = (
            candidates**2 @ penalty_mask / 2 + cost * loss_terms["smoothed"]
        )
        improvements = smoothed_objectives[-1] - smoothed_objectives
        if improvements[0] < improvements.max() / 2:
            step = step * _STEP_SIZES[improvements.argmax()]
            continue

        coefs = coefs + step
        gradient = penalty_mask * coefs + cost * loss_terms["gradient"]
        step = -np.linalg.solve(
            np.diag(penalty_mask) + cost * loss_terms["hessian"], gradient
        )
        newton_decrement_sq = float(-gradient @ step)
        smoothing_gap = float(cost * loss_terms["gap"])
        objective = float(coefs**2 @ penalty_mask / 2 + cost * loss_terms["loss"])
        gap = min(newton_decrement_sq + smoothing_gap, objective)
        if gap <= tolerance * objective:
            return Solution(coefs[:-1], float(coefs[-1]), objective, gap, scans)
        if newton_decrement_sq < smoothing_gap:
            smoothing /= _SHRINK_FACTOR
    raise RuntimeError(
        f"The fit did not converge in {max_scans} scans; raise max_scans"
    )
