"""Brute-force, high-precision reference implementations for logic that SQL can't express."""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal, getcontext

import numpy as np
import pandas as pd

getcontext().prec = 90

_to_decimal = np.vectorize(lambda value: Decimal(float(value)), otypes=[object])


def _solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system by Gauss-Jordan elimination with partial pivoting."""
    augmented = np.column_stack([matrix, rhs])
    for i in range(len(augmented)):
        pivot = i + np.argmax(np.abs(augmented[i:, i]))
        augmented[[i, pivot]] = augmented[[pivot, i]]
        row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], row)
        augmented[i] = row
    return augmented[:, -1]


def to_points(series: Sequence[tuple]) -> list[tuple[int, float]]:
    """Return the maximum value per second, sorted by time."""
    valid_points = sorted(
        (math.floor(t), y) for t, y in series if t is not None and y is not None
    )
    return list(dict(valid_points).items())


def fit_spline(
    points: Sequence[tuple[int, float]], degree: int
) -> Callable[[int], float]:
    """Fit an interpolating spline of degree 2 or 3 using a truncated power basis."""
    xs, ys = _to_decimal(np.array(points, float).T)
    knots = xs[2:-2] if degree == 3 else (xs[1:-2] + xs[2:-1]) / 2

    def basis(x: Decimal) -> list[Decimal]:
        powers = [(x - xs[0]) ** power for power in range(1, degree + 1)]
        return [
            Decimal(1),
            *powers,
            *(max(x - knot, Decimal(0)) ** degree for knot in knots),
        ]

    weights = _solve(np.array([basis(x) for x in xs]), ys)
    return lambda x: float(np.dot(basis(Decimal(x)), weights))


def ridge(
    df: pd.DataFrame, features: Sequence[str], label: str, alpha: float
) -> pd.Series:
    """Fit ridge regression via the normal equations and return the weights and `intercept`."""
    design = _to_decimal(df[list(features)].assign(intercept=1.0).to_numpy(float))
    penalty = np.diag(_to_decimal([alpha] * len(features) + [0]))
    solution = _solve(
        design.T @ design + penalty, design.T @ _to_decimal(df[label].to_numpy())
    )
    return pd.Series(solution.astype(float), [*features, "intercept"])


def predict(weights: pd.Series, df: pd.DataFrame) -> pd.Series:
    return df.assign(intercept=1.0)[weights.index].astype(float) @ weights


def split(df: pd.DataFrame, key: str = "video_id") -> tuple[pd.DataFrame, pd.DataFrame]:
    """Drop rows with nulls and return a chronological 80/20 train/test split."""
    sorted_df = df.dropna().sort_values(["ts", key])
    train_size = math.floor(0.8 * len(sorted_df))
    return sorted_df[:train_size], sorted_df[train_size:]


def compute_error_metrics(actual: pd.Series, predicted: pd.Series) -> dict[str, float]:
    abs_errors = (actual - predicted).abs()
    return {
        "mae": abs_errors.mean(),
        "rmse": math.sqrt((abs_errors**2).mean()),
        "tolerance_5m_accuracy": 100 * (abs_errors <= 5e6).mean(),
    }


def area_under_roc(is_hit: pd.Series, probability: pd.Series) -> float:
    """Compute ROC AUC as the fraction of hit/non-hit pairs ranked correctly (ties count half)."""
    margins = np.subtract.outer(
        probability[is_hit].to_numpy(), probability[~is_hit].to_numpy()
    )
    return float((np.sign(margins).mean() + 1) / 2)


def quantile_tolerance_bounds(
    values: pd.Series, probabilities: Sequence[float]
) -> np.ndarray:
    """Return lower and upper bounds for each quantile, allowing a relative rank error of 0.001."""
    sorted_values = np.sort(values.dropna())
    n = values.count()
    ranks = [
        (math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n) + 1)
        for p in probabilities
    ]
    return sorted_values[np.clip(ranks, 1, n) - 1]
