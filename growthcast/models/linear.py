"""Exact least squares and ridge regression in a single scan.

Features for adjacent hours are nearly collinear and feature scales span many orders of magnitude,
so the normal equations would be ill-conditioned. Instead, each task reduces its partition to the R
factor of a QR decomposition, and the factors are merged the same way (TSQR; Demmel, Grigori,
Hoemmen and Langou, 2012). The small merged factor is enough to solve for any penalty and any prefix
of the feature list without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from growthcast.frames import create_local_df
from growthcast.functions.sql import double, pushdown_barrier, quoted, sum_of
from growthcast.models.regressor import Regressor
from growthcast.operators.blocks import as_doubles, reduce_blocks
from growthcast.operators.columns import require_columns, with_columns
from growthcast.stages import Stage, param

_QRSummary = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class LinearModel(Model, Stage):
    """An intercept plus a weighted sum of columns, evaluated as a native Spark SQL expression."""

    weights = param("weights", "the weight of each feature column")
    intercept = param("intercept", "the constant term")
    prediction_col = param("prediction_col", "the column to add")

    def __init__(
        self,
        weights: dict[str, float] | None = None,
        intercept: float = 0.0,
        prediction_col: str = "predicted",
    ) -> None:
        super().__init__(
            weights=weights or {}, intercept=intercept, prediction_col=prediction_col
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.get("weights")
        require_columns(dataset, weights)
        terms = (
            f"{double(weight)} * {quoted(column)}" for column, weight in weights.items()
        )
        sum_expr = sum_of([double(self.get("intercept")), *terms])
        return with_columns(
            dataset, {self.get("prediction_col"): pushdown_barrier(sum_expr)}
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one (feature, coefficient) row per weight, plus an `intercept` row."""
        rows = [*self.get("weights").items(), ("intercept", self.get("intercept"))]
        return create_local_df(spark, rows, "feature STRING, coefficient DOUBLE")


def _qr_summary(block: np.ndarray) -> _QRSummary:
    design = np.column_stack([np.ones(len(block)), block])
    return (
        len(block),
        np.linalg.qr(design, mode="r"),
        block.min(axis=0),
        block.max(axis=0),
    )


def _merge(a: _QRSummary, b: _QRSummary) -> _QRSummary:
    r_factor = np.linalg.qr(np.vstack([a[1], b[1]]), mode="r")
    return a[0] + b[0], r_factor, np.minimum(a[2], b[2]), np.maximum(a[3], b[3])


@dataclass(frozen=True)
class LeastSquares:
    """Sufficient statistics for fitting linear models to a dataset.

    `triangle` is the R factor of the columns [1, features, label]; `low` and `high` hold the minimum
    and maximum of each feature and the label.
    """

    features: Sequence[str]
    count: int
    triangle: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], label: str) -> "LeastSquares":
        summary = reduce_blocks(as_doubles(df, [*features, label]), _qr_summary, _merge)
        if summary is None or not np.isfinite(summary[1]).all():
            raise ValueError(
                "A linear fit needs at least one row, and only finite values"
            )
        return cls(features, *summary)

    @classmethod
    def by_period(
        cls, df: DataFrame, period_col: str, features: Sequence[str], label: str
    ) -> dict[int, "LeastSquares"]:
        """Summarise each period in one scan. `period_col` must hold low-cardinality integers."""

        def summarise(block: np.ndarray) -> dict[int, _QRSummary]:
            return {
                int(p): _qr_summary(block[block[:, 0] == p, 1:])
                for p in np.unique(block[:, 0])
            }

        def merge(
            a: dict[int, _QRSummary], b: dict[int, _QRSummary]
        ) -> dict[int, _QRSummary]:
            return a | b | {p: _merge(a[p], b[p]) for p in a.keys() & b.keys()}

        doubles_df = as_doubles(df, [period_col, *features, label])
        summaries = reduce_blocks(doubles_df, summarise, merge) or {}
        return {p: cls(features, *summaries[p]) for p in sorted(summaries)}

    def __add__(self, other: "LeastSquares") -> "LeastSquares":
        """Merge the summaries of two datasets."""
        left, right = ((s.count, s.triangle, s.low, s.high) for s in (self, other))
        return LeastSquares(self.features, *_merge(left, right))

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the label mean."""
        return self.triangle[0, 1:] / self.triangle[0, 0]

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations, ordered like `means`; exactly 0 for constant columns."""
        stddevs = np.linalg.norm(self.triangle[1:, 1:], axis=0) / np.sqrt(self.count)
        return np.where(self.low < self.high, stddevs, 0.0)

    def rmse(self, model: LinearModel) -> float:
        """Return the root mean squared error of a linear model on the summarised data."""
        weights = [model.get("weights")[feature] for feature in self.features]
        errors = self.triangle @ [model.get("intercept"), *weights, -1.0]
        return float(np.linalg.norm(errors) / np.sqrt(self.count))

    def solve(
        self,
        alpha: float = 0.0,
        num_features: int | None = None,
        prediction_col: str = "predicted",
    ) -> LinearModel:
        """Minimise the sum of squared errors plus `alpha` times the sum of squared weights.

        Features are unscaled, the intercept is not penalised, and constant features get weight 0.
        If `num_features` is set, only that many leading features are used; the rest get weight 0.
        """
        active = np.flatnonzero((self.low < self.high)[:-1][:num_features])
        centred = self.triangle[1:, 1:]
        design = np.vstack(
            [centred[:, active], np.sqrt(float(alpha)) * np.eye(len(active))]
        )
        response = np.concatenate([centred[:, -1], np.zeros(len(active))])
        scale = np.maximum(np.linalg.norm(design, axis=0), np.finfo(float).tiny)

        weights = np.zeros(len(self.features))
        weights[active] = (
            np.linalg.lstsq(design / scale, response, rcond=1e-12)[0] / scale
        )
        intercept = float(self.means[-1] - self.means[:-1] @ weights)
        return LinearModel(
            dict(zip(self.features, weights.tolist())), intercept, prediction_col
        )


class RidgeRegressor(Regressor):
    """Ridge regression using `LeastSquares.solve`. An `alpha` of 0 gives ordinary least squares."""

    alpha = param("alpha", "the penalty on the summed squared weights")

    def __init__(self, alpha: float = 1.0, **columns) -> None:
        if alpha < 0:
            raise ValueError("The ridge penalty can't be negative")
        super().__init__(alpha=alpha, **columns)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        summary = LeastSquares.of(
            dataset, self.get("feature_cols"), self.get("label_col")
        )
        return summary.solve(
            self.get("alpha"), prediction_col=self.get("prediction_col")
        )
