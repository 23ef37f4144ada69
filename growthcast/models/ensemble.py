"""Ensemble forecasting using the weighted mean of several regressors."""

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from growthcast.models.linear import LinearModel
from growthcast.models.regressor import Regressor, fit_models


def weighted_mean(weights: Mapping[str, float], prediction_col: str) -> LinearModel:
    """Return a model that adds the weighted mean of the given columns as `prediction_col`."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "A weighted mean needs weights that are not negative and not all 0"
        )
    normalized_weights = {column: weight / total for column, weight in weights.items()}
    return LinearModel(normalized_weights, prediction_col=prediction_col)


class EnsembleRegressor(Regressor):
    """Fits all ensemble members in parallel on the same dataset.

    `members` maps a name to an estimator and its weight. The fitted model adds each member's
    forecast as `<name>_<prediction column>`, and their weighted mean as the prediction.
    """

    def __init__(
        self, members: Mapping[str, tuple[Estimator, float]], **columns
    ) -> None:
        super().__init__(**columns)
        self.members = dict(members)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        feature_cols = self.get("feature_cols")
        label_col = self.get("label_col")
        prediction_col = self.get("prediction_col")
        estimators, weights = {}, {}
        for name, member in self.members.items():
            (
                estimators[f"{name}_{prediction_col}"],
                weights[f"{name}_{prediction_col}"],
            ) = member
        blend_model = weighted_mean(weights, prediction_col)
        member_models = fit_models(
            estimators, dataset, feature_cols, label_col, self.get("row_count")
        )
        return PipelineModel([*member_models, blend_model])
