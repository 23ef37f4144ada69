"""Example of plugging a custom sanitizer, enricher and regressor into the main job.

The base classes reduce boilerplate, but any `pyspark.ml` transformer or estimator also works.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from growthcast.models.ensemble import EnsembleRegressor
from growthcast.models.linear import LinearModel
from growthcast.models.presets import create_regressor
from growthcast.models.regressor import Regressor
from growthcast.operators.enrichers import CalendarEnricher, Enricher
from growthcast.operators.sanitizers import Bounds, IqrSanitizer, Sanitizer
from growthcast.plans.forecasting import Recipe, train_and_forecast
from growthcast.sources.tables import read_documents, read_matrix
from growthcast.workspace import new_work_folder


class NonNegativeFilter(Sanitizer):
    """Drops rows with a negative count, which can only result from extreme extrapolation."""

    method = "not_negative"

    def find_bounds(self, df: DataFrame) -> Bounds:
        return dict.fromkeys(self.checked_columns(df), (0.0, math.inf))


class LateViewShareEnricher(Enricher):
    """Adds the share of first-day views gained in the second half of that day."""

    def expressions(self, df: DataFrame) -> dict[str, str]:
        return {"late_share": "IF(views_86400 <= 0, 0, 1 - views_43200 / views_86400)"}


class FirstDayMultipleRegressor(Regressor):
    """Predicts a constant multiple of first-day views."""

    def _fit(self, dataset: DataFrame) -> LinearModel:
        ratio = try_divide(F.sum(self.get("label_col")), F.sum("views_86400"))
        multiplier = dataset.agg(ratio).first()[0] or 0.0
        return LinearModel(
            {"views_86400": multiplier}, prediction_col=self.get("prediction_col")
        )


def custom_stages_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw files using a custom sanitizer, enricher and regressor alongside built-ins."""
    members = {
        "multiple": (FirstDayMultipleRegressor(), 0.25),
        "ridge": (create_regressor("ridge"), 0.75),
    }
    recipe = Recipe(
        regressor=EnsembleRegressor(members),
        sanitizers=[NonNegativeFilter(), IqrSanitizer()],
        enrichers=[CalendarEnricher(), LateViewShareEnricher()],
    )
    matrix = read_matrix(spark, data_dir)
    documents = read_documents(spark, data_dir)
    run = train_and_forecast(
        matrix, documents, new_work_folder(spark, "custom"), recipe
    )
    return run.forecasts.select("file_name", "ts", "views_86400", "predicted")
