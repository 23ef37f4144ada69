"""A common interface for fitting growthcast and MLlib regressors."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from growthcast.concurrency import map_concurrently
from growthcast.functions.sql import quoted
from growthcast.stages import Stage, param
from growthcast.workspace import materialize

# MLlib samples per partition, so the partition count affects the fitted trees just as the seed does.
TRAINING_PARTS_SETTING = "spark.growthcast.trainingParts"
_MIN_PARTS, _PART_ROWS = 4, 1_000_000


class Regressor(Estimator, Stage):
    """An estimator that takes non-null numeric feature columns instead of a vector column."""

    feature_cols = param("feature_cols", "the feature columns, in order")
    label_col = param("label_col", "the column to predict")
    prediction_col = param("prediction_col", "the column that the fitted model adds")
    row_count = param(
        "row_count", "the number of training rows; None if it isn't known"
    )

    def __init__(
        self,
        feature_cols: Sequence[str] = (),
        label_col: str = "label",
        prediction_col: str = "predicted",
        **params: object,
    ) -> None:
        super().__init__(
            feature_cols=feature_cols,
            label_col=label_col,
            prediction_col=prediction_col,
            **params,
        )
        self._setDefault(row_count=None)

    @property
    def training_columns(self) -> list[str]:
        """The feature columns, followed by the label column."""
        return [*self.get("feature_cols"), self.get("label_col")]


def training_parts(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the number of training partitions, independent of cluster size.

    Uses the session config if set, otherwise one partition per million rows with a minimum of 4.
    Regardless of its size, each partition costs two tasks per tree level and shuffles a histogram
    of every feature for every tree node. Only large partitions amortise that overhead.
    """
    if configured := rows.sparkSession.conf.get(TRAINING_PARTS_SETTING, None):
        return int(configured)
    return max(_MIN_PARTS, math.ceil((row_count or rows.count()) / _PART_ROWS))


def _build_assembler(features: Sequence[str], vector: str) -> VectorAssembler:
    input_cols = [name if name.isidentifier() else quoted(name) for name in features]
    return VectorAssembler(inputCols=input_cols, outputCol=vector, handleInvalid="keep")


def _training_set(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    weights: set[str],
    row_count: int | None,
) -> DataFrame:
    """Checkpoint the `features`, `label` and weight columns with deterministic partitioning.

    MLlib reads the training set hundreds of times and samples it by row position. Partitioning and
    sorting by a hash of the full row, including its key, makes the result independent of input order.
    """
    hashed_df = rows.selectExpr(
        "*", f"xxhash64({', '.join(map(quoted, rows.columns))}) AS row_hash"
    )
    partitioned_df = hashed_df.repartition(training_parts(rows, row_count), "row_hash")
    vector_df = _build_assembler(features, "row_vector").transform(
        partitioned_df.sortWithinPartitions("row_hash")
    )
    select_exprs = (
        "row_vector AS features",
        f"{quoted(label)} AS label",
        *map(quoted, weights),
    )
    return materialize(vector_df.selectExpr(*select_exprs))


def fit_models(
    estimators: Mapping[str, Estimator],
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    row_count: int | None = None,
) -> list[Transformer]:
    """Fit `Regressor`s and MLlib predictors concurrently.

    Each key in `estimators` names that model's prediction column. The MLlib predictors share one
    training set. Pass `row_count`, if known, to avoid an extra scan when choosing its partition count.
    """
    predictors = [est for est in estimators.values() if not isinstance(est, Regressor)]
    weighted = (
        p for p in predictors if p.hasParam("weightCol") and p.isDefined("weightCol")
    )
    weight_cols = {predictor.getOrDefault("weightCol") for predictor in weighted}
    train_df = (
        _training_set(rows, features, label, weight_cols, row_count)
        if predictors
        else None
    )

    def fit(prediction: str) -> Transformer:
        estimator = estimators[prediction]
        if isinstance(estimator, Regressor):
            param_map = {
                estimator.feature_cols: list(features),
                estimator.label_col: label,
                estimator.prediction_col: prediction,
                estimator.row_count: row_count,
            }
            return estimator.fit(rows, param_map)
        vector_col = f"{prediction}_features"
        param_map = {
            estimator.featuresCol: vector_col,
            estimator.labelCol: "label",
            estimator.predictionCol: prediction,
        }
        model = estimator.fit(
            train_df.withColumnRenamed("features", vector_col), param_map
        )
        return PipelineModel([_build_assembler(features, vector_col), model])

    return map_concurrently(rows.sparkSession, fit, estimators)


def fit_model(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    prediction: str = "predicted",
    row_count: int | None = None,
) -> Transformer:
    """Fit a single estimator using `fit_models`."""
    return fit_models({prediction: estimator}, rows, features, label, row_count)[0]
