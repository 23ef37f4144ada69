"""Retrain a saved model with new series, and promote the candidate only if its error is lower."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from growthcast.functions.sql import quoted
from growthcast.models.forecaster import Forecaster
from growthcast.operators.forecast_metrics import compute_error_metrics
from growthcast.operators.matrix import accepted
from growthcast.operators.split import TEST_FRACTION, split_by_time
from growthcast.plans.training import Examples, prepare_examples
from growthcast.reporting import report, report_values
from growthcast.sources.outputs import VersionedOutput
from growthcast.workspace import materialize

_FORECAST_COLUMNS = ("actual", "current_predicted", "candidate_predicted")


@dataclass(frozen=True)
class Promotion:
    """The promotion decision, both models' test metrics, and the outcome for each new series.

    `outcomes` has the key, status, actual, current_predicted, candidate_predicted and promoted.
    status is rejected, incomplete, train or test. Only test rows have actual and predicted values.
    """

    promoted: bool
    metrics: DataFrame
    outcomes: DataFrame


def _prepare_model_examples(model: Forecaster, matrix: DataFrame) -> Examples:
    column_args = model.features, model.target, matrix.columns[0]
    return prepare_examples(matrix, model.enrichers, *column_args, grid=model.grid)


def _score_with_both_models(
    rows: DataFrame, current: Forecaster, candidate: Forecaster
) -> DataFrame:
    """Return the key, actual value and both models' predictions for complete matrix rows."""
    current_scored = current.predict(rows, output_col="_current")
    scored = candidate.predict(current_scored, output_col="_candidate")
    key = rows.columns[0]
    actual_expr = f"double({quoted(current.target)})"
    return scored.selectExpr(quoted(key), actual_expr, "_current", "_candidate").toDF(
        key, *_FORECAST_COLUMNS
    )


def retrain_and_promote(
    archive: DataFrame,
    new_rows: DataFrame,
    model_path: str,
    regressor: Estimator,
    test_share: float = TEST_FRACTION,
) -> Promotion:
    """Train a candidate with new series and promote it if it outperforms the model at `model_path`.

    `archive` is a matrix and `new_rows` holds validated training rows; both are keyed by their
    first column. The candidate uses the current model's features and is fitted on the full archive
    plus the earlier new rows. Both models are evaluated on the latest new rows. The candidate is
    saved only if its mean absolute error is strictly lower, so never when the test set is empty.

    The swap is atomic, so an interrupted run leaves a complete model. Raises `ConcurrentWriteError`
    if another run has replaced the model in the meantime, since the candidate was only compared
    with the previous version.
    """
    spark = archive.sparkSession
    key = new_rows.columns[0]
    version = VersionedOutput(spark, model_path).settled()
    current = Forecaster.load(spark, model_path, version)
    new_rows = materialize(new_rows)
    old_examples = _prepare_model_examples(current, archive)
    new_examples = _prepare_model_examples(current, accepted(new_rows))
    split = split_by_time(
        materialize(new_examples.rows), test_share, key, allow_empty=True
    )
    candidate = old_examples.fit(
        regressor, old_examples.rows.drop(old_examples.key).union(split.train.drop(key))
    )

    split_labels = split.rows.select(key, "split_name")
    test_rows = accepted(new_rows).join(
        split_labels.filter("split_name = 'test'"), key, "left_semi"
    )
    forecasts = materialize(_score_with_both_models(test_rows, current, candidate))
    unpivot_expr = (
        "stack(2, 'current', current_predicted, 'candidate', candidate_predicted)"
    )
    forecasts_by_model = forecasts.selectExpr(
        "actual", f"{unpivot_expr} AS (model, predicted)"
    )
    metrics = report(
        "Promotion errors", compute_error_metrics(forecasts_by_model, ["model"])
    )
    mae_by_model = dict(
        metrics.filter("mae IS NOT NULL").select("model", "mae").collect()
    )
    promoted = (
        len(mae_by_model) == 2 and mae_by_model["candidate"] < mae_by_model["current"]
    )
    if promoted:
        candidate.save(spark, model_path, replacing=version)

    status_expr = (
        "coalesce(split_name, IF(reason IS NULL, 'incomplete', 'rejected')) AS status"
    )
    joined = (
        new_rows.select(key, "reason")
        .join(split_labels, key, "left")
        .join(forecasts, key, "left")
    )
    outcomes = materialize(
        joined.selectExpr(quoted(key), status_expr, *_FORECAST_COLUMNS)
    )
    status_counts = dict(outcomes.groupBy("status").count().collect())
    report_values(
        spark,
        "Promotion",
        promoted=promoted,
        archive=old_examples.rows.count(),
        **status_counts,
    )
    return Promotion(
        promoted, metrics, outcomes.selectExpr("*", f"{promoted} AS promoted")
    )
