"""Main job: clean a matrix, train and evaluate a model, and use it to score raw files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from growthcast.concurrency import map_concurrently
from growthcast.functions.sql import quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.models.forecaster import Forecaster
from growthcast.models.presets import DEFAULT_MODEL, create_regressor
from growthcast.operators.columns import (
    counter_columns,
    numeric_columns,
    require_columns,
    with_columns,
)
from growthcast.operators.encoders import MAX_LEVELS, feature_columns
from growthcast.operators.enrichers import build_regression_enrichers
from growthcast.operators.forecast_metrics import (
    compute_error_histogram,
    with_residuals,
)
from growthcast.operators.matrix import (
    build_training_and_inference_rows,
    build_rows_from_readings,
)
from growthcast.operators.sanitizers import apply_sanitizers, build_sanitizer_preset
from growthcast.operators.split import TEST_FRACTION
from growthcast.plans.datasets import (
    Dataset,
    validate_documents,
    publish_training_set,
    quarantine_rejected_rows,
)
from growthcast.plans.training import (
    Evaluation,
    Examples,
    Training,
    prepare_examples,
    train,
)
from growthcast.sources.matrix_csv import load_matrix
from growthcast.sources.outputs import publish_table
from growthcast.sources.series_json import parse_series
from growthcast.workspace import materialize

_STATUS = (
    "decode(reason, NULL, 'scored', 'incomplete', 'incomplete', 'rejected') AS status"
)


@dataclass(frozen=True)
class Recipe:
    """Configuration for training a forecaster on a matrix. Each step accepts any `pyspark.ml` stage.

    The target defaults to the grid's, and the enrichers to `build_regression_enrichers` over all
    other numeric columns. The features default to every scalar column after enrichment except the
    key, timestamp and target; a string column is encoded as up to `max_levels` indicators. Counts
    at or after the grid's target age would leak future data, so they are features only if listed.

    If `grid` is omitted, it is inferred from the matrix columns, with the latest age as its target.
    """

    regressor: Estimator
    sanitizers: Sequence[Estimator | Transformer] = ()
    enrichers: Sequence[Transformer] | None = None
    grid: Grid | None = None
    test_share: float = TEST_FRACTION
    free_form_times: bool = False
    features: Sequence[str] | None = None
    target: str | None = None
    max_levels: int = MAX_LEVELS

    @classmethod
    def preset(
        cls,
        model: str = DEFAULT_MODEL,
        sanitizer: str | None = None,
        grid: Grid | None = None,
        **kwargs,
    ) -> "Recipe":
        """Create a recipe from case-insensitive preset names. Raises on unknown names."""
        return cls(
            create_regressor(model),
            build_sanitizer_preset(sanitizer or "none"),
            grid=grid,
            **kwargs,
        )

    def grid_of(self, matrix: DataFrame) -> Grid:
        """Infer a grid that samples new series at every pre-target age present in the matrix."""
        base_grid = self.grid or DEFAULT_GRID
        ages, target_sec = (
            set(counter_columns(matrix, base_grid.counter)),
            base_grid.target_sec,
        )
        if self.grid:
            ages.update(base_grid.offsets)
        elif ages:
            # With an explicit target, the latest age stays a feature if it precedes the default target.
            target_sec = max(*ages, target_sec if self.target else 0)
        feature_ages = [age for age in ages if 0 < age < target_sec]
        return Grid.at_ages(
            feature_ages or base_grid.offsets, target_sec, base_grid.counter
        )

    def without_future(self, matrix: DataFrame, grid: Grid) -> DataFrame:
        """Drop counts at or after the grid's target age, except the target and listed features."""
        required = {self.target or grid.target_column, *(self.features or ())}
        count_cols = counter_columns(matrix, grid.counter).items()
        return matrix.drop(
            *(
                c
                for age, c in count_cols
                if age >= grid.target_sec and c not in required
            )
        )

    def examples(self, matrix: DataFrame) -> Examples:
        """Return the enriched, complete rows of a matrix whose first column is the key."""
        grid = self.grid_of(matrix)
        enrichers = self.enrichers
        key = matrix.columns[0]
        target = self.target or grid.target_column
        matrix = self.without_future(matrix, grid)
        if enrichers is None:
            if self.grid and not self.features:
                require_columns(matrix, self.grid.step_columns)
            input_cols = numeric_columns(matrix, exclude=[key, "ts", target])
            enrichers = build_regression_enrichers(
                grid, input_cols, taken=matrix.columns
            )
        column_args = self.features, target, key
        return prepare_examples(
            matrix, enrichers, *column_args, grid=grid, max_levels=self.max_levels
        )


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model with its cleaning report and evaluation results."""

    training: Training
    cleaning_report: DataFrame
    evaluation: Evaluation

    def publish(self, output: str) -> dict[str, DataFrame]:
        """Save the model, publish the run's tables, and return them read back and keyed by name."""
        self.training.forecaster.save(
            self.cleaning_report.sparkSession, f"{output}/model"
        )
        tables = self._tables().items()
        return {
            name: publish_table(table, f"{output}/{name}") for name, table in tables
        }

    def _tables(self) -> dict[str, DataFrame]:
        spark = self.cleaning_report.sparkSession
        return {
            "cleaning": self.cleaning_report,
            "metrics": self.evaluation.metrics,
            # Publish even when empty, to overwrite stale coefficients from a previous run.
            "coefficients": self.training.forecaster.coefficients(spark),
            "residuals": with_residuals(self.evaluation.forecasts),
            "histogram": compute_error_histogram(
                self.evaluation.forecasts, ["split_name"]
            ),
            "breakdown": self.training.breakdown(),
        }


@dataclass(frozen=True)
class ForecastRun(TrainingRun):
    """A training run that also scored files.

    `forecasts` holds each scored file's row with `predicted` added, and `unscored` holds the reason
    each remaining file was not scored. `outcomes` holds the rows of all files with their status.
    """

    forecasts: DataFrame
    unscored: DataFrame
    outcomes: DataFrame

    def forecasts_by_side(self) -> DataFrame:
        """Return `forecasts` with split_name set to train, test or unused.

        Assumes the training matrix was built from the same files.
        """
        split_labels = self.training.split.rows.select("file_name", "split_name")
        return self.forecasts.join(split_labels, "file_name", "left").fillna(
            {"split_name": "unused"}
        )

    def _tables(self) -> dict[str, DataFrame]:
        return super()._tables() | {"forecasts": self.forecasts}


def score_validated_rows(validated: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Add `predicted` to validated rows, marking accepted rows that lack a feature `incomplete`."""
    scored = forecaster.predict(validated, allow_incomplete=True)
    reason_expr = "coalesce(reason, IF(predicted IS NULL, 'incomplete', NULL))"
    predicted_expr = "IF(reason IS NULL, predicted, NULL)"
    return with_columns(scored, {"reason": reason_expr, "predicted": predicted_expr})


def forecast_files(
    documents: DataFrame,
    forecaster: Forecaster,
    output: str,
    grid: Grid | None = None,
    free_form_times: bool = False,
) -> Dataset:
    """Score each raw file, sampling it on the forecaster's grid by default.

    Files that can't be scored are recorded in `<output>/quarantine`.
    """
    grid = grid or forecaster.grid
    validated = validate_documents(
        documents, grid, training=False, free_form_times=free_form_times
    )
    return quarantine_rejected_rows(
        score_validated_rows(validated, forecaster), "file_name", output
    )


def forecast_readings(
    readings: DataFrame,
    forecaster: Forecaster,
    key: str = "video_id",
    grid: Grid | None = None,
) -> DataFrame:
    """Score each series in long-format readings, returning its key, `status` and `predicted`.

    `status` is `rejected` for an invalid series, `incomplete` for a short one, otherwise `scored`.
    """
    validated = build_rows_from_readings(
        readings, key, grid or forecaster.grid, training=False
    )
    return score_validated_rows(validated, forecaster).selectExpr(
        quoted(key), _STATUS, "predicted"
    )


def train_and_evaluate(matrix: DataFrame, recipe: Recipe) -> TrainingRun:
    """Sanitize a matrix keyed by its first column, then train and test on a chronological split."""
    sanitized = apply_sanitizers(matrix, recipe.sanitizers).log()
    examples = recipe.examples(sanitized.rows)
    training = train(examples, recipe.regressor, examples.split(recipe.test_share))
    return TrainingRun(training, sanitized.report, training.evaluate())


def _train_and_score(
    matrix: DataFrame,
    inference_rows: DataFrame,
    output: str,
    recipe: Recipe,
    keep: Callable[[DataFrame], DataFrame],
) -> ForecastRun:
    """Train, then score. `keep` prepares the inference rows during training to use idle cores."""
    grid = recipe.grid_of(matrix)
    known_cols = [
        matrix.columns[0],
        recipe.target,
        grid.target_column,
        *numeric_columns(inference_rows),
    ]
    train_only_cols = feature_columns(
        recipe.without_future(matrix, grid), exclude=known_cols
    )
    if missing := [
        c for c in train_only_cols if recipe.features is None or c in recipe.features
    ]:
        raise ValueError(
            f"Raw files don't give {', '.join(missing)}; name other features"
        )
    tasks = partial(train_and_evaluate, matrix.drop(*train_only_cols), recipe), partial(
        keep, inference_rows
    )
    run, inference_rows = map_concurrently(matrix.sparkSession, call, tasks)

    scored = score_validated_rows(inference_rows, run.training.forecaster)
    dataset = quarantine_rejected_rows(scored, "file_name", f"{output}/scoring")
    outcomes = dataset.checked.selectExpr("*", _STATUS)
    return ForecastRun(
        *vars(run).values(), dataset.matrix, dataset.quarantine, outcomes
    )


def train_and_forecast(
    matrix: DataFrame | str,
    documents: DataFrame,
    output: str,
    recipe: Recipe | None = None,
) -> ForecastRun:
    """Sanitize a matrix, train on its earlier rows, test on its later rows, and score raw files.

    `matrix` is a DataFrame whose first column is the key, or the path to a matrix CSV. The files
    are sampled at the matrix's ages, even if irregularly spaced. Sanitizers apply only to the
    matrix, so files with outliers are still scored. Files that can't be scored are recorded in
    `<output>/scoring/quarantine`.
    """
    recipe = recipe or Recipe.preset()
    if isinstance(matrix, str):
        matrix = load_matrix(documents.sparkSession, matrix, recipe.grid)
    inference_rows = validate_documents(
        documents,
        recipe.grid_of(matrix),
        training=False,
        free_form_times=recipe.free_form_times,
    )
    return _train_and_score(matrix, inference_rows, output, recipe, keep=materialize)


def rebuild_and_forecast(
    documents: DataFrame, output: str, recipe: Recipe | None = None
) -> ForecastRun:
    """Build and publish a training matrix from raw files, train on it, and score the same files.

    The files are read once. To reuse the matrix later without rebuilding it, pass
    `<output>/matrix` to `train_and_forecast`.
    """
    recipe = recipe or Recipe.preset()
    grid = recipe.grid or DEFAULT_GRID
    series = parse_series(documents, [grid.counter], recipe.free_form_times)
    training_rows, inference_rows = build_training_and_inference_rows(series, grid)
    publish_training_set(training_rows, "file_name", output)
    matrix = load_matrix(documents.sparkSession, f"{output}/matrix", grid)
    return _train_and_score(matrix, inference_rows, output, recipe, keep=lambda df: df)
