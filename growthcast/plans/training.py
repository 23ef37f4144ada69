"""Enrich a matrix, split it by time, then fit and evaluate a regressor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from growthcast.functions.sql import quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.models.forecaster import Forecaster
from growthcast.models.regressor import fit_model
from growthcast.models.working_names import internal_column_names
from growthcast.operators.columns import (
    column_name_expr,
    drop_incomplete,
    numeric_columns,
    require_columns,
    unpivot_columns,
    with_columns,
)
from growthcast.operators.encoders import MAX_LEVELS, ColumnEncoder, feature_columns
from growthcast.operators.enrichers import apply_enrichers_without_overwrite
from growthcast.operators.forecast_metrics import compute_error_metrics, with_residuals
from growthcast.operators.split import TEST_FRACTION, TrainTestSplit, split_by_time
from growthcast.reporting import report, report_values
from growthcast.workspace import materialize


@dataclass(frozen=True)
class Examples:
    """The complete rows of an enriched matrix, and the role of each column.

    `features` and `target` are the internal column names used in `rows`. `feature_names` and
    `target_name` are the corresponding user-facing names.
    """

    rows: DataFrame
    enrichers: Sequence[Transformer]
    features: Sequence[str]
    target: str
    key: str
    time_col: str
    feature_names: Sequence[str]
    target_name: str
    grid: Grid = DEFAULT_GRID

    def split(self, test_fraction: float = TEST_FRACTION) -> TrainTestSplit:
        return split_by_time(self.rows, test_fraction, self.key, self.time_col)

    def fit(
        self, regressor: Estimator, train_df: DataFrame, row_count: int | None = None
    ) -> Forecaster:
        """Fit on data with the schema of `rows`; return a forecaster for the user-facing columns."""
        model = fit_model(
            regressor, train_df, self.features, self.target, row_count=row_count
        )
        feature_names = list(self.feature_names)
        input_cols = list(self.features)
        return Forecaster(
            self.enrichers,
            feature_names,
            model,
            input_cols,
            self.target_name,
            self.grid,
        )


def prepare_examples(
    matrix: DataFrame,
    enrichers: Sequence[Transformer] = (),
    features: Sequence[str] | None = None,
    target: str | None = None,
    key: str = "video_id",
    time_col: str = "ts",
    grid: Grid = DEFAULT_GRID,
    max_levels: int = MAX_LEVELS,
) -> Examples:
    """Enrich a matrix and drop rows with a missing feature or target.

    The target defaults to the last column before enrichment. The features default to all scalar
    columns after enrichment except the key, time and target. Fails if a named column is missing.
    A `ColumnEncoder` encodes booleans, datetimes and up to `max_levels` values per string column.

    Input columns may have any name and are never overwritten. If an enricher adds a conflicting
    name, such as ts_hour, the new column becomes ts_hour__2. `grid` is the matrix's sampling grid.
    """
    target = target or matrix.columns[-1]
    require_columns(matrix, [key, time_col, target])
    enriched_df, stages = apply_enrichers_without_overwrite(matrix, enrichers)
    if features is None:
        features = feature_columns(enriched_df, exclude=[key, time_col, target])
    require_columns(enriched_df, features)
    cols_by_feature, numeric_cols = {name: [name] for name in features}, set(
        numeric_columns(enriched_df)
    )
    if non_numeric_cols := [
        name for name in cols_by_feature if name not in numeric_cols
    ]:
        encoder_model = ColumnEncoder(non_numeric_cols, max_levels).fit(enriched_df)
        enriched_df = encoder_model.transform(enriched_df)
        stages = [*stages, encoder_model]
        cols_by_feature |= {
            name: encoder_model.outputs_of(name) for name in non_numeric_cols
        }
        output_counts = [len(cols_by_feature[name]) for name in non_numeric_cols]
        report_values(
            matrix.sparkSession,
            "Encoded columns",
            columns=non_numeric_cols,
            features=output_counts,
        )
    feature_names = [
        name for output_cols in cols_by_feature.values() for name in output_cols
    ]
    if not feature_names or target in features:
        raise ValueError(
            "Training needs at least one feature, and the target can't be one"
        )
    *input_cols, label_col = internal_cols = internal_column_names(
        [*feature_names, target], beside=[key, time_col]
    )
    alias_exprs = (
        f"{quoted(name)} AS {alias}"
        for name, alias in zip([*feature_names, target], internal_cols)
    )
    complete_df = drop_incomplete(
        enriched_df.selectExpr(quoted(key), quoted(time_col), *alias_exprs),
        internal_cols,
    )
    return Examples(
        complete_df,
        stages,
        tuple(input_cols),
        label_col,
        key,
        time_col,
        tuple(feature_names),
        target,
        grid,
    )


@dataclass(frozen=True)
class Evaluation:
    """A model's forecast for each train and test row, and its error metrics per split."""

    forecasts: DataFrame
    metrics: DataFrame


@dataclass(frozen=True)
class Training:
    """A fitted forecaster and the split that it was trained on."""

    examples: Examples
    split: TrainTestSplit
    forecaster: Forecaster

    @property
    def scored(self) -> DataFrame:
        """Train and test rows with internal column names, plus split_name, actual and predicted."""
        predictions_df = self.forecaster.model.transform(self.split.rows)
        return with_columns(
            predictions_df, {"actual": f"double({quoted(self.examples.target)})"}
        )

    def evaluate(self) -> Evaluation:
        """Score both splits once, and report the features, row counts and error metrics.

        The forecasts contain the key, split_name, actual, any ensemble member predictions, and
        predicted.
        """
        scored_df = self.scored
        prediction_cols = [
            column for column in scored_df.columns if column.endswith("predicted")
        ]
        forecasts = materialize(
            scored_df.select(
                self.examples.key, "split_name", "actual", *prediction_cols
            )
        )
        column_roles = {
            "target": self.examples.target_name,
            "features": self.examples.feature_names,
        }
        report_values(scored_df.sparkSession, "Training", **column_roles)
        metrics = report(
            "Forecast errors", compute_error_metrics(forecasts, ["split_name"])
        )
        return Evaluation(forecasts, metrics)

    def breakdown(self) -> DataFrame:
        """Unpivot the test set to one row per feature value, with the row's forecast and error."""
        result_cols = ["actual", "predicted", "residual", "error_percentage"]
        key = self.examples.key
        features = self.examples.features
        test_df = with_residuals(self.scored.filter("split_name = 'test'"))
        feature_expr = f"{column_name_expr(self.examples.feature_names)} AS feature"
        unpivoted_df = unpivot_columns(test_df, features, keep=[key, *result_cols])
        return unpivoted_df.selectExpr(
            quoted(key), feature_expr, "value AS feature_value", *result_cols
        )


def train(
    examples: Examples, regressor: Estimator, split: TrainTestSplit | None = None
) -> Training:
    """Fit a growthcast or MLlib regressor on the training split of the examples.

    By default the most recent 20% of rows are held out. Fails if either split is empty.
    """
    split = split or examples.split()
    return Training(
        examples, split, examples.fit(regressor, split.train, split.train_rows)
    )
