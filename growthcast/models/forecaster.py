"""A fitted model together with the enrichers, feature names and grid that it was trained with."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from growthcast.functions.sql import pushdown_barrier, quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.models.linear import LinearModel
from growthcast.operators.columns import deduplicate_names, is_complete
from growthcast.operators.enrichers import apply_enrichers
from growthcast.sources.outputs import VersionedOutput, Version
from growthcast.stages import Stage, load_stages, param, save_stages


class FeatureCheck(Stage):
    """Metadata stage stored between a saved forecaster's enrichers and its model."""

    features = param("features", "the feature columns, in training order")
    inputs = param("inputs", "the names under which the model reads them")
    target = param("target", "the column that is forecast")
    grid = param("grid", "the settings of the grid on which series are sampled")


@dataclass(frozen=True)
class Forecaster:
    """Scores feature matrix rows in batch or streaming mode, without sanitizing them.

    `features` are the caller's column names. `inputs` are the corresponding names that the model
    expects, and default to `features`.
    """

    enrichers: Sequence[Transformer]
    features: Sequence[str]
    model: Transformer
    inputs: Sequence[str] | None = None
    target: str = DEFAULT_GRID.target_column
    grid: Grid = DEFAULT_GRID

    def __post_init__(self) -> None:
        if not isinstance(self.model, Transformer):
            raise ValueError(f"{type(self.model).__name__} is not a fitted model")

    def predict(
        self,
        df: DataFrame,
        allow_incomplete: bool = False,
        output_col: str = "predicted",
    ) -> DataFrame:
        """Add or replace `output_col` with the forecast. Other columns pass through unchanged.

        Features are matched by name, and a missing column is an error. A row with a missing feature
        value also fails the job, unless `allow_incomplete` is set, which gives it a null forecast.
        """
        (struct_col,) = deduplicate_names(["_row"], df.columns)
        passthrough_sql = ", ".join(
            quoted(c) for c in df.columns if c.lower() != output_col.lower()
        )
        enriched = apply_enrichers(
            df.selectExpr("*", f"struct({passthrough_sql}) AS {struct_col}"),
            self.enrichers,
        )
        feature_aliases = zip(self.features, self.inputs or self.features)
        inputs = enriched.selectExpr(
            struct_col,
            *(
                f"{quoted(feature)} AS {quoted(alias)}"
                for feature, alias in feature_aliases
            ),
            f"{pushdown_barrier(is_complete(enriched, self.features))} AS has_all_features",
        )
        fallback_expr = (
            "NULL" if allow_incomplete else "raise_error('A row lacks a feature value')"
        )
        forecast_expr = (
            f"IF(has_all_features, predicted, {fallback_expr}) AS {quoted(output_col)}"
        )
        return self.model.transform(inputs).selectExpr(f"{struct_col}.*", forecast_expr)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's feature weights and intercept, or no rows for other models."""
        if not isinstance(self.model, LinearModel):
            return LinearModel().coefficients(spark).limit(0)
        input_to_feature = dict(zip(self.inputs or self.features, self.features))
        weights = {
            input_to_feature[name]: weight
            for name, weight in self.model.get("weights").items()
        }
        return LinearModel(weights, self.model.get("intercept")).coefficients(spark)

    def save(
        self, spark: SparkSession, root: str, replacing: Version | None = None
    ) -> None:
        """Publish the forecaster at `root`. Fails if `replacing` is set but is not the current version."""
        column_params = {
            "features": self.features,
            "inputs": self.inputs,
            "target": self.target,
        }
        stages = [
            *self.enrichers,
            FeatureCheck(**column_params, grid=asdict(self.grid)),
            self.model,
        ]
        output = VersionedOutput(spark, root)
        base_version = replacing or output.settled()
        output.publish_after(
            base_version, lambda folder: save_stages(spark, stages, folder)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, version: Version | None = None
    ) -> "Forecaster":
        """Load the given version, or the latest one saved at `root`. Fails if none exists."""
        stages = load_stages(
            spark, version.path if version else VersionedOutput(spark, root).current()
        )
        metadata_index = [type(stage) for stage in stages].index(FeatureCheck)
        metadata = {
            key.name: value
            for key, value in stages[metadata_index].extractParamMap().items()
        }
        first_stage, *remaining_stages = stages[metadata_index + 1 :]
        model = (
            PipelineModel([first_stage, *remaining_stages])
            if remaining_stages
            else first_stage
        )
        return cls(
            stages[:metadata_index],
            model=model,
            **metadata | {"grid": Grid(**metadata.get("grid", {}))},
        )
