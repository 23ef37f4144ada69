"""Tests that random forest tasks limit histogram memory without changing the fitted trees."""

from growthcast.models import trees
from growthcast.models.presets import create_regressor
from growthcast.models.regressor import fit_model


def test_random_forest_preset_limits_histogram_memory(spark):
    assert create_regressor("random_forest").getMaxMemoryInMB() <= 32


def test_multi_pass_node_splitting_does_not_change_predictions(spark):
    features = [f"x{i}" for i in range(40)]
    feature_exprs = (f"double(hash(id, '{name}')) AS {name}" for name in features)
    df = spark.range(600).selectExpr("id", *feature_exprs, "double(id % 101) AS y")

    def fit_and_predict(histogram_mb: int) -> dict[int, float]:
        forest = trees.random_forest(
            8, 5, feature_share="all", histogram_mb=histogram_mb
        )
        scored_df = fit_model(forest, df, features, "y").transform(df)
        return dict(scored_df.select("id", "predicted").collect())

    assert fit_and_predict(1) == fit_and_predict(256)
