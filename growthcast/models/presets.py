"""Named regressor presets available to jobs and the CLI."""

from collections.abc import Callable

from pyspark.ml import Estimator

from growthcast.models import trees
from growthcast.models.ensemble import EnsembleRegressor
from growthcast.models.linear import RidgeRegressor
from growthcast.models.support_vector import SupportVectorRegressor

DEFAULT_MODEL = "boosted_leaf_limited"
RIDGE_ALPHA = 60.0
# Kept low to leave memory for cached data and keep tasks short when concurrent fits wait for cores.
FOREST_HISTOGRAM_MB = 32

# Maps each ensemble member's short name to its (preset, weight).
ENSEMBLE_MEMBERS = {
    "leaf": ("boosted_leaf_limited", 0.5),
    "sampled": ("boosted_subsampled", 0.3),
    "kernel": ("kernel_regression", 0.2),
}


def _build_ensemble() -> EnsembleRegressor:
    members = ENSEMBLE_MEMBERS.items()
    return EnsembleRegressor(
        {name: (create_regressor(preset), w) for name, (preset, w) in members}
    )


MODEL_PRESETS: dict[str, Callable[[], Estimator]] = {
    "ridge": lambda: RidgeRegressor(RIDGE_ALPHA),
    "random_forest": lambda: trees.random_forest(
        max_depth=10,
        min_leaf_rows=10,
        feature_share="all",
        histogram_mb=FOREST_HISTOGRAM_MB,
    ),
    "boosted_leaf_limited": trees.leaf_limited_boosting,
    "boosted_subsampled": trees.subsampled_boosting,
    "kernel_regression": SupportVectorRegressor,
    "ensemble": _build_ensemble,
}
# Maps well-known single-node learners to comparable presets.
MODEL_ALIASES = {
    "lightgbm": "boosted_leaf_limited",
    "xgboost": "boosted_subsampled",
    "svr": "kernel_regression",
}


def create_regressor(name: str) -> Estimator:
    """Create a regressor from a case-insensitive preset name or alias; raise ValueError if unknown."""
    preset = MODEL_ALIASES.get(name.lower(), name.lower())
    if preset not in MODEL_PRESETS:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(MODEL_PRESETS)}"
        )
    return MODEL_PRESETS[preset]()
