"""Factory functions for MLlib tree models, using familiar hyperparameters.

MLlib's models serve the same purpose as those of single-node libraries, but the fitted trees differ.
MLlib grows trees level-wise to a maximum depth of 30, samples features per split rather than per
tree, gives the first boosted tree full weight, and picks split candidates from `max_bins` quantiles.
"""

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

SEED = 42
MAX_DEPTH = 30


def _feature_subset_strategy(feature_share: float | str) -> str:
    return (
        feature_share if isinstance(feature_share, str) else repr(float(feature_share))
    )


def random_forest(
    trees: int = 100,
    max_depth: int = MAX_DEPTH,
    min_leaf_rows: int = 1,
    feature_share: float | str = "sqrt",
    max_bins: int = 32,
    seed: int = SEED,
    histogram_mb: int = 256,
) -> RandomForestRegressor:
    """Create a random forest regressor, which averages trees trained on bootstrap samples.

    `histogram_mb` caps per-task histogram memory, which limits the number of nodes split in each
    pass over the data. It does not affect the fitted trees if every split considers all features.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy=_feature_subset_strategy(feature_share),
        maxBins=max_bins,
        seed=seed,
        maxMemoryInMB=histogram_mb,
    )


def leaf_limited_boosting(
    trees: int = 200,
    leaves: int = 31,
    learning_rate: float = 0.05,
    min_leaf_rows: int = 20,
    max_depth: int = MAX_DEPTH,
    max_bins: int = 64,
    seed: int = SEED,
) -> GBTRegressor:
    """Create a GBT regressor just deep enough for `leaves` leaves per tree, up to `max_depth`."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=min(math.ceil(math.log2(leaves)), max_depth),
        stepSize=learning_rate,
        minInstancesPerNode=min_leaf_rows,
        maxBins=max_bins,
        seed=seed,
    )


def subsampled_boosting(
    trees: int = 150,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    row_share: float = 0.8,
    feature_share: float = 0.8,
    min_leaf_rows: int = 1,
    max_bins: int = 64,
    seed: int = SEED,
) -> GBTRegressor:
    """Create a GBT regressor with row and feature subsampling."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        subsamplingRate=row_share,
        featureSubsetStrategy=_feature_subset_strategy(feature_share),
        minInstancesPerNode=min_leaf_rows,
        maxBins=max_bins,
        seed=seed,
    )


def boosted_classifier(
    trees: int = 200,
    max_depth: int = 6,
    learning_rate: float = 0.05,
    row_share: float = 0.8,
    feature_share: float = 0.8,
    max_bins: int = 64,
    seed: int = SEED,
) -> GBTClassifier:
    """Create a logistic-loss GBT classifier with row and feature subsampling."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        subsamplingRate=row_share,
        featureSubsetStrategy=_feature_subset_strategy(feature_share),
        maxBins=max_bins,
        seed=seed,
    )
