"""Pearson correlations over pairwise-complete observations.

A missing value affects only the pairs that include its column. A correlation is null if the pair
has fewer than two complete rows or either column is constant over those rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from growthcast.frames import create_local_df, top_n_with_rank
from growthcast.functions.sql import finite_or_null, quoted
from growthcast.operators.blocks import as_doubles, reduce_blocks
from growthcast.operators.columns import column_name_expr, unpivot_columns

PairMoments = dict[str, np.ndarray]


def correlate_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlate each column with `target`, returning column_name, pair_count and correlation."""
    pairs_df = (
        unpivot_columns(df, columns, keep=[target])
        .selectExpr(
            "column_no",
            "value AS x",
            f"{finite_or_null(f'double({quoted(target)})')} AS y",
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    # Add a null placeholder row per column so that columns with no valid pairs stay in the output.
    placeholder_df = create_local_df(
        df.sparkSession, zip(range(len(columns))), "column_no INT"
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        pairs_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            expr("count(x) AS pair_count"),
            expr(f"IF(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS r"),
        )
        .selectExpr(
            f"{column_name_expr(columns)} AS column_name",
            "pair_count",
            "IF(abs(r) > 1, signum(r), r) AS correlation",
        )
    )


def top_correlations(correlations_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows from `correlate_with` by signed correlation, adding feature_rank."""
    order_by = [desc_nulls_last("correlation"), "column_name"]
    return top_n_with_rank(correlations_df, n, order_by, "feature_rank")


def _pair_moments(block: np.ndarray) -> PairMoments:
    """Compute pairwise moments. Entry [i, j] describes column i over rows where i and j are finite."""
    is_valid = np.isfinite(block)
    weights = is_valid.astype(float)
    count = weights.T @ weights
    centre = np.where(is_valid, block, 0.0).sum(axis=0) / np.maximum(
        count.diagonal(), 1
    )
    centred = np.where(is_valid, block - centre, 0.0)
    centred_sum = centred.T @ weights
    mean_offset = centred_sum / np.maximum(count, 1)

    is_complete = is_valid.all(axis=1)

    def pairwise_min(values: np.ndarray) -> np.ndarray:
        complete_min = values[is_complete].min(axis=0, initial=np.inf)
        incomplete = np.where(is_valid, values, np.inf)[~is_complete]
        incomplete_min = [
            incomplete[mask].min(axis=0, initial=np.inf)
            for mask in is_valid[~is_complete].T
        ]
        return np.minimum(complete_min, incomplete_min).T

    return {
        "count": count,
        "mean": centre[:, None] + mean_offset,
        "squares": (centred * centred).T @ weights - centred_sum * mean_offset,
        "products": centred.T @ centred - centred_sum * mean_offset.T,
        "low": pairwise_min(block),
        "high": -pairwise_min(-block),
    }


def _merge_moments(a: PairMoments, b: PairMoments) -> PairMoments:
    """Merge moments with the Chan-Golub-LeVeque pairwise update to avoid catastrophic cancellation."""
    count = a["count"] + b["count"]
    weight_b = b["count"] / np.maximum(count, 1)
    delta = b["mean"] - a["mean"]
    return {
        "count": count,
        "mean": a["mean"] + delta * weight_b,
        "squares": a["squares"] + b["squares"] + delta * delta * a["count"] * weight_b,
        "products": a["products"]
        + b["products"]
        + delta * delta.T * a["count"] * weight_b,
        "low": np.minimum(a["low"], b["low"]),
        "high": np.maximum(a["high"], b["high"]),
    }


def correlate_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_a, column_b, pair_count and correlation for every ordered pair, in one scan."""
    moments = reduce_blocks(as_doubles(df, columns), _pair_moments, _merge_moments)
    moments = moments or _pair_moments(np.empty((0, len(columns))))
    has_variance = (moments["low"] < moments["high"]) & (moments["squares"] > 0)
    is_defined = has_variance & has_variance.T
    norms = np.sqrt(np.where(is_defined, moments["squares"], 1.0))
    cross_products = (moments["products"] + moments["products"].T) / 2
    pearson = np.clip(cross_products / (norms * norms.T), -1.0, 1.0)
    np.fill_diagonal(pearson, 1.0)
    rows = (
        (
            a,
            b,
            int(moments["count"][i, j]),
            float(pearson[i, j]) if is_defined[i, j] else None,
        )
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    )
    schema = "column_a STRING, column_b STRING, pair_count BIGINT, correlation DOUBLE"
    return create_local_df(df.sparkSession, rows, schema)
