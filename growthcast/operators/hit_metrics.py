"""Label hits and evaluate classifiers on DataFrames with `is_hit` and `probability` columns.

Rows where either is null or non-finite are excluded. A metric with a zero denominator is 0.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from growthcast.functions.sql import (
    array,
    double,
    finite_or_null,
    over,
    quoted,
    ratio_or_zero,
)
from growthcast.grid import DEFAULT_GRID
from growthcast.operators.columns import is_complete, require_columns, with_columns
from growthcast.session import get_shuffle_partitions

# A video with more views than this on day 7 is a hit.
HIT_VIEWS_THRESHOLD = 70_000_000
# Probability thresholds for predicting a hit: default, final, and a sweep for comparison.
DEFAULT_THRESHOLD = 0.5
FINAL_THRESHOLD = 0.9
SWEEP_THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7)

_RANGES_PER_TASK = 8
_MAX_RANGES = 10_000
_ACCURACY = ratio_or_zero("tn + tp", "tn + fp + fn + tp")


def label_hits(
    matrix: DataFrame,
    target_col: str = DEFAULT_GRID.target_column,
    above: float = HIT_VIEWS_THRESHOLD,
) -> DataFrame:
    """Add is_hit, true when the target is strictly greater than `above` and false if it is missing."""
    require_columns(matrix, [target_col])
    return with_columns(
        matrix,
        {"is_hit": f"({finite_or_null(quoted(target_col))} > {double(above)}) IS TRUE"},
    )


def predicted_hit_expr(threshold: float, strict: bool = False) -> str:
    """Return the SQL predicate for a predicted hit. The threshold is inclusive unless `strict`."""
    return f"({finite_or_null('probability')} {'>' if strict else '>='} {double(threshold)})"


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute hits, misses, positive_rate and hit_weight for split_name `train`, `test` and `all`.

    hit_weight (misses / hits) is the positive class weight that balances the classes.
    """
    split_filters = {
        "all": "true",
        "train": "split_name = 'train'",
        "test": "split_name = 'test'",
    }
    counts_expr = array(
        f"""struct('{split}' AS split_name,
            count_if({in_split} AND is_hit) AS hits, count_if({in_split} AND NOT is_hit) AS misses)"""
        for split, in_split in split_filters.items()
    )
    return (
        df.selectExpr(f"{counts_expr} AS counts")
        .selectExpr("inline(counts)")
        .selectExpr(
            "*",
            "try_divide(hits, hits + misses) AS positive_rate",
            "try_divide(misses, hits) AS hit_weight",
        )
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_complete(scores, ["is_hit", "probability"]))


def compute_confusion_counts(
    scores: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Compute tn, fp, fn and tp per group and threshold in a single scan."""

    def counts_expr(threshold: float) -> str:
        predicted_hit = predicted_hit_expr(threshold, strict)
        return f"""struct({double(threshold)} AS threshold,
            count_if(NOT is_hit AND NOT {predicted_hit}) AS tn, count_if(NOT is_hit AND {predicted_hit}) AS fp,
            count_if(is_hit AND NOT {predicted_hit}) AS fn, count_if(is_hit AND {predicted_hit}) AS tp)"""

    counts_df = (
        _filter_valid_scores(scores)
        .groupBy(*by)
        .agg(expr(f"{array(map(counts_expr, thresholds))} AS counts"))
    )
    return counts_df.selectExpr(*map(quoted, by), "inline(counts)")


def with_class_counts(confusion_df: DataFrame) -> DataFrame:
    """Add actual_hits, predicted_hits and row_count to the output of `compute_confusion_counts`."""
    return confusion_df.selectExpr(
        "*",
        "fn + tp AS actual_hits",
        "fp + tp AS predicted_hits",
        "tn + fp + fn + tp AS row_count",
    )


def compute_class_distribution(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each `compute_confusion_counts` row into actual and predicted counts per class."""
    stack_expr = "stack(2, 'hit', tp + fn, tp + fp, 'miss', tn + fp, tn + fn)"
    aliases = "class_name, actual_rows, predicted_rows"
    return confusion_df.selectExpr(*map(quoted, by), f"{stack_expr} AS ({aliases})")


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_HIT_METRICS = _class_metric_exprs("tp", "fp", "fn")
_MISS_METRICS = _class_metric_exprs("tn", "fn", "fp")


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy and per-class precision, recall and f1 to `compute_confusion_counts` output."""
    return confusion_df.selectExpr(
        "*",
        f"{_ACCURACY} AS accuracy",
        *(f"{sql} AS hit_{metric}" for metric, sql in _HIT_METRICS.items()),
        *(f"{sql} AS miss_{metric}" for metric, sql in _MISS_METRICS.items()),
    )


def build_classification_report(confusion_df: DataFrame) -> DataFrame:
    """Expand each `compute_confusion_counts` row into hit, miss, macro and weighted average rows."""
    row_specs = {
        "hit": ("1", "0", "tp + fn"),
        "miss": ("0", "1", "tn + fp"),
        "macro": ("1", "1", "tn + fp + fn + tp"),
        "weighted": ("(tp + fn)", "(tn + fp)", "tn + fp + fn + tp"),
    }

    def report_row_expr(
        class_name: str, hit_weight: str, miss_weight: str, support: str
    ) -> str:
        mean_exprs = (
            ratio_or_zero(
                f"{hit_weight} * hit_{metric} + {miss_weight} * miss_{metric}",
                f"{hit_weight} + {miss_weight}",
            )
            + f" AS {metric}_score"
            for metric in _HIT_METRICS
        )
        return f"struct('{class_name}' AS class_name, {', '.join(mean_exprs)}, {support} AS support)"

    group_cols = (
        quoted(c) for c in confusion_df.columns if c not in ("tn", "fp", "fn", "tp")
    )
    rows_expr = array(
        report_row_expr(class_name, *spec) for class_name, spec in row_specs.items()
    )
    return with_classification_metrics(confusion_df).selectExpr(
        *group_cols, f"inline({rows_expr})", "accuracy"
    )


def _with_threshold_range(counts_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add range_no, which assigns thresholds to quantile buckets with roughly equal score counts."""
    num_buckets = min(
        _RANGES_PER_TASK * get_shuffle_partitions(scores.sparkSession), _MAX_RANGES
    )
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *scores.approxQuantile("threshold", quantiles, 0.25 / num_buckets),
    }
    bucketizer = Bucketizer(
        splits=sorted(splits), inputCol="threshold", outputCol="range_no"
    )
    return bucketizer.transform(counts_df)


def compute_threshold_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute tp, fp and hit class metrics per group, using each distinct probability as a threshold.

    To handle skewed groups, cumulative sums are computed within threshold buckets of roughly equal
    size, then offset by the totals of all higher buckets.
    """
    group_cols = [quoted(column) for column in by]
    valid_df = _filter_valid_scores(scores).selectExpr(
        *group_cols, "is_hit", "double(probability) AS threshold"
    )
    counts_df = valid_df.groupBy(*by, "threshold").agg(
        expr("count_if(is_hit) AS hits"), expr("count_if(NOT is_hit) AS misses")
    )
    bucketed_df = _with_threshold_range(counts_df, valid_df).repartition(
        *by, "range_no"
    )
    cumulative_window = over(by, "top DESC")
    group_window = over(
        by, "top DESC", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    agg_exprs = ("max(threshold) AS top", "sum(hits) AS hits", "sum(misses) AS misses")
    offsets_df = (
        bucketed_df.groupBy(*by, "range_no")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *group_cols,
            "range_no",
            f"sum(hits) {cumulative_window} - hits AS hits_above",
            f"sum(misses) {cumulative_window} - misses AS misses_above",
            f"sum(hits) {group_window} AS all_hits",
        )
    )
    bucket_window = over([*by, "range_no"], "threshold DESC")
    cumulative_exprs = (
        f"sum({column}) {bucket_window} AS {column}_here"
        for column in ("hits", "misses")
    )
    return (
        bucketed_df.selectExpr("*", *cumulative_exprs)
        .join(offsets_df.hint("merge"), [*by, "range_no"])
        .selectExpr(
            "*", "hits_above + hits_here AS tp", "misses_above + misses_here AS fp"
        )
        .selectExpr("*", "all_hits - tp AS fn")
        .selectExpr(
            *group_cols,
            *("threshold", "tp", "fp"),
            *(f"{sql} AS {metric}_score" for metric, sql in _HIT_METRICS.items()),
        )
    )
