"""Queries that detect and remove outlier rows in view_matrix."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.concurrency import map_concurrently
from growthcast.functions.sql import pushdown_barrier
from growthcast.grid import DEFAULT_GRID
from growthcast.operators.columns import drop_incomplete, filter_without_pushdown
from growthcast.operators.outliers import flag_outliers_iteratively, with_zscore
from growthcast.operators.sanitizers import (
    Cleaning,
    IqrSanitizer,
    Sanitizer,
    ZScoreSanitizer,
    apply_sanitizers,
    build_sanitizer_preset,
)
from growthcast.operators.split import split_by_time
from growthcast.sources.tables import read_matrix

# Relative rank error of approximate quartiles, as a fraction of a column's value count.
QUARTILE_ERROR = 0.0005

_TARGET = DEFAULT_GRID.target_column


def _sanitize_matrix(
    spark: SparkSession, data_dir: str, *sanitizers: Sanitizer
) -> Cleaning:
    return apply_sanitizers(read_matrix(spark, data_dir), sanitizers)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier bounds for each numeric column."""
    return IqrSanitizer().describe(read_matrix(spark, data_dir))


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `iqr_bounds` in a single scan."""
    return IqrSanitizer(relative_error=QUARTILE_ERROR).describe(
        read_matrix(spark, data_dir)
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with any value more than three IQRs outside its column's quartiles."""
    return _sanitize_matrix(spark, data_dir, IqrSanitizer()).log().rows


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier rows using approximate quartiles computed in a single scan."""
    matrix = read_matrix(spark, data_dir)
    outlier_model = IqrSanitizer(relative_error=QUARTILE_ERROR).fit(matrix)
    return matrix.selectExpr(
        "video_id", f"{pushdown_barrier(outlier_model.row_is_outlier())} AS is_outlier"
    )


def zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows within three standard deviations of the mean in every column without nulls."""
    return _sanitize_matrix(spark, data_dir, ZScoreSanitizer()).log().rows


def zscore_filter_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `zscore_filter`, but ignore nulls from short series instead of skipping the column."""
    return _sanitize_matrix(spark, data_dir, ZScoreSanitizer(skip_nulls=True)).rows


def target_zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose day-7 views are z-score outliers, ignoring the first-day columns."""
    return _sanitize_matrix(spark, data_dir, ZScoreSanitizer(columns=[_TARGET])).rows


def target_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute z-score and severity of each video's day-7 views."""
    return with_zscore(
        read_matrix(spark, data_dir).select("video_id", _TARGET), _TARGET
    )


def sanitizer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows `iqr_filter` removes."""
    return (
        _sanitize_matrix(spark, data_dir, IqrSanitizer())
        .report.filter("step_no = 1")
        .drop("step_no")
    )


def sanitizer_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an IQR filter (multiplier 1.5), then a z-score filter (2.5) on the remaining rows."""
    return _sanitize_matrix(spark, data_dir, *build_sanitizer_preset("chain")).rows


def sanitizer_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each step of `sanitizer_chain` removes, with the total as step 0."""
    return _sanitize_matrix(spark, data_dir, *build_sanitizer_preset("chain")).report


def drop_flagged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop IQR outliers and every row that shares a timestamp with one."""
    return _sanitize_matrix(spark, data_dir, IqrSanitizer(remove_by="ts")).rows


def outlier_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos `iqr_filter` or `zscore_filter` would remove, with a flag per method."""
    matrix = read_matrix(spark, data_dir)
    iqr_expr, zscore_expr = map_concurrently(
        spark,
        lambda sanitizer: sanitizer.fit(matrix).row_is_outlier(),
        [IqrSanitizer(), ZScoreSanitizer()],
    )
    flags_df = matrix.selectExpr(
        "video_id", "ts", f"{iqr_expr} AS by_iqr", f"{zscore_expr} AS by_zscore"
    )
    return filter_without_pushdown(flags_df, "by_iqr OR by_zscore")


def train_only_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in both splits using bounds fitted on the training set to avoid leakage."""
    value_cols = DEFAULT_GRID.value_columns
    split = split_by_time(drop_incomplete(read_matrix(spark, data_dir), value_cols))
    outlier_model = IqrSanitizer(columns=value_cols).fit(split.train)
    return split.rows.selectExpr(
        "video_id",
        "split_name",
        f"{pushdown_barrier(outlier_model.row_is_outlier(DEFAULT_GRID.step_columns))} AS feature_outlier",
        f"{outlier_model.cell_is_outlier(_TARGET)} AS target_outlier",
    )


def zscore_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat z-score filtering to find masked outliers, and return each video's removal round."""
    checked_cols = ["ts", *DEFAULT_GRID.value_columns]
    flagged_df = flag_outliers_iteratively(
        read_matrix(spark, data_dir), checked_cols, output_col="removed_in_round"
    )
    return flagged_df.select("video_id", "removed_in_round")
