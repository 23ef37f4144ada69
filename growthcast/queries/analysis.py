"""Queries for the analysis job, which profiles the counts and growth rates in view_matrix."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.operators.correlation import correlate_all, top_correlations
from growthcast.operators.outliers import flag_outlier_cells
from growthcast.plans.analysis import analyse, compare_sanitizers
from growthcast.sources.tables import read_matrix
from growthcast.workspace import new_work_folder

TOP_FEATURES = 10
TOP_GROWTH_RATES = 15


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outlier flag for each count and growth rate of each video, for a heat map."""
    analysis = analyse(read_matrix(spark, data_dir))
    flags_df = flag_outlier_cells(
        analysis.rows, analysis.outliers, analysis.columns, keep=["video_id"]
    )
    return flags_df.selectExpr(
        "video_id", "column_name", "int(direction IS NOT NULL) AS is_outlier"
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier counts per column and the percentage of rows with any outlier."""
    return analyse(read_matrix(spark, data_dir)).outlier_counts()


def target_stats_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of day-7 views before and after cleaning."""
    return analyse(read_matrix(spark, data_dir)).target_shift()


def sanitizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning preset, and publish the IQR-filtered matrix."""
    return compare_sanitizers(
        read_matrix(spark, data_dir), new_work_folder(spark, "cleaned")
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each hour's views with day-7 views in the cleaned matrix."""
    analysis = analyse(read_matrix(spark, data_dir))
    return analysis.target_correlations(analysis.grid.value_columns)


def top_growth_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and the 15 growth rates most positively correlated with it."""
    analysis = analyse(read_matrix(spark, data_dir))
    correlations = analysis.target_correlations(
        [*analysis.growth_columns, analysis.grid.target_column]
    )
    return top_correlations(correlations, TOP_GROWTH_RATES + 1).drop("pair_count")


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaned matrix's counts and growth rates by correlation with day-7 views."""
    return (
        analyse(read_matrix(spark, data_dir))
        .ranking()
        .selectExpr(
            "column_name AS feature",
            "correlation",
            "feature_rank",
            "(correlation > 0) IS TRUE AS is_positive",
            f"feature_rank <= {TOP_FEATURES} AS in_top_ten",
        )
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations in the cleaned matrix to find redundant columns."""
    analysis = analyse(read_matrix(spark, data_dir))
    return correlate_all(analysis.cleaned, analysis.columns)
