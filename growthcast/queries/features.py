"""Queries that turn view_matrix into model input: features, labels and splits."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.grid import DEFAULT_GRID
from growthcast.operators import columns, enrichers
from growthcast.operators.encoders import ColumnEncoder
from growthcast.operators.hit_metrics import compute_class_balance, label_hits
from growthcast.operators.split import hold_out_latest, split_by_time
from growthcast.plans.training import prepare_examples
from growthcast.sources.tables import read_matrix, read_table

_TARGET = DEFAULT_GRID.target_column
_INPUTS = ["ts", *DEFAULT_GRID.value_columns]


def _select_enriched_columns(
    spark: SparkSession, data_dir: str, *chain: enrichers.Enricher
) -> DataFrame:
    """Apply the enrichers and return video_id with the columns they add."""
    return enrichers.apply_enrichers(read_matrix(spark, data_dir), chain).drop(*_INPUTS)


def project_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required by the hit classifier, failing if any is missing."""
    checkpoint_columns = enrichers.CheckpointEnricher().inputs.values()
    matrix_df = read_table(spark, data_dir, "view_matrix")
    return columns.select_finite(
        matrix_df, ["video_id", "ts", *checkpoint_columns, _TARGET]
    )


def select_column_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select video_id and all views columns, matched by name and ordered by time offset."""
    matrix_df = read_table(spark, data_dir, "view_matrix")
    return columns.select_finite(
        matrix_df, ["video_id", *columns.counter_columns(matrix_df).values()]
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw timestamp and its UTC weekday, month, day and hour."""
    return _select_enriched_columns(
        spark, data_dir, enrichers.RawTimeEnricher(), enrichers.CalendarEnricher()
    )


def growth_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clipped hourly growth rates, defaulting to 0 for small denominators or nulls."""
    return _select_enriched_columns(spark, data_dir, enrichers.ClippedGrowthEnricher())


def growth_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly growth rates, smoothed to avoid division by zero."""
    return _select_enriched_columns(spark, data_dir, enrichers.SmoothedGrowthEnricher())


def growth_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unclipped growth between adjacent non-target columns, or 0 for small denominators."""
    return _select_enriched_columns(spark, data_dir, enrichers.AdjacentGrowthEnricher())


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with the 56 features used by the regression presets and the target last."""
    enriched_df = enrichers.apply_enrichers(
        read_matrix(spark, data_dir), enrichers.build_regression_enrichers()
    )
    return enriched_df.selectExpr(f"* EXCEPT ({_TARGET})", _TARGET)


def resolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each complete example into one row per feature, with the feature index and label."""
    examples = prepare_examples(
        read_matrix(spark, data_dir), enrichers.build_regression_enrichers()
    )
    unpivoted_df = columns.unpivot_columns(
        examples.rows, examples.features, keep=["video_id", examples.target]
    )
    return unpivoted_df.selectExpr(
        "video_id",
        "column_no AS feature_no",
        f"{columns.column_name_expr(examples.features)} AS feature",
        "value AS feature_value",
        f"{examples.target} AS label",
    )


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each video as a hit if its day-7 views exceed 70 million."""
    return label_hits(read_matrix(spark, data_dir)).select(
        "video_id", _TARGET, "is_hit"
    )


def checkpoint_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit label with chained differences and deltas across hours 3, 6, 9 and 12."""
    checkpoint_enrichers = [
        enrichers.CheckpointEnricher(mode=mode) for mode in ("chained", "delta")
    ]
    enriched_df = enrichers.apply_enrichers(
        label_hits(read_matrix(spark, data_dir)), checkpoint_enrichers
    )
    return enriched_df.select(
        "video_id", "is_hit", "d3", "d6", "d9", "d12", "gain9", "gain12"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing the target or any of the 24 hourly values."""
    return columns.drop_incomplete(
        read_matrix(spark, data_dir), DEFAULT_GRID.value_columns
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 80% of complete rows to the train split and the rest to test."""
    split = split_by_time(drop_incomplete(spark, data_dir))
    return split.rows.select("video_id", "ts", "split_name")


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all rows, including incomplete ones, to a split, holding out the latest 20%."""
    split = hold_out_latest(read_matrix(spark, data_dir))
    return split.rows.select("video_id", "ts", "split_name")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the balancing weight for hits, overall and per holdout split."""
    return compute_class_balance(
        hold_out_latest(label_hits(read_matrix(spark, data_dir))).rows
    )


def encode_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each logged forecast's model, split and scoring time as numeric features."""
    log_df = read_table(spark, data_dir, "forecast_log")
    input_columns = ["model_name", "split_name", "scored_at"]
    encoding = ColumnEncoder(input_columns).fit(log_df)
    feature_names = [
        name for column in input_columns for name in encoding.outputs_of(column)
    ]
    unpivoted_df = columns.unpivot_columns(
        encoding.transform(log_df), feature_names, keep=["forecast_id"]
    )
    feature_expr = f"{columns.column_name_expr(feature_names)} AS feature"
    return unpivoted_df.selectExpr(
        "forecast_id", feature_expr, "value AS feature_value"
    )
