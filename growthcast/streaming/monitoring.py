"""Monitor error metrics over a streaming forecast log."""

from pyspark.sql import DataFrame

from growthcast.functions.times import to_epoch_seconds, utc_date
from growthcast.operators.forecast_metrics import compute_error_metrics
from growthcast.streaming.sinks import StreamJob, upsert

_DAILY_KEYS = ("model_name", "scored_on")


def compute_daily_errors(log_df: DataFrame) -> DataFrame:
    """Compute test-split error metrics per model and UTC day, for a batch or stream."""
    scored_on = f"{utc_date(to_epoch_seconds(log_df, 'scored_at'))} AS scored_on"
    return compute_error_metrics(
        log_df.filter("split_name = 'test'").selectExpr("*", scored_on), _DAILY_KEYS
    )


def monitor_accuracy(
    log_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Upsert `compute_daily_errors` results into a table. Late entries update their scoring day.

    State is limited to a few sums per model and day, regardless of the size of the log.
    """
    return upsert(compute_daily_errors(log_df), _DAILY_KEYS, output_dir, every)
