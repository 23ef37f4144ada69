"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from growthcast.queries.evaluation_sql import TEST_FORECASTS
from growthcast.queries.files_sql import FILE_INFERENCE_ROWS
from growthcast.queries.series_sql import INFERENCE_MATRIX, RESAMPLE_LINEAR
from growthcast.queries.sql_parts import (
    HOUR_COLUMNS,
    HOUR_OFFSETS,
    MATRIX,
    READINGS,
    WEEK_SEC,
    each,
    iqr_bounds_sql,
)

STREAM_FIRST_DAY_ROWS = INFERENCE_MATRIX

STREAM_RESAMPLED_POINTS = RESAMPLE_LINEAR

STREAM_SERIES_PROGRESS = f"""
    SELECT video_id, min(ts) AS begin_ts, max(ts) AS last_ts,
        last(views ORDER BY ts, views) AS latest_views,
        CASE
            WHEN last_ts - begin_ts >= {WEEK_SEC} THEN 'week_done'
            WHEN last_ts - begin_ts > 86400 THEN 'day_done'
            ELSE 'collecting'
        END AS stage
    FROM {READINGS} WHERE ts IS NOT NULL AND views IS NOT NULL GROUP BY video_id"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT file_name, offset_sec, views,
        CASE WHEN views < lower_bound THEN 'low' ELSE 'high' END AS direction,
        CASE WHEN views < lower_bound THEN lower_bound ELSE upper_bound END AS bound
    FROM (
        SELECT file_name, unnest({HOUR_OFFSETS})::BIGINT AS offset_sec,
            unnest([{each("{}", HOUR_COLUMNS)}]) AS views
        FROM ({FILE_INFERENCE_ROWS}))
    JOIN {iqr_bounds_sql(MATRIX, HOUR_COLUMNS)} ON column_name = 'views_' || offset_sec
    WHERE views NOT BETWEEN lower_bound AND upper_bound"""

STREAM_FORECAST_ACCURACY = f"""
    SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on,
        count(*) AS row_count, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
        100 * avg((abs(residual) <= 5000000)::INT) AS tolerance_5m_accuracy
    FROM {TEST_FORECASTS} GROUP BY ALL"""
