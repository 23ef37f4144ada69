"""DuckDB SQL for the queries on the long-format readings table."""

from growthcast.queries.sql_parts import (
    HOUR_OFFSETS,
    LINEAR_INTERPOLATION,
    READINGS,
    WEEK_SEC,
    each,
    matrix_rows_sql,
    points,
    join_segments_sql,
)

_POINTS = points(READINGS)
_INTERPOLATION_EXPRS = {
    "linear": LINEAR_INTERPOLATION,
    "nearest": "CASE WHEN abs(x - x0) <= abs(x - x1) THEN y0 ELSE y1 END",
    "nearest_up": "CASE WHEN abs(x - x0) < abs(x - x1) THEN y0 ELSE y1 END",
    "hold": "CASE WHEN x1 <= x THEN y1 ELSE y0 END",
}


def _series_extents_sql(relation: str) -> str:
    return f"""(
        SELECT video_id, min(ts) AS begin_ts, max(ts) AS last_ts FROM {relation}
        WHERE ts IS NOT NULL GROUP BY video_id)"""


def _resample_sql(method: str) -> str:
    grid_sql = f"""(
        SELECT *, begin_ts + offset_sec AS x
        FROM (SELECT *, unnest({[*HOUR_OFFSETS, WEEK_SEC]})::BIGINT AS offset_sec FROM {_series_extents_sql(_POINTS)})
        WHERE begin_ts < last_ts AND (x < last_ts OR offset_sec = {WEEK_SEC}))"""
    return f"""
        SELECT video_id, offset_sec, x AS ts, {_INTERPOLATION_EXPRS[method]} AS views
        FROM {join_segments_sql(grid_sql, _POINTS)}"""


def _resample_daily_sql(counter: str) -> str:
    segments_sql = join_segments_sql("midnights", points(READINGS, counter=counter))
    return f"(SELECT video_id, x AS ts, {LINEAR_INTERPOLATION} AS {counter} FROM {segments_sql})"


SERIES_BOUNDS = f"""
    SELECT *, least(last_ts, begin_ts + 88200) AS end_ts, begin_ts + {WEEK_SEC} AS target_ts,
        len(range(begin_ts + 3600, end_ts, 3600))::INT AS grid_hours
    FROM {_series_extents_sql(READINGS)}"""

TIME_GRID = f"""
    SELECT video_id, ts - begin_ts AS offset_sec, ts, ts = target_ts AS is_target
    FROM (
        SELECT *, unnest([begin_ts] || range(begin_ts + 3600, end_ts, 3600) || [target_ts]) AS ts
        FROM ({SERIES_BOUNDS}))"""

ALIGN_BY_AGE = f"""
    SELECT video_id, ts, ts - min(ts) OVER (PARTITION BY video_id) AS offset_sec, views
    FROM {READINGS} WHERE ts IS NOT NULL"""

HORIZON_CUTOFF = f"SELECT * FROM ({ALIGN_BY_AGE}) WHERE offset_sec < {WEEK_SEC}"

SERIES_QUALITY = f"""
    WITH seconds AS (
        SELECT video_id, count(DISTINCT views) > 1 AS conflicting,
            max(views) < lag(max(views)) OVER w AS fell, ts - lag(ts) OVER w AS gap
        FROM {READINGS} WHERE ts IS NOT NULL AND views IS NOT NULL
        GROUP BY video_id, ts WINDOW w AS (PARTITION BY video_id ORDER BY ts)),
    videos AS (
        SELECT video_id, count(*) AS readings, count(*) - count(ts) AS null_times,
            count(*) - count(views) AS null_views
        FROM {READINGS} GROUP BY video_id)
    SELECT videos.*, count(conflicting) AS points,
        count(*) FILTER (conflicting) AS conflicting_seconds, count(*) FILTER (fell) AS falls,
        max(gap) AS longest_gap_sec
    FROM videos LEFT JOIN seconds USING (video_id) GROUP BY ALL"""

TARGET_EXTRAPOLATION_AUDIT = f"""
    WITH aged AS (
        SELECT video_id, ts - min(ts) OVER (PARTITION BY video_id) AS age, y FROM {_POINTS}),
    around AS (
        SELECT video_id,
            list({{'age': age, 'y': y}} ORDER BY age DESC) FILTER (age < {WEEK_SEC}) AS early,
            min({{'age': age, 'y': y}}) FILTER (age >= {WEEK_SEC}) AS late
        FROM aged GROUP BY video_id)
    SELECT video_id, early[1].age AS last_offset_sec,
        early[1].y + (early[1].y - early[2].y) * ({WEEK_SEC} - last_offset_sec)
            / (last_offset_sec - early[2].age) AS extrapolated,
        early[1].y + (late.y - early[1].y) * ({WEEK_SEC} - last_offset_sec)
            / (late.age - last_offset_sec) AS interpolated
    FROM around WHERE len(early) >= 2"""

INTERPOLATION_ERROR = f"""
    WITH hidden AS (
        SELECT ts AS x, y, lag(ts) OVER w AS x0, lag(y) OVER w AS y0,
            lead(ts) OVER w AS x1, lead(y) OVER w AS y1
        FROM {_POINTS} WINDOW w AS (PARTITION BY video_id ORDER BY ts)
        QUALIFY x0 IS NOT NULL AND x1 IS NOT NULL)
""" + each(
    """SELECT '{0}' AS method, count(*) AS points, avg(error) AS mae,
        sqrt(avg(error * error)) AS rmse, max(error) AS max_error
    FROM (SELECT abs(y - {1}) AS error FROM hidden)""",
    _INTERPOLATION_EXPRS.items(),
    " UNION ALL ",
)

RESAMPLE_LINEAR = _resample_sql("linear")
RESAMPLE_NEAREST = _resample_sql("nearest")
RESAMPLE_NEAREST_UP = _resample_sql("nearest_up")
RESAMPLE_HOLD = _resample_sql("hold")

RESAMPLE_STORED_POINTS = " UNION ALL ".join(
    f"SELECT '{method}' AS method, * FROM ({_resample_sql(method)})"
    for method in ("linear", "nearest", "nearest_up", "hold")
)

RESAMPLE_DAILY_COUNTERS = f"""
    WITH midnights AS (
        SELECT video_id,
            unnest(generate_series(ceil(begin_ts / 86400)::BIGINT * 86400, last_ts, 86400)) AS x
        FROM {_series_extents_sql(READINGS)})
    SELECT * FROM {_resample_daily_sql("views")}
    JOIN {_resample_daily_sql("likes")} USING (video_id, ts)
    JOIN {_resample_daily_sql("comments")} USING (video_id, ts)"""

RESAMPLE_AT_TIMES = f"""
    WITH requests AS (
        SELECT request_id, video_id, floor(epoch(wanted_at))::BIGINT AS x FROM lookup_requests)
    SELECT request_id, video_id, x AS ts, {LINEAR_INTERPOLATION} AS views,
        x NOT BETWEEN x0 AND x1 AS is_extrapolated
    FROM {join_segments_sql("requests", _POINTS)}"""

PIVOT_OFFSETS = f"""
    SELECT video_id, min(ts) AS ts,
        {each("max(views) FILTER (offset_sec = {0}) AS views_{0}", [*HOUR_OFFSETS, WEEK_SEC])}
    FROM ({RESAMPLE_LINEAR}) GROUP BY video_id"""

TRAINING_MATRIX = matrix_rows_sql(READINGS, "video_id", HOUR_OFFSETS, WEEK_SEC)

TRAINING_MATRIX_CUSTOM_GRID = matrix_rows_sql(
    READINGS, "video_id", range(1800, 21601, 1800), 259200
)

INFERENCE_MATRIX = matrix_rows_sql(READINGS, "video_id", HOUR_OFFSETS, None)

STORED_MATRIX_LOOKUP = (
    f"FROM ({TRAINING_MATRIX}) SEMI JOIN lookup_requests USING (video_id)"
)
