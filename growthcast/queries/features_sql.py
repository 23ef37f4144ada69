"""DuckDB SQL for the feature, label and split queries."""

from itertools import pairwise

from growthcast.queries.sql_parts import (
    COMPLETE_ROWS,
    GROWTH_COLUMNS,
    HOUR_COLUMNS,
    HOUR_OFFSETS,
    MATRIX,
    TARGET_COLUMN,
    MATRIX_WITH_GROWTH,
    each,
    sides,
)

_CALENDAR_COLUMNS = ["ts_dayofweek", "ts_month", "ts_day", "ts_hour"]
_WITH_CALENDAR = f"""(
    SELECT * EXCLUDE (moment), (isodow(moment) - 1)::INT AS ts_dayofweek,
        month(moment)::INT AS ts_month, day(moment)::INT AS ts_day, hour(moment)::INT AS ts_hour
    FROM (
        SELECT *, CASE WHEN ts BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31') + 86399
            THEN make_timestamp(ts * 1000000) END AS moment
        FROM {MATRIX}))"""
_DERIVATIVE_TEMPLATE = (
    "CASE WHEN {0} > 100 THEN ({1}::DOUBLE - {0}) / {0} ELSE 0 END AS derivative_{1}"
)
_CLIPPED_GROWTH_TEMPLATE = """CASE WHEN views_{0} > 100 AND views_{1} IS NOT NULL
    THEN least(greatest((views_{1} - views_{0}) / views_{0}, -10), 100) ELSE 0
END AS deriv_{0}_to_{1}"""
_IS_HIT = f"coalesce({TARGET_COLUMN} > 70000000, false)"
_HOLDOUT = sides(MATRIX, "n - ceil(0.2 * n)")

PROJECT_REQUIRED = f"""
    SELECT video_id, ts, views_10800, views_21600, views_32400, views_43200, {TARGET_COLUMN}
    FROM {MATRIX}"""

SELECT_COLUMN_FAMILY = f"SELECT * EXCLUDE (ts) FROM {MATRIX}"

CALENDAR_FEATURES = f"""
    SELECT video_id, ts AS raw_timestamp, {each("{}", _CALENDAR_COLUMNS)} FROM {_WITH_CALENDAR}"""

GROWTH_CLIPPED = f"SELECT video_id, {each(_CLIPPED_GROWTH_TEMPLATE, pairwise(HOUR_OFFSETS))} FROM {MATRIX}"

GROWTH_SMOOTHED = (
    f"SELECT video_id, {each('{}', GROWTH_COLUMNS)} FROM {MATRIX_WITH_GROWTH}"
)

GROWTH_ALL = f"SELECT video_id, {each(_DERIVATIVE_TEMPLATE, pairwise(['ts', *HOUR_COLUMNS]))} FROM {MATRIX}"

REGRESSION_FEATURES = f"""
    SELECT * EXCLUDE ({TARGET_COLUMN}),
        {each(_DERIVATIVE_TEMPLATE, pairwise(["ts", *HOUR_COLUMNS, *_CALENDAR_COLUMNS]))}, {TARGET_COLUMN}
    FROM {_WITH_CALENDAR}"""

_FEATURE_COLUMNS = [
    f"{prefix}{column}"
    for prefix in ("", "derivative_")
    for column in [*HOUR_COLUMNS, *_CALENDAR_COLUMNS]
]

RESOLVE_FEATURES = f"""
    SELECT video_id, unnest(range({len(_FEATURE_COLUMNS)}))::INT AS feature_no,
        unnest({_FEATURE_COLUMNS}) AS feature, unnest([{each("{}::DOUBLE", _FEATURE_COLUMNS)}]) AS feature_value,
        {TARGET_COLUMN} AS label
    FROM ({REGRESSION_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"""

THRESHOLD_LABEL = f"SELECT video_id, {TARGET_COLUMN}, {_IS_HIT} AS is_hit FROM {MATRIX}"

CHECKPOINT_DIFFERENCES = f"""
    SELECT video_id, {_IS_HIT} AS is_hit, views_10800 AS d3, views_21600 - d3 AS d6,
        views_32400 - d6 AS d9, views_43200 - d9 AS d12,
        views_32400 - views_21600 AS gain9, views_43200 - views_32400 AS gain12
    FROM {MATRIX}"""

DROP_INCOMPLETE = f"SELECT * FROM {COMPLETE_ROWS}"

TIME_SPLIT = (
    f"SELECT video_id, ts, split_name FROM {sides(COMPLETE_ROWS, 'floor(0.8 * n)')}"
)

ORDERED_HOLDOUT = f"SELECT video_id, ts, split_name FROM {_HOLDOUT}"

CLASS_BALANCE = f"""
    SELECT side AS split_name, count(*) FILTER (is_hit) AS hits,
        count(*) FILTER (NOT is_hit) AS misses,
        hits / nullif(hits + misses, 0) AS positive_rate, misses / nullif(hits, 0) AS hit_weight
    FROM (SELECT unnest(['all', 'train', 'test']) AS side)
    LEFT JOIN (SELECT unnest(['all', split_name]) AS side, {_IS_HIT} AS is_hit FROM {_HOLDOUT})
        USING (side)
    GROUP BY side"""

ENCODE_LOG_FEATURES = """
    WITH cells AS (
        SELECT forecast_id, unnest(['model_name', 'split_name']) AS source,
            unnest([model_name, split_name]) AS category
        FROM forecast_log),
    levels AS (
        FROM (SELECT source, category AS level, count(*) AS n FROM cells GROUP BY ALL HAVING n >= 2)
        QUALIFY row_number() OVER (PARTITION BY source ORDER BY n DESC, level) <= 32),
    spellings AS (
        SELECT *, row_number() OVER (PARTITION BY source, lower(level) ORDER BY level) AS spelling
        FROM levels)
    SELECT forecast_id, concat(source, '=', level, '__' || nullif(spelling, 1)) AS feature,
        (category = level)::DOUBLE AS feature_value
    FROM cells JOIN spellings USING (source)
    UNION ALL
    SELECT forecast_id, 'scored_at (seconds)', floor(epoch_us(scored_at) / 1000000)
    FROM forecast_log"""
