"""Shared subqueries for the DuckDB reference SQL.

They favour readability over performance and are independent of the Spark code they validate.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

HOUR_OFFSETS = list(range(3600, 86401, 3600))
WEEK_SEC = 604800
HOUR_COLUMNS = [f"views_{offset}" for offset in HOUR_OFFSETS]
TARGET_COLUMN = f"views_{WEEK_SEC}"
VIEW_COLUMNS = [*HOUR_COLUMNS, TARGET_COLUMN]
NUMERIC_COLUMNS = ["ts", *VIEW_COLUMNS]
GROWTH_COLUMNS = [f"{column}_deriv" for column in HOUR_COLUMNS[:-1]]


def each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format the template with each item, unpacking tuples, and join the results."""
    fragments = (
        template.format(*(item if isinstance(item, tuple) else [item]))
        for item in items
    )
    return separator.join(fragments)


MATRIX = f"""(
    SELECT video_id, ts, {each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", VIEW_COLUMNS)}
    FROM view_matrix)"""

COMPLETE_ROWS = (
    f"(SELECT * FROM {MATRIX} WHERE {each('{} IS NOT NULL', VIEW_COLUMNS, ' AND ')})"
)

MATRIX_WITH_GROWTH = f"""(
    SELECT *, {each("({1} - {0}) / nullif({0} + 1, 0) AS {0}_deriv", pairwise(HOUR_COLUMNS))}
    FROM {MATRIX})"""

READINGS = "(SELECT *, floor(epoch(observed_at))::BIGINT AS ts FROM view_snapshots)"

LINEAR_INTERPOLATION = (
    "CASE WHEN x = x1 THEN y1 ELSE y0 + (y1 - y0) * (x - x0) / (x1 - x0) END"
)


def sides(relation: str, train_size_expr: str) -> str:
    """Build SQL adding a chronological split_name. `train_size_expr` may use the row count n."""
    return f"""(
        SELECT *, CASE WHEN place <= {train_size_expr} THEN 'train' ELSE 'test' END AS split_name
        FROM (
            SELECT *, row_number() OVER (ORDER BY ts, video_id) AS place,
                (count(*) OVER ())::DOUBLE AS n
            FROM {relation}))"""


def points(readings: str, key: str = "video_id", counter: str = "views") -> str:
    """Build SQL deduplicating non-null readings by key and ts, keeping the maximum value as y."""
    return f"""(
        SELECT {key}, ts, max({counter})::DOUBLE AS y FROM {readings}
        WHERE ts IS NOT NULL AND {counter} IS NOT NULL GROUP BY ALL)"""


def join_segments_sql(lookups: str, known_points: str, key: str = "video_id") -> str:
    """Build an as-of join of each lookup (key, time x) to its segment from (x0, y0) to (x1, y1)."""
    return f"""(
        SELECT q.*, x0, y0, x1, y1
        FROM {lookups} q ASOF LEFT JOIN (
            SELECT {key}, ts AS x0, y AS y0, lead(ts) OVER w AS x1, lead(y) OVER w AS y1,
                CASE WHEN lag(ts) OVER w IS NULL THEN -(10 ** 18)::BIGINT ELSE ts END AS since
            FROM {known_points} WINDOW w AS (PARTITION BY {key} ORDER BY ts)
            QUALIFY x1 IS NOT NULL
        ) s ON q.{key} = s.{key} AND q.x >= s.since)"""


def matrix_rows_sql(
    readings: str, key: str, step_offsets: Sequence[int], target_sec: int | None
) -> str:
    """Build SQL for the matrix of valid series: training if `target_sec` is set, else inference."""
    offsets = [*step_offsets, target_sec] if target_sec else list(step_offsets)
    cutoff_predicate = f"ts < begin_ts + {target_sec}" if target_sec else "true"
    target_ts_expr = f"begin_ts + {target_sec}" if target_sec else "NULL"
    return f"""
        WITH readings AS MATERIALIZED (FROM {readings}),
        spans AS (
            SELECT {key}, min(ts) AS begin_ts, max(ts) AS last_ts FROM readings
            GROUP BY ALL HAVING count(ts) = count(*)),
        scoped AS (SELECT * FROM readings JOIN spans USING ({key}) WHERE {cutoff_predicate}),
        usable AS (
            SELECT {key}, begin_ts, last_ts FROM scoped GROUP BY ALL
            HAVING count(views) = count(*) AND count(DISTINCT ts) >= 2),
        asked AS (SELECT *, begin_ts + unnest({offsets}) AS x FROM usable),
        sampled AS (
            SELECT *, CASE WHEN x < last_ts OR x = {target_ts_expr} THEN {LINEAR_INTERPOLATION} END AS y
            FROM {join_segments_sql("asked", points("scoped", key), key)})
        SELECT {key}, min(x) FILTER (y IS NOT NULL) AS ts,
            {each("max(y) FILTER (x = begin_ts + {0}) AS views_{0}", offsets)}
        FROM sampled GROUP BY {key}"""


def unpivot_sql(relation: str, columns: Sequence[str]) -> str:
    """Build SQL unpivoting `columns` into (video_id, ts, column_name, value) rows."""
    return f"""(
        SELECT video_id, ts, unnest({list(columns)}) AS column_name,
            unnest([{each("{}::DOUBLE", columns)}]) AS value
        FROM {relation})"""


def iqr_bounds_sql(relation: str, columns: Sequence[str], multiplier: float = 3) -> str:
    """Build SQL computing each column's non-null count, quartiles and IQR outlier bounds."""
    return f"""(
        SELECT column_name, count(value) AS value_count,
            quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
            q1 - {multiplier} * (q3 - q1) AS lower_bound,
            q3 + {multiplier} * (q3 - q1) AS upper_bound
        FROM (SELECT unnest({list(columns)}) AS column_name)
        LEFT JOIN {unpivot_sql(relation, columns)} USING (column_name) GROUP BY column_name)"""


def iqr_flags_sql(relation: str, columns: Sequence[str], multiplier: float = 3) -> str:
    """Extend `unpivot_sql` with an is_outlier flag for values outside the IQR bounds."""
    return f"""(
        SELECT *, coalesce(value NOT BETWEEN lower_bound AND upper_bound, false) AS is_outlier
        FROM {unpivot_sql(relation, columns)}
        JOIN {iqr_bounds_sql(relation, columns, multiplier)} USING (column_name))"""


def zscore_flags_sql(
    relation: str,
    columns: Sequence[str],
    threshold: float = 3,
    skip_nulls: bool = False,
) -> str:
    """Extend `unpivot_sql` with the absolute z-score (abs_z) and an is_outlier flag based on it."""
    return f"""(
        SELECT *, abs(value - mean) / deviation AS abs_z,
            coalesce(abs_z > {threshold}, false) AS is_outlier
        FROM {unpivot_sql(relation, columns)} LEFT JOIN (
            SELECT column_name, avg(value) AS mean, stddev_pop(value) AS deviation
            FROM {unpivot_sql(relation, columns)} GROUP BY column_name
            HAVING min(value) < max(value) AND ({skip_nulls} OR count(value) = count(*))
        ) USING (column_name))"""


def drop_flagged_sql(relation: str, flags: str, key: str = "video_id") -> str:
    """Build SQL dropping rows whose `key` matches an outlier in `flags`."""
    return f"(SELECT * FROM {relation} WHERE {key} NOT IN (SELECT {key} FROM {flags} WHERE is_outlier))"


def removal_stats_sql(before: str, after: str) -> str:
    """Build SQL for a one-row summary of a cleaning step's total, removed and remaining rows."""
    return f"""(
        SELECT total_rows, total_rows - remaining_rows AS removed_rows, remaining_rows,
            coalesce(100 * removed_rows / nullif(total_rows, 0), 0) AS removed_percentage
        FROM (SELECT (SELECT count(*) FROM {before}) AS total_rows,
            (SELECT count(*) FROM {after}) AS remaining_rows))"""
