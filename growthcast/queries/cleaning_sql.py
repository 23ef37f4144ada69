"""DuckDB reference SQL for the outlier detection and removal queries."""

from growthcast.queries.sql_parts import (
    COMPLETE_ROWS,
    MATRIX,
    NUMERIC_COLUMNS,
    TARGET_COLUMN,
    VIEW_COLUMNS,
    unpivot_sql,
    each,
    iqr_bounds_sql,
    iqr_flags_sql,
    removal_stats_sql,
    sides,
    drop_flagged_sql,
    zscore_flags_sql,
)

_IQR_FLAGS = iqr_flags_sql(MATRIX, NUMERIC_COLUMNS)
_ZSCORE_FLAGS = zscore_flags_sql(MATRIX, NUMERIC_COLUMNS)
_CHAIN_CTES = f"""
    WITH step_1 AS {drop_flagged_sql(MATRIX, iqr_flags_sql(MATRIX, NUMERIC_COLUMNS, 1.5))},
    step_2 AS {drop_flagged_sql("step_1", zscore_flags_sql("step_1", NUMERIC_COLUMNS, 2.5))}"""
_PASS_NUMBERS = range(1, 21)


def _drop_zscore_outliers_sql(relation: str) -> str:
    return drop_flagged_sql(
        relation, zscore_flags_sql(relation, NUMERIC_COLUMNS, skip_nulls=True)
    )


IQR_BOUNDS = f"SELECT * FROM {iqr_bounds_sql(MATRIX, NUMERIC_COLUMNS)}"

IQR_FILTER = f"SELECT * FROM {drop_flagged_sql(MATRIX, _IQR_FLAGS)}"

ZSCORE_FILTER = f"SELECT * FROM {drop_flagged_sql(MATRIX, _ZSCORE_FLAGS)}"

ZSCORE_FILTER_SKIP_NULLS = f"SELECT * FROM {_drop_zscore_outliers_sql(MATRIX)}"

TARGET_ZSCORE_FILTER = f"SELECT * FROM {drop_flagged_sql(MATRIX, zscore_flags_sql(MATRIX, [TARGET_COLUMN]))}"

TARGET_ZSCORES = f"""
    SELECT video_id, value AS {TARGET_COLUMN}, abs_z,
        CASE WHEN abs_z > 3 THEN 'extreme' WHEN abs_z > 2 THEN 'warning' ELSE 'normal' END
            AS severity
    FROM {zscore_flags_sql(MATRIX, [TARGET_COLUMN])}"""

SANITIZER_REPORT = f"""
    SELECT 'iqr' AS method, 3::DOUBLE AS setting, * FROM {removal_stats_sql(MATRIX, f"({IQR_FILTER})")}"""

SANITIZER_CHAIN = f"{_CHAIN_CTES} SELECT * FROM step_2"

SANITIZER_CHAIN_REPORT = f"""{_CHAIN_CTES}
    SELECT 1 AS step_no, 'iqr' AS method, 1.5::DOUBLE AS setting, * FROM {removal_stats_sql(MATRIX, "step_1")}
    UNION ALL SELECT 2, 'zscore', 2.5, * FROM {removal_stats_sql("step_1", "step_2")}
    UNION ALL SELECT 0, 'chain', NULL, * FROM {removal_stats_sql(MATRIX, "step_2")}"""

DROP_FLAGGED_KEYS = f"SELECT * FROM {drop_flagged_sql(MATRIX, iqr_flags_sql(MATRIX, VIEW_COLUMNS), 'ts')}"

OUTLIER_KEYS = f"""
    SELECT * FROM (
        SELECT video_id, ts,
            video_id IN (SELECT video_id FROM {_IQR_FLAGS} WHERE is_outlier) AS by_iqr,
            video_id IN (SELECT video_id FROM {_ZSCORE_FLAGS} WHERE is_outlier) AS by_zscore
        FROM view_matrix)
    WHERE by_iqr OR by_zscore"""

TRAIN_ONLY_CLEANING = f"""
    WITH split AS {sides(COMPLETE_ROWS, "floor(0.8 * n)")},
    train AS (FROM split WHERE split_name = 'train'),
    flags AS (
        SELECT *, value NOT BETWEEN lower_bound AND upper_bound AS is_outlier
        FROM {unpivot_sql("split", VIEW_COLUMNS)}
        JOIN {iqr_bounds_sql("train", VIEW_COLUMNS)} USING (column_name))
    SELECT video_id, split_name,
        bool_or(is_outlier AND column_name != '{TARGET_COLUMN}') AS feature_outlier,
        bool_or(is_outlier AND column_name = '{TARGET_COLUMN}') AS target_outlier
    FROM split JOIN flags USING (video_id) GROUP BY ALL"""

_REMAINING_ROWS_BY_PASS = [
    (n, _drop_zscore_outliers_sql(f"left_{n - 1}")) for n in _PASS_NUMBERS
]

ZSCORE_UNTIL_STABLE = f"""
    WITH left_0 AS {MATRIX},
    {each("left_{} AS MATERIALIZED {}", _REMAINING_ROWS_BY_PASS)}
    SELECT video_id, nullif(count(*), {len(_PASS_NUMBERS) + 1})::INT AS removed_in_round
    FROM ({each("SELECT video_id FROM left_{}", [0, *_PASS_NUMBERS], " UNION ALL ")})
    GROUP BY video_id"""
