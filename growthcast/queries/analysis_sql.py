"""DuckDB reference SQL for the analysis queries."""

from collections.abc import Sequence

from growthcast.queries.sql_parts import (
    GROWTH_COLUMNS,
    HOUR_COLUMNS,
    MATRIX,
    TARGET_COLUMN,
    VIEW_COLUMNS,
    MATRIX_WITH_GROWTH,
    unpivot_sql,
    each,
    iqr_flags_sql,
    removal_stats_sql,
    drop_flagged_sql,
    zscore_flags_sql,
)

_ANALYSIS_COLUMNS = [*VIEW_COLUMNS, *GROWTH_COLUMNS]
_OUTLIER_FLAGS = iqr_flags_sql(MATRIX_WITH_GROWTH, _ANALYSIS_COLUMNS)
_RANK = "(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_a))::INT AS feature_rank"

CLEANED_MATRIX = (
    f"SELECT * FROM {drop_flagged_sql(MATRIX_WITH_GROWTH, _OUTLIER_FLAGS, 'ts')}"
)


def _correlations_sql(left_cols: Sequence[str], right_cols: Sequence[str]) -> str:
    return f"""(
        WITH cleaned AS MATERIALIZED ({CLEANED_MATRIX}),
        measured AS (
            SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs,
                CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                    THEN corr(a.value, b.value) END AS correlation
            FROM {unpivot_sql("cleaned", left_cols)} a JOIN {unpivot_sql("cleaned", right_cols)} b USING (video_id)
            WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL)
        SELECT column_a, column_b, coalesce(pairs, 0) AS pair_count, correlation
        FROM (
            SELECT *, unnest({list(right_cols)}) AS column_b
            FROM (SELECT unnest({list(left_cols)}) AS column_a))
        LEFT JOIN measured USING (column_a, column_b))"""


OUTLIER_FLAGS = (
    f"SELECT video_id, column_name, is_outlier::INT AS is_outlier FROM {_OUTLIER_FLAGS}"
)

OUTLIER_SUMMARY = f"""
    SELECT name AS column_name, count(video_id) AS flagged_cells,
        count(DISTINCT video_id) AS flagged_rows,
        100 * flagged_rows / (SELECT greatest(count(*), 1) FROM view_matrix) AS flagged_percentage
    FROM (SELECT unnest({[*_ANALYSIS_COLUMNS, "all"]}) AS name)
    LEFT JOIN (SELECT video_id, unnest([column_name, 'all']) AS name FROM {_OUTLIER_FLAGS} WHERE is_outlier)
        USING (name)
    GROUP BY name"""

TARGET_STATS_BEFORE_AFTER = each(
    f"""SELECT '{{}}' AS stage, count(*) AS row_count, avg({TARGET_COLUMN}) AS target_mean,
        stddev_samp({TARGET_COLUMN}) AS target_stddev, min({TARGET_COLUMN}) AS target_min,
        max({TARGET_COLUMN}) AS target_max
    FROM {{}}""",
    [("before", MATRIX), ("after", f"({CLEANED_MATRIX})")],
    " UNION ALL ",
)

SANITIZER_COMPARISON = f"""
    WITH by_none AS {MATRIX},
    by_iqr AS {drop_flagged_sql(MATRIX, iqr_flags_sql(MATRIX, VIEW_COLUMNS), "ts")},
    by_zscore AS {drop_flagged_sql(MATRIX, zscore_flags_sql(MATRIX, VIEW_COLUMNS), "ts")},
    halfway AS {drop_flagged_sql(MATRIX, iqr_flags_sql(MATRIX, VIEW_COLUMNS, 1.5), "ts")},
    by_chain AS {drop_flagged_sql("halfway", zscore_flags_sql("halfway", VIEW_COLUMNS, 2.5), "ts")}
""" + each(
    "SELECT '{}' AS method, * FROM {}",
    [
        (method, removal_stats_sql(MATRIX, f"by_{method}"))
        for method in ("none", "iqr", "zscore", "chain")
    ],
    " UNION ALL ",
)

TARGET_CORRELATION = f"""
    SELECT column_a AS column_name, pair_count, correlation
    FROM {_correlations_sql(VIEW_COLUMNS, [TARGET_COLUMN])}"""

TOP_GROWTH_CORRELATIONS = f"""
    SELECT column_a AS column_name, correlation, {_RANK}
    FROM {_correlations_sql([*GROWTH_COLUMNS, TARGET_COLUMN], [TARGET_COLUMN])} QUALIFY feature_rank <= 16"""

FEATURE_RANKING = f"""
    SELECT column_a AS feature, correlation, {_RANK},
        coalesce(correlation > 0, false) AS is_positive, feature_rank <= 10 AS in_top_ten
    FROM {_correlations_sql([*HOUR_COLUMNS, *GROWTH_COLUMNS], [TARGET_COLUMN])}"""

CORRELATION_MATRIX = (
    f"SELECT * FROM {_correlations_sql(_ANALYSIS_COLUMNS, _ANALYSIS_COLUMNS)}"
)
