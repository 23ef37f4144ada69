"""DuckDB SQL for the end-to-end jobs that do not train a model."""

from growthcast.queries.series_sql import TRAINING_MATRIX
from growthcast.queries.sql_parts import (
    NUMERIC_COLUMNS,
    iqr_flags_sql,
    drop_flagged_sql,
)

CLEAN_TRAINING_MATRIX = f"""
    WITH built AS MATERIALIZED ({TRAINING_MATRIX})
    SELECT * FROM {drop_flagged_sql("built", iqr_flags_sql("built", NUMERIC_COLUMNS))}"""
