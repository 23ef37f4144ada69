"""DuckDB SQL for the queries on raw files."""

from growthcast.queries.sql_parts import (
    HOUR_OFFSETS,
    MATRIX,
    WEEK_SEC,
    each,
    matrix_rows_sql,
)

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"(\d{{4}}-\d\d-\d\d)[T ]({_TIME_PATTERN})(?:\.\d+)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?"
_MONTH_NAME_TIMESTAMP_PATTERN = rf"[A-Z][a-z][a-z] \d\d? \d{{4}} {_TIME_PATTERN}"
_JSON_NUMBER_TEMPLATE = (
    "CASE WHEN json_type(element, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN (element ->> '$.{0}')::DOUBLE END AS {0}"
)

_DOCUMENTS = """(
    SELECT file_name, coalesce(json_valid(body), false) AS is_json,
        json_extract(CASE WHEN is_json THEN body ELSE '{}' END, '$.data[*]') AS elements
    FROM series_files)"""

FILE_READINGS = f"""(
    SELECT file_name, reading_no::INT AS reading_no, "timestamp",
        (CASE
            WHEN regexp_full_match("timestamp", '{_ISO_TIMESTAMP_PATTERN}') THEN
                epoch(try_strptime(iso.day || iso.clock, '%Y-%m-%d%H:%M:%S'))
                - coalesce(try_cast(iso.sign || iso.hours AS INT) * 3600
                    + try_cast(iso.sign || iso.minutes AS INT) * 60, 0)
            WHEN regexp_full_match("timestamp", '{_MONTH_NAME_TIMESTAMP_PATTERN}') THEN
                epoch(try_strptime("timestamp", '%b %d %Y %H:%M:%S'))
        END)::BIGINT AS ts,
        {each(_JSON_NUMBER_TEMPLATE, ["views", "likes", "comments"])}
    FROM (
        SELECT *, element ->> '$.timestamp' AS "timestamp",
            regexp_extract("timestamp", '^{_ISO_TIMESTAMP_PATTERN}$', ['day', 'clock', 'sign', 'hours', 'minutes'])
                AS iso
        FROM (
            SELECT file_name, unnest(range(len(elements))) AS reading_no,
                unnest(elements) AS element
            FROM {_DOCUMENTS})))"""

FILE_TRAINING_ROWS = matrix_rows_sql(FILE_READINGS, "file_name", HOUR_OFFSETS, WEEK_SEC)

FILE_INFERENCE_ROWS = matrix_rows_sql(FILE_READINGS, "file_name", HOUR_OFFSETS, None)

READ_SERIES_JSON = (
    f"SELECT file_name, reading_no, ts, views, likes, comments FROM {FILE_READINGS}"
)

PARSE_EPOCH = f'SELECT file_name, reading_no, "timestamp", ts FROM {FILE_READINGS}'

REJECTED_SERIES = f"""
    SELECT file_name, mode, CASE
        WHEN NOT is_json THEN 'unreadable'
        WHEN count(reading_no) = 0 THEN 'no_data'
        WHEN count(ts) < count(*) THEN 'bad_timestamp'
        WHEN bool_or(in_scope AND views IS NULL) THEN 'missing_views'
        WHEN count(DISTINCT ts) FILTER (in_scope) < 2 THEN 'too_few_points'
    END AS reason
    FROM (
        SELECT *, mode = 'inference' OR ts < min(ts) OVER (PARTITION BY file_name) + {WEEK_SEC}
            AS in_scope
        FROM (
            SELECT file_name, is_json, unnest(['training', 'inference']) AS mode FROM {_DOCUMENTS})
        LEFT JOIN {FILE_READINGS} USING (file_name))
    GROUP BY file_name, mode, is_json HAVING reason IS NOT NULL"""

# One row per export with its data lines and header. Views column names are normalised to views_N.
EXPORTS = r"""(
    SELECT file_name, lines[2:] AS data, [
        regexp_replace(name, '^(?:CN\.VIEWS|views_?)(\d+)$', 'views_\1')
        FOR name IN string_split(coalesce(lines[1], ''), ';')] AS header
    FROM (
        SELECT file_name,
            [line FOR line IN string_split_regex(coalesce(body, ''), '\r?\n') IF line != '']
                AS lines
        FROM matrix_exports))"""

MATRIX_EXPORT_CHECK = f"""
    SELECT file_name,
        list_contains(header, 'timestamp') AS has_timestamp,
        list_contains(header, 'views_{WEEK_SEC}') AS has_target,
        header[-1] = 'views_{WEEK_SEC}' AS target_is_last,
        len([hour FOR hour IN {HOUR_OFFSETS} IF list_contains(header, 'views_' || hour)])::INT
            AS hour_columns,
        len(data) AS data_lines,
        len([line FOR line IN data IF len(string_split(line, ';')) != len(header)]) AS ragged_lines
    FROM {EXPORTS}"""

WRITE_MATRIX_CSV = f"SELECT * FROM {MATRIX}"
