"""Parse raw JSON documents, one per series: `{"data": [{"timestamp": "...", "views": 1200}, ...]}`.

The input is rows of file_name and body, from a table or from `read_folder`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from growthcast.functions.free_form_times import parse_free_form
from growthcast.functions.sql import finite_or_null, quoted, text
from growthcast.functions.times import parse_epoch
from growthcast.operators.columns import require_columns

_MAX_JSON_LENGTH = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_MAX_JSON_LENGTH}', 'maxNumLen', '{_MAX_JSON_LENGTH}', 'maxNestingDepth', '{_MAX_JSON_LENGTH}',
    'columnNameOfCorruptRecord', '_mismatch')"""

# Spark's parser ignores content after the first JSON value, so each body is wrapped in an envelope.
# A malformed body could close one envelope early, but not both: a body that is valid in both is
# exactly one JSON value.
_OBJECT_ENVELOPE_SQL = """concat('{"document":', body, '}')"""
_ARRAY_ENVELOPE_SQL = """concat('{"document":[', body, ']}')"""

# A number in a string field is parsed as its digits, so 20240305 could be mistaken for a date.
# Appending an exponent prevents this without changing the value.
_DATE_LIKE_NUMBER_PATTERN = r'"timestamp"\s*:\s*\d{8,14}+(?![\d.eE])'


def _from_json_sql(json_expr: str, schema: str) -> str:
    """Build SQL to parse JSON with `schema`. A type mismatch nulls the affected field."""
    return f"from_json({json_expr}, {text(schema)}, {_STRICT_JSON_OPTIONS})"


def _is_well_formed_sql(envelope: str) -> str:
    """Build SQL to validate JSON syntax. With no fields to convert, only syntax errors fail."""
    return f"{_from_json_sql(envelope, '_mismatch STRING')}._mismatch IS NULL"


def _build_struct_fields(paths: Sequence[str]) -> str:
    """Build struct field DDL for the numeric fields at `paths`. Dots denote nested objects."""
    nested: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        nested.setdefault(head, []).extend([rest] if rest else [])
    return ", ".join(
        f"{quoted(head)}: "
        + (f"STRUCT<{_build_struct_fields(rest)}>" if rest else "DOUBLE")
        for head, rest in nested.items()
    )


def _parse_each_element_sql(element_type: str) -> str:
    """Build SQL to extract a valid body's data elements as strings and parse each separately."""
    # A string element loses its quotes here and could be mistaken for an object, so first replace
    # all quotes inside strings with apostrophes.
    body = r"replace(body, r'\\', r'\u005c')"
    for escaped_quote in (r"\"", r"\u0022"):
        body = rf"replace({body}, r'{escaped_quote}', r'\u0027')"
    raw_elements = f"{_from_json_sql(body, 'data ARRAY<STRING>')}.data"
    return f"transform({raw_elements}, element -> {_from_json_sql('element', element_type)})"


def _parse_elements(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return file_name, problem and elements (each one's raw timestamp and numeric fields).

    Nearly all documents match the declared schema. Only the rest are reparsed element by element,
    so that a type mismatch in one value doesn't affect the others.
    """
    element_type = f"STRUCT<timestamp: STRING, {_build_struct_fields(fields)}>"
    parsed = _from_json_sql(
        _OBJECT_ENVELOPE_SQL,
        f"document STRUCT<data: ARRAY<{element_type}>>, _mismatch STRING",
    )
    matches_schema = "typed._mismatch IS NULL"
    is_json = f"""body IS NOT NULL
        AND ({matches_schema} OR {_is_well_formed_sql(_OBJECT_ENVELOPE_SQL)}) AND {_is_well_formed_sql(_ARRAY_ENVELOPE_SQL)}"""
    elements = f"IF({matches_schema}, typed.document.data, {_parse_each_element_sql(element_type)})"
    return (
        documents.selectExpr("file_name", "body", f"{parsed} AS typed")
        # Use a generator to block filter pushdown, which would parse the JSON a second time.
        .selectExpr(
            "file_name",
            f"inline(array(({is_json} AS is_json, {elements} AS elements)))",
        ).selectExpr(
            "file_name",
            """CASE
                WHEN NOT is_json THEN 'unreadable'
                WHEN elements IS NULL OR size(elements) = 0 THEN 'no_data'
            END AS problem""",
            "IF(is_json, elements, NULL) AS elements",
        )
    )


def parse_series(
    documents: DataFrame,
    fields: Sequence[str] = ("views",),
    free_form_times: bool = False,
    day_first: bool = False,
) -> DataFrame:
    """Parse each document into one row of file_name, problem and readings.

    problem is `unreadable` for invalid JSON, `no_data` for JSON without a non-empty data array,
    and null otherwise. readings lists, in file order, each element's raw timestamp, its ts in
    epoch seconds and the selected numeric `fields`. Unparseable values are null.

    With `free_form_times`, timestamps in neither of the two standard formats fall back to
    `parse_free_form`, where `day_first` resolves ambiguous dates such as 03/05/2024.
    """
    require_columns(documents, ["file_name", "body"])
    if not fields:
        raise ValueError("Choose at least one value field")
    epoch = parse_epoch("e.timestamp")
    if free_form_times:
        epoch = f"coalesce({epoch}, {parse_free_form('e.timestamp', day_first)})"
        normalized_body = (
            f"regexp_replace(body, r'{_DATE_LIKE_NUMBER_PATTERN}', '$0e0') AS body"
        )
        documents = documents.selectExpr("file_name", normalized_body)
    value_exprs = (
        finite_or_null(".".join(["e", *map(quoted, field.split("."))]))
        for field in fields
    )
    values = ", ".join(
        f"{expr} AS {quoted(field)}" for expr, field in zip(value_exprs, fields)
    )
    reading = f"struct(e.timestamp AS timestamp, {epoch} AS ts, {values})"
    return _parse_elements(documents, fields).selectExpr(
        "file_name", "problem", f"transform(elements, e -> {reading}) AS readings"
    )


def flatten_series(series: DataFrame) -> DataFrame:
    """Explode `parse_series` output to one row per reading, with 0-based reading_no in file order."""
    exploded_df = series.selectExpr(
        "file_name", "posexplode_outer(readings) AS (reading_no, reading)"
    )
    return exploded_df.filter("reading_no IS NOT NULL").select(
        "file_name", "reading_no", "reading.*"
    )
