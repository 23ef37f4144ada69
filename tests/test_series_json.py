"""Test parsing of raw JSON documents. The malformed bodies are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from growthcast.frames import create_local_df
from growthcast.sources.series_json import flatten_series, parse_series
from growthcast.sources.tables import FILES_SCHEMA

VALID_ELEMENT = '{"timestamp": "2024-03-05T14:00:00Z", "views": 12}'
MISTYPED_ELEMENT = (
    '{"timestamp": "2024-03-05T15:00:00Z", "likes": "n/a", "views": 1.5e1}'
)
EDGE_CASE_ELEMENTS = (
    r'7, null, [{"views": 1}], "{\"views\": 2}", "\\", {"views": "3", "likes": [4]}'
)
VALID_BODIES = [
    f'{{"data": [{VALID_ELEMENT}]}}',
    f'{{"title": "a", "title": "b\\"", "data": [{VALID_ELEMENT}, {MISTYPED_ELEMENT}], "x": {{"y": [true]}}}}',
    f'{{"data": [{EDGE_CASE_ELEMENTS}, {{"o": 1, "o": 2, "views": {{"a": 1, "a": 2}}, "likes": -0.5}}]}}',
    f'{{"data": "[{{}}]", "_mismatch": 1, "document": {{"data": [{VALID_ELEMENT}]}}}}',
    f'[{{"data": [{VALID_ELEMENT}]}}]',
]
ENVELOPE_INJECTIONS = [
    '],"x":[1',
    '],"closed":true} junk',
    "]}",
    "}",
    ',"x":1',
    ",1",
    " {}",
    "}]}",
]
FRAGMENTS = ["", *"{}[]\",:\\'0-.e \t\n\0", "NaN", "null", "//", *ENVELOPE_INJECTIONS]


@st.composite
def mutated(draw) -> str:
    body = draw(st.sampled_from(VALID_BODIES))
    for _ in range(draw(st.integers(1, 2))):
        pos = draw(st.integers(0, len(body)))
        body = (
            body[:pos]
            + draw(st.sampled_from(FRAGMENTS))
            + body[pos + draw(st.integers(0, 2)) :]
        )
    return body


def reference_parse_json(body: str) -> tuple:
    def get_number(element: object, field: str) -> float | None:
        value = element.get(field) if isinstance(element, dict) else None
        return value if isinstance(value, float) and math.isfinite(value) else None

    try:
        document = json.loads(body, parse_int=float, parse_constant=int)
    except ValueError:
        return "unreadable", []
    data = document.get("data") if isinstance(document, dict) else None
    if not isinstance(data, list) or not data:
        return "no_data", []
    return None, [
        (get_number(element, "views"), get_number(element, "likes")) for element in data
    ]


def read(documents_df) -> dict[str, tuple]:
    rows = parse_series(documents_df, ["views", "likes"]).collect()
    return {
        row.file_name: (row.problem, [r[-2:] for r in row.readings or []])
        for row in rows
    }


def test_validation_and_types_match_strict_parser(spark):
    bodies = {
        "",
        " ",
        "null",
        *VALID_BODIES,
        *(body + suffix for body in VALID_BODIES for suffix in ENVELOPE_INJECTIONS),
    }

    @settings(max_examples=3000, derandomize=True, deadline=None)
    @given(mutated())
    def collect_examples(body: str) -> None:
        bodies.add(body)

    collect_examples()
    actual = read(create_local_df(spark, zip(bodies, bodies), FILES_SCHEMA))
    assert {
        body: actual[body]
        for body in bodies
        if actual[body] != reference_parse_json(body)
    } == {}


def test_large_body_with_mistyped_value_keeps_readings(spark):
    body = f'{{"title": "LONG", "data": [{VALID_ELEMENT}, {MISTYPED_ELEMENT}, {{"note": "LONG", "views": 3}}]}}'
    documents_df = create_local_df(spark, [("large", body)], FILES_SCHEMA).selectExpr(
        "file_name",
        "replace(body, 'LONG', repeat(left(file_name, 1), 21000000)) AS body",
    )
    assert read(documents_df) == {"large": (None, [(12, None), (15, None), (3, None)])}


def test_parses_custom_and_nested_fields(spark):
    bodies = {
        "a": '{"data": [{"shares": 3, "origin": {"search": 1.5}}]}',
        "b": '{"data": [{"shares": "3", "origin": {"search": 2}}]}',
    }
    documents_df = create_local_df(spark, bodies.items(), FILES_SCHEMA)
    series_df = parse_series(documents_df, ["shares", "origin.search"])
    assert [row[-2:] for row in sorted(flatten_series(series_df).collect())] == [
        (3, 1.5),
        (None, 2),
    ]
