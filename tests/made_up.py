"""Small synthetic test tables that mix realistic videos with edge-case rows."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOUR, DAY, WEEK = 3600, 86400, 604800
AGES = [*range(HOUR, DAY + 1, HOUR), WEEK]
VIEW_COLUMNS = [f"views_{age}" for age in AGES]
START_TS = 1_704_067_200
NAN, INF = math.nan, math.inf

# A reading is (epoch seconds, views), and either may be None.
Series = list[tuple[float | None, int | None]]


def to_datetime(seconds: float | None) -> datetime | None:
    return (
        None
        if seconds is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(0, seconds)
    )


def _make_growth_curve(rng: random.Random):
    """Return a function mapping video age to views along a saturating curve with slight noise."""
    max_views = rng.lognormvariate(18.0, 0.6)
    time_constant = rng.uniform(20, 40) * HOUR
    return (
        lambda age: max_views
        * (1 - math.exp(-age / time_constant))
        * rng.uniform(0.995, 1.005)
    )


def _make_readings(rng: random.Random, start_ts: float, days: int) -> Series:
    views_at = _make_growth_curve(rng)
    age = 0.0
    readings = []
    while age < days * DAY:
        readings.append((round(start_ts + age, 3), int(views_at(age))))
        age += rng.uniform(0.5, 1.5) * (HOUR if age < 30 * HOUR else days * HOUR)
    return readings


@cache
def videos() -> dict[int, Series]:
    """Return the shuffled readings of each video, keyed by video ID."""
    rng = random.Random(7)

    def from_ages(*readings) -> Series:
        return [
            (None if age is None else START_TS + age, views) for age, views in readings
        ]

    typical = [
        _make_readings(rng, START_TS + rng.uniform(0, 60 * DAY), 9) for _ in range(150)
    ]
    edge_cases = [
        _make_readings(rng, START_TS, 200),
        _make_readings(rng, -3 * DAY - 0.5, 9),
        typical[0] + typical[0],
        from_ages((0, 5)),
        from_ages((0.2, 5), (0.7, 9)),
        from_ages((0, 0), (HOUR, 50)),
        from_ages((0, 0), (HOUR + 1, 50)),
        from_ages((0, 0), (2 * HOUR, 100), (4 * HOUR, 50), (DAY, 900)),
        from_ages((0, 0), (DAY, 864), (6 * DAY, 5184), (WEEK, 9999)),
        from_ages((0, 0), (WEEK, 70)),
        from_ages((0, 0), (HOUR, -(10**8)), (2 * HOUR, 10**8), (3 * HOUR, 10**8)),
        from_ages((0, 0), (1800, 10), (40 * DAY, 99), (90 * DAY, 120), (91 * DAY, 7)),
        from_ages((0, 1), (100, 7), (100.5, 3), (100.9, 12), (3 * DAY, 40)),
        from_ages((0, 1), (100, 7), (100.5, None), (3 * DAY, 40)),
        from_ages((0, None), (100, 7), (2 * DAY, 30), (3 * DAY, 40)),
        from_ages((0, 1), (2 * DAY, 30), (WEEK, None), (8 * DAY, 40)),
        from_ages((0, 1), (2 * HOUR, 30), (9 * DAY, None)),
        from_ages((0, 1), (None, 7), (2 * DAY, 30), (3 * DAY, 40)),
        from_ages((None, None)),
        from_ages((0, None), (3 * DAY, None)),
    ]
    return {
        i: rng.sample(series, len(series))
        for i, series in enumerate(typical + edge_cases, start=1)
    }


def document(series: Series, indent: int | None = None) -> str:
    """Serialize a series as a JSON document."""
    data = [
        {"timestamp": t and to_datetime(t).isoformat(), "views": views}
        for t, views in series
    ]
    return json.dumps({"data": data}, indent=indent)


# Synthetic file contents that are deliberately malformed or unusual.
_EDGE_CASE_BODIES = [
    None,
    "",
    "  \n",
    "<html>Too many requests</html>",
    '{"data": [{"timestamp": "2024-01-01T00:00:00Z", "vi',
    '{"data": []} trailing',
    '{"data": []}',
    '{"data": null}',
    '{"data": {"timestamp": "2024-01-01T00:00:00Z", "views": 1}}',
    '{"error": {"code": 403}}',
    '[{"data": [{"timestamp": "2024-01-01T00:00:00Z", "views": 1}]}]',
    "17",
    "null",
    '{"data": [null, 3, "text", [], {}]}',
    '{"data": [{"timestamp": 1704067200, "views": 1}, {"Timestamp": "2024-01-01 00:00:00"}]}',
    '{"data": [{"timestamp": "2024-02-30T00:00:00Z", "views": 1, "likes": true}]}',
    '{"data": [{"timestamp": "2024-01-01 00:00:00", "views": "12", "likes": 2.5e1},'
    ' {"timestamp": "Jan 2 2024 00:00:00", "views": 30, "comments": {"count": 1}}]}',
    '{"title": "Ünïcode ☃", "data": [{"timestamp": "Mar 5 2024 14:00:00", "views": 1,'
    ' "origin": {"views": 99}}, {"timestamp": "2024-03-07T17:00:00.250-03:30", "views": 500}]}',
]


def files() -> dict[str, str | None]:
    """Return the contents of each raw file, keyed by file name."""
    bodies = [
        document(series, i % 3 or None) for i, series in videos().items()
    ] + _EDGE_CASE_BODIES
    return {
        f"{'_-aA'[i % 4]}{i // 4}_hourly.json": body for i, body in enumerate(bodies)
    }


def matrix_rows() -> list[list]:
    """Return one row per archived video: video_id, ts and the 25 view counts."""
    rng = random.Random(11)
    rows = []
    for video_id in rng.sample(range(1, 5000), 700):
        ts = (
            1_680_000_000
            if video_id % 9 == 0
            else rng.randrange(1_640_000_000, 1_690_000_000)
        )
        rows.append([video_id, ts, *map(_make_growth_curve(rng), AGES)])
    for row, value in zip(
        rows, [NAN, INF, -INF, None, -1.0, -500.0, 0.0, 100.0, 101.0]
    ):
        row[rng.randrange(6, 26)] = value
    for row in rows[10:25]:
        hours_observed = rng.randrange(4, 24)
        row[2 + hours_observed : 26] = [None] * (24 - hours_observed)
    rows[25][2:] = [0.0] * 25
    rows[26][2:] = [value * 8 for value in rows[26][2:]]
    rows[27][1:] = rows[28][1:]
    rows[29][2] = 150.0
    rows[30][26], rows[31][26], rows[32][26] = None, NAN, 70_000_000.0
    rows[33][1], rows[34][1], rows[35][1] = 3600, -DAY - 1, 10**15
    return rows


# Synthetic legacy CSV exports.
EXPORTS = {
    "out_1.csv": "timestamp;CN.VIEWS3600;CN.VIEWS7200;CN.VIEWS604800\n1634660608.0;1.5;2;3\n",
    "out_2.csv": "\r\nviews604800;timestamp;views3600\r\n9;-0.5;4.71165E+06\r\n\r\n9;1e30;+.5\r\n",
    "out_3.csv": "timestamp;views_3600_DERIV;views_3600;views3600\n5;6;7;8\n5;6;7;8\n5\n1;2;3;4;5",
    "out_4.csv": (
        "Timestamp;views_3600;views_03600;views_7200\ninf;n/a;1;1234567,5\n1; 2;3;1e999\n;;;"
    ),
    "out_5.csv": "timestamp;views_604800",
    "out_6.csv": "",
    "out_7.csv": None,
}

MARCH_5_TS = 1_709_647_200  # 2024-03-05 14:00:00 UTC
# Synthetic timestamps in the formats other collectors use, mapped to their epoch seconds.
FREE_FORM_TIMES = {
    "Tue, 05 Mar 2024 14:00:00 GMT": MARCH_5_TS,
    "Tue, 05 Mar 2024 09:00:09 -0500": MARCH_5_TS + 9,
    "Tue Mar  5 14:00:09 UTC 2024": MARCH_5_TS + 9,
    "Tue Mar 05 2024 17:00:00 GMT+0300 (Moscow Standard Time)": MARCH_5_TS,
    "  FRIDAY,  MARCH 5TH, 2024 AT 2:00 PM ": MARCH_5_TS,
    "March 5th, 2024 at 2 pm": MARCH_5_TS,
    "5th March 2024, 2 p.m.": MARCH_5_TS,
    "2pm on the 1st of March 2024": MARCH_5_TS - 4 * DAY,
    "5 mar 2024 14:00 EST": MARCH_5_TS,
    "05-Mar-24 14:00:00 CEST": MARCH_5_TS,
    "2024-03-05 14:00 XYZ": MARCH_5_TS,
    "2:00 p.m. March 5 2024": MARCH_5_TS,
    "14:00 UTC March 5 2024": MARCH_5_TS,
    "14:00 MAR 5 2024": MARCH_5_TS,
    "17:00:09 +0300 2024-03-05": MARCH_5_TS + 9,
    "March 5, 2024 - 14:00": MARCH_5_TS,
    "5Mar2024 14:00": MARCH_5_TS,
    "Mar 5 9 AM -05 2024": MARCH_5_TS,
    "Mar 5 14:00:09,2024": MARCH_5_TS + 9,
    "2024-03-05 14:00:09,250": MARCH_5_TS + 9,
    "2024-03-05T14": MARCH_5_TS,
    "2 PM 20240305": MARCH_5_TS,
    "20240305": MARCH_5_TS - 14 * HOUR,
    "03/05/2024 14:00": MARCH_5_TS,
    "3/5/2024, 2:00:09 PM": MARCH_5_TS + 9,
    "03/05/2024 07:30 PM +05:30": MARCH_5_TS,
    "03-05-2024 12:00 AM": MARCH_5_TS - 14 * HOUR,
    "03-05-2024 12:00 PM": MARCH_5_TS - 2 * HOUR,
    "25.03.2024 14:00:00": MARCH_5_TS + 20 * DAY,
    "2024/03/05 17:00:00 +0300": MARCH_5_TS,
    "2024/3/5 4:00:00": MARCH_5_TS - 10 * HOUR,
    "2024-03-05 16:00:00.750000+02": MARCH_5_TS,
    "2024-03-05t14:00z": MARCH_5_TS,
    "2024-03-05": MARCH_5_TS - 14 * HOUR,
    "20240305T140000Z": MARCH_5_TS,
    "20240305140009": MARCH_5_TS + 9,
} | dict.fromkeys(
    [
        *(
            None,
            "",
            "soon",
            "14:00",
            "March 2024",
            "Mar 5 14:00",
            "1709647200",
            "1|2|3|4",
        ),
        *(
            "Feb 30 2024",
            "13/13/2024",
            "3/5/2024 14:60",
            "3/5/2024 24:00",
            "3/5/2024 14:00 pm",
        ),
        *(
            "3/5/202",
            "Smarch 5 2024",
            "5 March 2 PM",
            "March 2024 2 PM",
            "3/5/2024 14:00:60",
        ),
        *(
            "3/5/2024 14:00 +25:00",
            "3/5/2024 14:00 15:00",
            "20241305",
            20240305,
            20240305.5,
            True,
        ),
    ]
)


def _snapshot_rows(rng: random.Random) -> list[tuple]:
    def maybe_null(value: int | None, keep_probability: float) -> int | None:
        return value if rng.random() < keep_probability else None

    return [
        (
            video_id,
            to_datetime(seconds),
            views,
            maybe_null((views or 0) // 30, 0.8),
            maybe_null((views or 0) // 400, video_id % 3 / 10),
            to_datetime((seconds or START_TS) + rng.choice([1, 1, 1, 45 * DAY])),
        )
        for video_id, series in videos().items()
        for seconds, views in series
    ]


def _request_rows(rng: random.Random) -> list[tuple]:
    requests = [
        (None, START_TS),
        (1, None),
        (99_999, START_TS),
        (1, START_TS),
        (1, START_TS),
    ]
    for video_id, series in videos().items():
        times = [seconds for seconds, _ in series if seconds is not None] or [START_TS]
        lookup_times = [
            min(times),
            max(times),
            rng.choice(times),
            min(times) - 99 * DAY,
        ]
        lookup_times += [rng.uniform(min(times), max(times)) for _ in range(3)] + [
            max(times) + 50 * DAY
        ]
        requests += [(video_id, seconds) for seconds in lookup_times]
    return [
        (i, video_id, to_datetime(seconds))
        for i, (video_id, seconds) in enumerate(requests)
    ]


def _forecast_rows(rng: random.Random) -> list[tuple]:
    entries = [
        (1, "single", "test", 5.0, 7.0),
        *[(i, "perfect", "test", 9e6, 9e6) for i in (1, 2)],
        *[(i, "constant", "test", 9e6, 1e6 * i) for i in (1, 2, 3)],
        *[(i, "on edges", "test", 0.1 * i, 0.0) for i in range(21)],
        (1, "useless", "test", None, 1.0),
        (1, "kernel", "Test", 1.0, 2.0),
    ]
    models = ["boosted_leaf", "boosted_sampled", "kernel", "Kernel", "kernel ", "ridge"]
    for _ in range(900):
        actual = rng.choice([None, 0.0, NAN] + [float(rng.randrange(10**8))] * 30)
        error = rng.choice([1e6, -5e6, 1e7, rng.gauss(0, 6e6), rng.gauss(0, 6e6)])
        predicted = rng.choice([None, NAN, INF] + [(actual or 0.0) + error] * 30)
        split_name = rng.choice(["train", "test"])
        entries.append(
            (rng.randrange(80), rng.choice(models), split_name, actual, predicted)
        )
    times = [
        START_TS + day * DAY + second for day in range(3) for second in (-0.5, 0, HOUR)
    ]
    return [
        (
            i,
            video_id,
            model,
            split_name,
            to_datetime(rng.choice(times)),
            actual,
            predicted,
        )
        for i, (video_id, model, split_name, actual, predicted) in enumerate(entries)
    ]


def _score_rows(rng: random.Random) -> list[tuple]:
    scores = [
        ("no hits", False, 0.95),
        ("no misses", True, 0.1),
        ("useless", None, 0.5),
    ]
    for _ in range(600):
        edge_value = rng.choice(
            [None, NAN, INF, 0.0, 0.5, 0.55, 0.6, 0.65, 0.7, 0.9, 1.0]
        )
        probability = rng.choice([edge_value, rng.random(), rng.random()])
        is_hit = rng.choice([None] + [rng.random() < (probability or 0)] * 20)
        scores.append(
            (rng.choice(["weighted", "weighted", "Weighted"]), is_hit, probability)
        )
    return [(i, i % 50, *score) for i, score in enumerate(scores)]


def build_tables() -> dict[str, pa.Table]:
    rng = random.Random(3)
    int64 = pa.int64()
    float64 = pa.float64()
    string = pa.string()
    timestamp = pa.timestamp("us", "UTC")

    def make_table(rows, **column_types: pa.DataType) -> pa.Table:
        return pa.table(
            [list(column) for column in zip(*rows)], schema=pa.schema(column_types)
        )

    return {
        "view_snapshots": make_table(
            _snapshot_rows(rng),
            video_id=int64,
            observed_at=timestamp,
            views=int64,
            likes=int64,
            comments=int64,
            received_at=timestamp,
        ),
        "lookup_requests": make_table(
            _request_rows(rng), request_id=int64, video_id=int64, wanted_at=timestamp
        ),
        "series_files": make_table(
            [(name, to_datetime(START_TS), body) for name, body in files().items()],
            file_name=string,
            modified_at=timestamp,
            body=string,
        ),
        "imported_files": make_table(
            [
                (1, json.dumps({"data": [{"timestamp": t} for t in FREE_FORM_TIMES]})),
                (2, None),
            ],
            file_id=int64,
            body=string,
        ),
        "view_matrix": make_table(
            matrix_rows(),
            video_id=int64,
            ts=int64,
            **dict.fromkeys(VIEW_COLUMNS, float64),
        ),
        "matrix_exports": make_table(EXPORTS.items(), file_name=string, body=string),
        "forecast_log": make_table(
            _forecast_rows(rng),
            forecast_id=int64,
            video_id=int64,
            model_name=string,
            split_name=string,
            scored_at=timestamp,
            actual=float64,
            predicted=float64,
        ),
        "hit_scores": make_table(
            _score_rows(rng),
            score_id=int64,
            video_id=int64,
            model_name=string,
            is_hit=pa.bool_(),
            probability=float64,
        ),
    }


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write all tables to a folder as Parquet and return its path."""
    for name, table in build_tables().items():
        pq.write_table(table[:0] if empty else table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, bodies: dict[str, str | None]) -> str:
    """Write text files to a folder and return a glob pattern matching everything in it."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in bodies.items():
        (folder / name).write_bytes((body or "").encode())
    return f"{folder}/*"
