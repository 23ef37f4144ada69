"""Test interpolation with hand-computed values, a brute-force reference and generated series."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthcast import Grid
from growthcast.frames import create_local_df
from growthcast.operators.points import BLOCK_SEC
from growthcast.operators.resample import (
    resample_at,
    resample_by_age,
    resample_by_calendar,
)
from growthcast.queries import series
from tests import brute_force
from tests.made_up import AGES, DAY, WEEK, build_tables, videos


def make_readings_df(spark, points):
    return create_local_df(
        spark, [(1, *p) for p in points], "video_id INT, ts BIGINT, views DOUBLE"
    )


def resample_values_at(spark, points, times, method):
    requests_df = create_local_df(
        spark, [(1, ts) for ts in times], "video_id INT, ts BIGINT"
    )
    resampled_df = resample_at(
        make_readings_df(spark, points), requests_df, method=method
    )
    return [row.views for row in resampled_df.orderBy("ts").collect()]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("linear", [-100, 50, 80, 150, 250]),
        ("slinear", [-100, 50, 80, 150, 250]),
        ("nearest", [0, 0, 100, 100, 200]),
        ("nearest-up", [0, 100, 100, 200, 200]),
        ("zero", [0, 0, 0, 100, 200]),
        ("quadratic", [-133.333, 54.167, 82.667, 166.667, 200]),
        ("cubic", [None] * 5),
    ],
)
def test_interpolation_matches_hand_computed_values(spark, method, expected):
    values = resample_values_at(
        spark, [(0, 0), (10, 100), (30, 200)], [-10, 5, 8, 20, 40], method
    )
    assert values == pytest.approx(expected, abs=1e-3)


def test_cubic_spline_reproduces_cubic_polynomial(spark):
    points = [(x, x**3) for x in (0, 1, 2, 4, 7)]
    assert resample_values_at(spark, points, [-2, 3, 8], "cubic") == pytest.approx(
        [-8, 27, 512]
    )


def test_unknown_method_raises(spark):
    with pytest.raises(ValueError, match="Unknown method"):
        resample_by_age(make_readings_df(spark, []), method="quintic")


@pytest.mark.parametrize(
    ("query", "degree"), [(series.resample_quadratic, 2), (series.resample_cubic, 3)]
)
def test_splines_match_dense_solver(spark, tmp_path, query, degree):
    sample_videos = dict(list(videos().items())[-40:])
    snapshots = build_tables()["view_snapshots"].filter(
        pc.field("video_id") >= min(sample_videos)
    )
    pq.write_table(snapshots, tmp_path / "view_snapshots.parquet")
    expected = {}
    for video_id, readings in sample_videos.items():
        points = brute_force.to_points(readings)
        if len(points) > degree:
            start, end, spline = (
                points[0][0],
                points[-1][0],
                brute_force.fit_spline(points, degree),
            )
            ages = [age for age in AGES if start + age < end or age == WEEK]
            expected |= {
                (video_id, age, start + age): spline(start + age) for age in ages
            }
    rows = query(spark, str(tmp_path)).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row.views for row in rows} == pytest.approx(
        expected, rel=1e-11, abs=1e-5
    )


_GAPS = st.sampled_from([1, 977, DAY, BLOCK_SEC - 1, BLOCK_SEC, 3 * BLOCK_SEC])


@pytest.mark.parametrize(("method", "degree"), [("quadratic", 2), ("cubic", 3)])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_GAPS, st.integers(0, 10**6)), min_size=4, max_size=25))
def test_splines_are_exact_across_time_blocks(spark, method, degree, steps):
    points, current_ts = [], -2 * BLOCK_SEC
    for gap, value in steps:
        current_ts += gap
        points.append((current_ts, value))
    times = sorted({ts + offset for ts, _ in points for offset in (-DAY, 0, 400)})
    expected = list(map(brute_force.fit_spline(points, degree), times))
    tolerance = 1e-9 * max(map(abs, expected))
    assert resample_values_at(spark, points, times, method) == pytest.approx(
        expected, abs=tolerance
    )


def test_grid_can_span_multiple_time_blocks(spark):
    grid = Grid(steps=5, step_sec=BLOCK_SEC, target_sec=9 * BLOCK_SEC)
    linear_df = make_readings_df(
        spark, [(day * DAY, 2 * day) for day in (0, 3, 50, 51, 200, 300)]
    )
    values = {
        row.offset_sec: row.views
        for row in resample_by_age(linear_df, grid=grid).collect()
    }
    assert values == {age: 2 * age / DAY for age in [*grid.offsets, grid.target_sec]}


def test_calendar_grid_supports_custom_step_and_method(spark):
    readings_df = make_readings_df(spark, [(-15, 1), (10, 2), (31, 3)])
    rows = (
        resample_by_calendar(readings_df, step_sec=10, method="hold")
        .orderBy("ts")
        .collect()
    )
    assert [(row.ts, row.views) for row in rows] == [
        (-10, 1),
        (0, 1),
        (10, 2),
        (20, 2),
        (30, 2),
    ]


@pytest.mark.parametrize("choice", [{"steps": 0}, {"step_sec": 0}, {"target_sec": DAY}])
def test_invalid_grid_raises(choice):
    with pytest.raises(ValueError):
        Grid(**choice)
