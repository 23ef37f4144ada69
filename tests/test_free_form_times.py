"""Round-trip parsing tests for every combination of date format, time format, zone and order."""

import random
from datetime import UTC, datetime, timedelta
from itertools import product

from growthcast.frames import create_local_df
from growthcast.functions.free_form_times import parse_free_form
from tests.made_up import HOUR, MARCH_5_TS

# "|" marks where the time can be inserted within the date.
DATE_FORMATS = [
    *("%B %-d,| %Y", "%b %d| %Y", "%-d| %B %Y", "%-dth of %b| %Y", "%A, %b. %-dst| %Y"),
    *(
        "%d-%b-%Y",
        "%-d%b%Y",
        "%Y%m%d",
        "%Y-%m-%d",
        "%Y/%-m/%-d",
        "%Y.%m.%d",
        "%-m/%-d/%Y",
    ),
    *("%m-%d-%Y", "Mon %m.%d.%Y", "%Y| %b %d"),
]
# Maps each time format to its precision in seconds.
TIME_FORMATS = {
    **{"%H:%M:%S": 1, "%-H:%M:%S.75": 1, "%I:%M:%S %p": 1, "%H:%M": 60, "%-I:%M%p": 60},
    **{"%-I %p": HOUR, "%-I:%M dotted": 60, "%-Idotted": HOUR},
}
ZONE_OFFSETS = {
    **{
        "": 0,
        " Z": 0,
        " UTC": 0,
        " EST": 0,
        " AEDT": 0,
        "+02": 2 * HOUR,
        " -0500": -5 * HOUR,
    },
    **{" +05:30": 5.5 * HOUR, "-03:30": -3.5 * HOUR},
}
DATE_TIME_SEPARATORS = [" ", ",  ", " at ", " - "]


def parse_to_epoch_seconds(spark, texts, **options) -> dict:
    df = create_local_df(spark, zip(texts), "time STRING")
    return dict(df.selectExpr("time", parse_free_form("time", **options)).collect())


def test_parses_time_before_inside_or_after_date(spark):
    rng, expected = random.Random(0), {}
    for date_fmt, time_fmt, zone, position in product(
        DATE_FORMATS, TIME_FORMATS, ZONE_OFFSETS, ("before", "inside", "after")
    ):
        local_dt = datetime(1960, 1, 1, tzinfo=UTC) + timedelta(
            0, rng.randrange(3 * 10**9)
        )
        apply_case = rng.choice([str, str.lower, str.upper])
        head, _, tail = apply_case(local_dt.strftime(date_fmt)).partition("|")
        time_text = local_dt.strftime(time_fmt).replace(
            "dotted", f"{'ap'[local_dt.hour > 11]}.m."
        )
        zoned_time = apply_case(time_text) + zone
        separator = apply_case(rng.choice(DATE_TIME_SEPARATORS))
        text = {
            "before": f"{zoned_time} {head}{tail}",
            "inside": f"{head}{separator}{zoned_time}{tail}",
            "after": f" {head}{tail}{rng.choice([separator, 'T'])}{zoned_time} ",
        }[position]
        expected[text] = (
            local_dt.timestamp() // TIME_FORMATS[time_fmt] * TIME_FORMATS[time_fmt]
            - ZONE_OFFSETS[zone]
        )
    actual = parse_to_epoch_seconds(spark, expected)
    assert [text for text in expected if actual[text] != expected[text]] == []


def test_named_zones_are_applied_when_enabled(spark):
    expected = {
        "5 mar 2024 09:00 EST": MARCH_5_TS,
        "05-Mar-24 16:00:00 CEST": MARCH_5_TS,
        "9 am est March 5 2024": MARCH_5_TS,
        "Mar 5 2024 14:00": MARCH_5_TS,
        "2024-03-05 14:00 XYZ": None,
    }
    assert parse_to_epoch_seconds(spark, expected, named_zones=True) == expected
