"""Epoch seconds from timestamps written in any common human format, as a native expression.

The text is tidied, and the clock is cut out with its zone from wherever it stands. What remains
must be the three parts of a date, whose shapes tell their order.
"""

from growthcast.functions.sql import let, text
from growthcast.grid import HOUR_SEC

# Hours ahead of UTC: no zone, UTC's own names, those of RFC 2822, and some other unambiguous ones.
_ZONE_OFFSET_HOURS = {
    **dict.fromkeys(["", "z", "ut", "utc", "gmt"], 0),
    **{
        "est": -5,
        "edt": -4,
        "cst": -6,
        "cdt": -5,
        "mst": -7,
        "mdt": -6,
        "pst": -8,
        "pdt": -7,
    },
    **{
        "cet": 1,
        "cest": 2,
        "eet": 2,
        "eest": 3,
        "msk": 3,
        "jst": 9,
        "nst": -3.5,
        "ndt": -2.5,
    },
}
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_MONTHS = {
    form: n for n, name in enumerate(_MONTH_NAMES, 1) for form in (name, name[:3])
}
_MONTHS["sept"] = 9

_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = (
    rf"(?:(?<![a-z])(?:{_WEEKDAY}|at|of|on|the)|(?<=\d)(?:st|nd|rd|th))(?![a-z])\.?"
)
# Rewrites, in order: filler words and remarks, fractions of a second, commas, and compact dates.
_NORMALIZATION_RULES = (
    (rf"(?i){_FILLER}|\([a-z ]+\)", " "),
    (r"(?i)(:\d\d:\d\d|t\d{6})\.\d+|(\d{4}.*:\d\d:\d\d|t\d{6}),\d+", "$1$2"),
    (r"[\s,]+", " "),
    (r"(?<![\d:+-])(\d{4})(\d\d)(\d\d)(?=(?:\d{4}|\d{6})?(?!\d))", "$1-$2-$3 "),
)
# A number starts a clock if a colon or a half of the day follows it, or an ISO date precedes it.
_TIME_START = r"(?<![\d:])(?:(?=\d\d?(?::\d| ?[ap]\.?m))|(?<=\d{4}-\d\d-\d\d[ t]{1,3}))"
_TIME = r"(\d\d?)(?::?(\d\d)(?::?(\d\d))?)?(?![\d:]) ?(?:([ap])\.?m\.?)?"
_ZONE_NAME = rf"(?-i:[A-Z]{{1,5}})|{'|'.join(filter(None, _ZONE_OFFSET_HOURS))}"
_ZONE = rf"(?: ?(?!(?:{'|'.join(_MONTHS)})(?![a-z]))({_ZONE_NAME})(?![a-z]))?"
_OFFSET = r"(?: ?([+-])(\d\d?)(?::?(\d\d))?(?![\d:]))?"
_DATETIME_PATTERN = (
    rf"(?is)\A(?:(.*?)(?:(?<![a-z])t ?)?{_TIME_START}{_TIME}{_ZONE}{_OFFSET})?(.*)\z"
)
# The eight parts of the clock and its zone, and then all the other text.
_TIME_FIRST_REPLACEMENT = "$2|$3|$4|$5|$6|$7|$8|$9|$1 $10"
_DATE_PART = r"\d+|[a-z]+|[^-/. ]"


def _map_lookup(key: str, table: dict[str, float]) -> str:
    entries = ", ".join(f"{text(name)}, {value}" for name, value in table.items())
    return f"try_element_at(map({entries}), {key})"


def _try_cast_int(part: str) -> str:
    return f"try_cast({part} AS INT)"


def _order_date_parts(parts: str, day_first: bool) -> str:
    """SQL for the three parts of a date in this order; null for any other number of parts."""
    a, b, c = (f"{parts}[{i}]" for i in range(3))
    is_day_first = (
        f"{_try_cast_int(b)} <= 12" if day_first else f"{_try_cast_int(a)} > 12"
    )
    return f"""CASE
        WHEN size({parts}) != 3 THEN NULL
        WHEN {a} >= 'a' THEN IF(length({b}) = 4, array({b}, {a}, {c}), array({c}, {a}, {b}))
        WHEN {c} >= 'a' THEN IF(length({a}) = 4, array({a}, {c}, {b}), array({b}, {c}, {a}))
        WHEN length({a}) = 4 THEN {parts}
        WHEN {b} >= 'a' OR {is_day_first} THEN array({c}, {b}, {a})
        ELSE array({c}, {a}, {b})
    END"""


def parse_free_form(
    value: str, day_first: bool = False, named_zones: bool = False
) -> str:
    """Epoch seconds of text that names a year, month and day; otherwise null.

    A clock, with any zone after it, may stand before, inside or after the date; none is midnight.
    Case, padding and weekdays are ignored. 03/05/2024 is in March, or with `day_first` in May,
    unless only the other order can be a date. A year of two digits lies from 1969 to 2068.

    An offset like +03:00 applies. Zone names are ambiguous, so all of them mean UTC, as no zone
    does. With `named_zones`, well-known ones such as EST apply too, and any other gives null.
    """
    tidied = value
    for pattern, replacement in (
        *_NORMALIZATION_RULES,
        (_DATETIME_PATTERN, _TIME_FIRST_REPLACEMENT),
    ):
        tidied = f"regexp_replace({tidied}, r'{pattern}', '{replacement}')"
    parts = rf"split(lower({tidied}), r'\|', 9)"
    *clock, half, zone, sign, zone_hours, zone_minutes, rest = (
        f"parts[{i}]" for i in range(9)
    )

    date_parts = f"regexp_extract_all({rest}, r'{_DATE_PART}', 0)"
    year_month_day = let(
        "date_parts", date_parts, _order_date_parts("date_parts", day_first)
    )
    year, month, day = (_try_cast_int(f"ymd[{i}]") for i in range(3))
    year = f"decode(length(ymd[0]), 4, nullif({year}, 0), 2, 1969 + pmod({year} - 69, 100))"
    month = f"coalesce({_map_lookup('ymd[1]', _MONTHS)}, {month})"

    hours, minutes, seconds, zone_hours, zone_minutes = (
        f"int(concat('0', {part}))" for part in (*clock, zone_hours, zone_minutes)
    )
    hours = f"""CASE
        WHEN greatest({seconds}, {zone_minutes}) > 59 OR {zone_hours} > 23 THEN NULL
        WHEN {half} = '' THEN {hours}
        WHEN {hours} <= 12 THEN {hours} % 12 + IF({half} = 'p', 12, 0)
    END"""
    offset = (
        f"IF({sign} = '-', -1, 1) * ({zone_hours} * {HOUR_SEC} + {zone_minutes} * 60)"
    )
    by_name = (
        f"int({_map_lookup(zone, _ZONE_OFFSET_HOURS)} * {HOUR_SEC})"
        if named_zones
        else "0"
    )
    ahead = f"IF({sign} = '', {by_name}, {offset})"
    moment = f"try_make_timestamp({year}, {month}, {day}, {hours}, {minutes}, {seconds}, 'UTC')"
    return let(
        "parts", parts, let("ymd", year_month_day, f"unix_seconds({moment}) - {ahead}")
    )
