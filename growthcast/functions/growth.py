"""Growth rates between two values of a counter."""

from growthcast.functions.sql import double

# Growth from a base at or below this value is treated as noise and reported as 0.
MIN_BASE = 100.0
# Bounds for clipped growth rates.
MIN_GROWTH = -10.0
MAX_GROWTH = 100.0


def guarded_growth(previous: str, current: str, min_base: float = MIN_BASE) -> str:
    """Compute relative growth: 0 if the base is small or null, and null if only `current` is null."""
    return f"IF({previous} > {double(min_base)}, (double({current}) - {previous}) / {previous}, 0D)"


def clipped_growth(
    previous: str,
    current: str,
    min_base: float = MIN_BASE,
    min_growth: float = MIN_GROWTH,
    max_growth: float = MAX_GROWTH,
) -> str:
    """Clip `guarded_growth` to [min_growth, max_growth]. Growth is 0 if either value is null."""
    growth = f"coalesce({guarded_growth(previous, current, min_base)}, 0D)"
    return f"least(greatest({growth}, {double(min_growth)}), {double(max_growth)})"


def smoothed_growth(previous: str, current: str) -> str:
    """Compute growth relative to `previous + 1`, to avoid dividing by a zero count."""
    return f"try_divide({current} - {previous}, {previous} + 1D)"
