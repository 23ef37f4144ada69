"""Internal aliases for user-supplied columns, so that features can have arbitrary names.

Splitting, fitting and scoring add their own columns, such as split_name, label and predicted, and
MLlib mishandles names containing dots or quotes, so user-supplied names are aliased first.
Library-generated names (counters at an age offset, time features, and derivatives of either) are
preserved because they cannot collide with internal columns. Custom regressors may use them by name.
"""

import re
from collections.abc import Iterable, Sequence

from growthcast.operators.columns import deduplicate_names
from growthcast.operators.enrichers import CALENDAR_COLUMNS

_TIME_FEATURES = "|".join([*CALENDAR_COLUMNS, "raw_timestamp"])
_GENERATED_NAME_PATTERN = re.compile(
    rf"(?:derivative_)?(?:[a-z]+_[0-9]+|{_TIME_FEATURES})"
)


def internal_column_names(
    columns: Sequence[str], beside: Iterable[str] = ()
) -> list[str]:
    """Return an internal name for each column, avoiding collisions with the names in `beside`."""
    aliases = (
        name if _GENERATED_NAME_PATTERN.fullmatch(name) else f"_input{i}"
        for i, name in enumerate(columns)
    )
    return deduplicate_names(aliases, beside)
