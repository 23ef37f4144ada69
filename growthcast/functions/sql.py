"""SQL string builders for literals and null-safe arithmetic."""

import math
from collections.abc import Iterable, Sequence


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def pushdown_barrier(value: str) -> str:
    """Wrap a select expression to block predicate pushdown, so that it is evaluated only once.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it. This
    repeats expensive work, and planning takes exponential time for a value built from dozens of
    derived columns. Filters on a generator's output are not pushed down, so a single-row `explode`
    acts as a barrier.
    """
    return f"explode(array({value}))"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def over(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {order_by} {frame})"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percentage(part: str, total: str) -> str:
    """Return `part` as a percentage (0 to 100) of `total`, or 0 if the total is zero."""
    return ratio_or_zero(f"100D * ({part})", total)


def _join_balanced(operator: str, terms: list[str]) -> str:
    """Join terms as a balanced tree, which keeps wide expressions shallow for the analyzer."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_join_balanced(operator, terms[:mid])} {operator} {_join_balanced(operator, terms[mid:])})"


def all_of(conditions: Iterable[str]) -> str:
    return _join_balanced("AND", list(conditions) or ["true"])


def any_of(conditions: Iterable[str]) -> str:
    return _join_balanced("OR", list(conditions) or ["false"])


def sum_of(terms: Iterable[str]) -> str:
    return _join_balanced("+", list(terms) or ["0"])
