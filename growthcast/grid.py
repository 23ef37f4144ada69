"""The resampling grid: the ages at which a series is sampled, and the resulting matrix columns."""

from collections.abc import Iterable
from dataclasses import dataclass

HOUR_SEC = 3600
DAY_SEC = 24 * HOUR_SEC
WEEK_SEC = 7 * DAY_SEC


@dataclass(frozen=True)
class Grid:
    """A grid of `steps` sample ages spaced `step_sec` apart, with forecast horizon `target_sec`.

    Ages are seconds since a series' first reading. These settings fully determine the matrix
    columns, so the schema never depends on the data. Use `at_ages` for irregular spacing, in which
    case `uneven` holds the ages and `step_sec` is the first of them.
    """

    steps: int = 24
    step_sec: int = HOUR_SEC
    target_sec: int = WEEK_SEC
    counter: str = "views"
    uneven: tuple[int, ...] = ()

    @classmethod
    def at_ages(
        cls, offsets: Iterable[int], target_sec: int = WEEK_SEC, counter: str = "views"
    ) -> "Grid":
        """Create a grid with a step at each of the given ages."""
        ages = tuple(sorted(set(offsets)))
        is_uniform = all(
            age == step * ages[0] for step, age in enumerate(ages, start=1)
        )
        return cls(
            len(ages),
            min(ages, default=0),
            target_sec,
            counter,
            () if is_uniform else ages,
        )

    def __post_init__(self) -> None:
        object.__setattr__(self, "uneven", tuple(sorted(set(self.uneven))))
        if self.uneven and (self.steps, self.step_sec) != (
            len(self.uneven),
            self.uneven[0],
        ):
            raise ValueError("Make a grid of uneven steps with Grid.at_ages")
        if self.steps < 1 or self.step_sec < 1:
            raise ValueError("A grid needs at least one step of at least one second")
        if self.target_sec <= self.span_sec:
            raise ValueError("The target must lie after the final step")

    @property
    def span_sec(self) -> int:
        """The age of the final step."""
        return self.uneven[-1] if self.uneven else self.steps * self.step_sec

    @property
    def offsets(self) -> list[int]:
        """The age of each step."""
        return list(
            self.uneven or range(self.step_sec, self.span_sec + 1, self.step_sec)
        )

    @property
    def ages(self) -> list[int]:
        """The step ages followed by the target age."""
        return [*self.offsets, self.target_sec]

    def column(self, offset: int) -> str:
        """Return the name of the matrix column for the counter value at the given age."""
        return f"{self.counter}_{offset}"

    @property
    def step_columns(self) -> list[str]:
        return [self.column(offset) for offset in self.offsets]

    @property
    def target_column(self) -> str:
        return self.column(self.target_sec)

    @property
    def value_columns(self) -> list[str]:
        """The step columns followed by the target column."""
        return [*self.step_columns, self.target_column]


DEFAULT_GRID = Grid()
