"""Map the header fields of CSV matrices to columns and grid ages."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.columns import deduplicate_names
from growthcast.workspace import materialize

# The timestamp header in legacy exports, and all known prefixes of views columns.
TIME_HEADER = "timestamp"
VIEWS_PREFIXES = ("CN.VIEWS", "views", "views_")
# Files with more distinct header fields than this are assumed to have no header row.
MAX_FIELDS = 10_000

_VIEWS_FIELD_PATTERN = re.compile(
    f"(?:{'|'.join(map(re.escape, VIEWS_PREFIXES))})(0|[1-9][0-9]*)"
)

# Ordered mapping from each matrix column to its header aliases.
Layout = dict[str, list[str]]


def age_of(field: str) -> int | None:
    """Parse the age from a views header field, or return None for any other field."""
    match = _VIEWS_FIELD_PATTERN.fullmatch(field)
    return int(match[1]) if match else None


def views_field_aliases(age: int) -> list[str]:
    """Return all known header names for the views column at `age`."""
    return [f"{prefix}{age}" for prefix in VIEWS_PREFIXES]


def column_names(header: Iterable[str | None]) -> list[str]:
    """Return a unique column name per header field, normalizing views to `views_<age>`."""
    fields = (field or "unnamed" for field in header)
    return deduplicate_names(
        f if age_of(f) is None else DEFAULT_GRID.column(age_of(f)) for f in fields
    )


def build_export_layout(grid: Grid | None, fields: Iterable[str] = ()) -> Layout:
    """Build a layout of ts, then views by age, with all other fields before the last views column.

    Grid ages are included even without a matching field. Conflicting names get a suffix.
    """
    fields = [
        field for field in dict.fromkeys(fields) if field not in ("", TIME_HEADER)
    ]
    ages = sorted({*map(age_of, fields), *(grid.ages if grid else ())} - {None})
    views_columns = [
        ((grid or DEFAULT_GRID).column(age), views_field_aliases(age)) for age in ages
    ]
    extra_fields = [field for field in fields if age_of(field) is None]
    names = deduplicate_names(
        extra_fields, ["file_name", "row_id", "ts", *dict(views_columns)]
    )
    extra_columns = [(name, [field]) for name, field in zip(names, extra_fields)]
    return dict(
        [
            ("ts", [TIME_HEADER]),
            *views_columns[:-1],
            *extra_columns,
            *views_columns[-1:],
        ]
    )


@dataclass(frozen=True)
class Headers:
    """Header statistics: the total file count and the file count per field, in column order."""

    files: int
    are_equal: bool
    has_underscored_files: bool
    fields: Mapping[str, int]

    @classmethod
    def of(cls, headers: DataFrame) -> "Headers":
        """Summarize rows of file_name and `header`. Only distinct fields are collected."""
        headers = materialize(headers)
        summary_exprs = (
            "count(*)",
            "min(header) <=> max(header)",
            "count_if(file_name RLIKE '(^|/)_') > 0",
        )
        fields = headers.selectExpr(
            "posexplode(array_distinct(header)) AS (place, name)"
        )
        field_counts = fields.groupBy("name").agg(
            F.min("place").alias("place"), count("*").alias("n")
        )
        rows = field_counts.select("place", "name", "n").limit(MAX_FIELDS + 1).collect()
        if len(rows) > MAX_FIELDS:
            raise ValueError(
                f"The first lines hold over {MAX_FIELDS} names; are they headers?"
            )
        return cls(
            *headers.selectExpr(*summary_exprs).first(),
            {name: n for _, name, n in sorted(rows)},
        )

    @property
    def usable(self) -> list[str]:
        """Fields common to all files, plus all views fields, since a short series may lack some."""
        return [
            f
            for f, n in self.fields.items()
            if n == self.files or age_of(f) is not None
        ]

    @property
    def partial(self) -> list[str]:
        """Extra fields that some files lack. As features, they would invalidate those files' rows."""
        return sorted(self.fields.keys() - {*self.usable, "", TIME_HEADER})
