"""Incrementally update a stored matrix as new batches of readings arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from growthcast.frames import create_local_df
from growthcast.functions.sql import quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.matrix import (
    accepted,
    get_rejected_rows,
    build_rows_from_readings,
)
from growthcast.sources.keyed_table import KeyedTable, Reader


class StoredMatrix:
    """A table of validated rows that always matches a full rebuild from all merged readings.

    Each series' row is stored with the readings needed to recompute it. A batch recomputes only
    the series it contains, using the stored readings and the new ones. Accepted rows, rejected
    rows and retained readings share one table, so a single commit updates them atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grid: Grid = DEFAULT_GRID,
        *,
        training: bool,
        key: str = "video_id",
        key_type: str = "BIGINT",
        extend: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Open the matrix at `root`, initially empty. Fails if it was stored with a different grid.

        `extend` adds columns, such as scores, to the validated rows before they are stored.
        """
        self.key = key
        self.grid = grid
        self.training = training
        self.extend = extend
        columns = grid.value_columns if training else grid.step_columns
        value_fields = ", ".join(f"{quoted(column)} DOUBLE" for column in columns)
        schema = f"""{quoted(key)} {key_type}, reason STRING, ts BIGINT, {value_fields},
            evidence ARRAY<STRUCT<ts: BIGINT, value: DOUBLE>>"""
        extended_schema = extend and extend(create_local_df(spark, [], schema)).schema
        self.table = KeyedTable(
            spark, root, [key], extended_schema or StructType.fromDDL(schema)
        )

    def merge(self, readings: DataFrame, batch_id: str) -> None:
        """Upsert the rows of the series in a batch, quarantining any that are now invalid.

        The merge is idempotent: an already merged batch ID is skipped, and readings replayed under
        a different ID produce the same rows.
        """
        key = quoted(self.key)
        counter = quoted(self.grid.counter)

        def recompute_rows(read: Reader) -> DataFrame:
            stored_readings = read(readings).selectExpr(
                key, f"inline(evidence) AS (ts, {counter})"
            )
            all_readings = stored_readings.union(
                readings.selectExpr(key, "ts", f"double({counter})")
            )
            validated_df = build_rows_from_readings(
                all_readings,
                self.key,
                self.grid,
                training=self.training,
                with_evidence=True,
            )
            return self.extend(validated_df) if self.extend else validated_df

        self.table.update(recompute_rows, batch_id)
        self.table.expire()

    def matrix(self, only: DataFrame | None = None) -> DataFrame:
        """Return the currently valid rows, optionally restricted to the keys in `only`."""
        return accepted(self.table.read(only).drop("evidence"))

    def quarantine(self) -> DataFrame:
        """Return the key and rejection reason of each currently rejected series."""
        return get_rejected_rows(self.table.read(), self.key)
