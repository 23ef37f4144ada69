"""Ordered row numbering within groups that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from growthcast.operators.joins import broadcast_if_small
from growthcast.workspace import materialize


def with_positions(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the group size as `width`.

    A window would sort each group in a single task. Instead, rows are range-partitioned and only
    the per-partition counts go through a window. Ties can also span partitions. Intended for
    narrow rows; `group_col` must not contain nulls.
    """
    # Materialize first: range partitioning samples in a separate pass, so ids must be stable.
    with_ids = materialize(df.withColumn("serial", monotonically_increasing_id()))
    ordered = with_ids.orderBy(group_col, *order_cols, "serial")
    id_cols = {"serial": monotonically_increasing_id(), "stretch": spark_partition_id()}
    numbered = materialize(ordered.withColumns(id_cols))

    agg_exprs = F.min("serial").alias("first"), count("*").alias("rows")
    group_window = Window.partitionBy(group_col)
    preceding_rows = F.sum("rows").over(group_window.orderBy("stretch")) - col("rows")
    partition_stats = numbered.groupBy(group_col, "stretch").agg(*agg_exprs)
    offsets = partition_stats.select(
        group_col,
        "stretch",
        (preceding_rows - col("first")).alias("shift"),
        F.sum("rows").over(group_window).alias("width"),
    )
    position = (col("serial") + col("shift")).alias("position")
    joined = numbered.join(broadcast_if_small(offsets), [group_col, "stretch"])
    return joined.select(*df.columns, position, "width")
