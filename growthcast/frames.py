"""Helpers for creating and partitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthcast.session import get_shuffle_partitions


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of bounds or weights. Reading it triggers no Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are too few partitions. Use before costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce to limit the task count of an aggregation whose partial results are large."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def top_n_with_rank(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with their 1-based rank in `rank_col`."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, rank)
