"""Schema and column helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Salting spreads the rows of one group across at most this many tasks.
_NUM_SALTS = 4096


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def hash_salt(column: str) -> Column:
    return pmod(xxhash64(column), lit(_NUM_SALTS)).cast("smallint")


def with_group_minimum(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Return each row's key and value, plus the minimum value for that key as column `name`.

    Handles arbitrarily skewed keys: minima are partially aggregated before the shuffle, then
    replicated only to the salts present in each group. `df` is scanned twice.
    """
    salted = df.select(key, value, hash_salt(value).alias("salt"))
    minima = salted.groupBy(key).agg(
        F.min(value).alias(name), collect_set("salt").alias("salts")
    )
    salted_minima = minima.select(key, name, explode("salts").alias("salt"))
    return salted.join(salted_minima, [key, "salt"]).drop("salt")


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, **aggs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, dropping rows with a null key.

    Hot keys are salted on `salt_col`, as in `with_group_minimum`.
    """
    salt = unique_column_name(df, "salt")
    salted = df.withColumn(salt, hash_salt(salt_col))
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    groups = salted.groupBy(key).agg(*agg_exprs, collect_set(salt).alias(salt))
    return salted.join(groups.withColumn(salt, explode(salt)), [key, salt]).drop(salt)
