"""Held-out folds and bounded samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from growthcast.llm.texts import text_or_empty


def is_held_out(id_col: str, num_folds: int) -> Column:
    """Return true for null ids and for one id in `num_folds`, chosen by the CRC-32 of the id string."""
    checksum = crc32(col(id_col).cast("string").cast("binary"))
    return coalesce(checksum % num_folds == 0, lit(True))


def clean_labels(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Return one 0/1 `label` per `id`, dropping nulls and other values. Conflicts resolve to 1."""
    typed = labels.select(col(id_col).cast("bigint"), col(label_col).cast("int"))
    valid = typed.toDF("id", "label").filter("id IS NOT NULL AND label IN (0, 1)")
    return valid.groupBy("id").agg(F.max("label").alias("label"))


def sample_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most `limit` training labels by a seeded hash of the id, which is added as `draw`."""
    return (
        labels.withColumn("draw", xxhash64("id", lit(seed)))
        .orderBy("draw")
        .limit(limit)
    )


def join_texts(
    sampled_labels: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Join `text` onto the result of `sample_labels`, whose limit keeps it small enough to broadcast."""
    texts = docs.select(
        col(id_col).cast("bigint"), make_valid_utf8(text_or_empty(text_col))
    )
    return texts.toDF("id", "text").join(broadcast(sampled_labels), "id")
