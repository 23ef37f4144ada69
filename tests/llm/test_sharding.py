import math
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash

from growthcast.llm import queries
from growthcast.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    create_partitioned_df,
    with_clashing_columns,
)


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    layouts = {
        "base": [1, 2, 5],
        "grown": [1, 2, 5, 2],
        "heavier": [3, 2, 5],
        "less": [1, 0, 5],
    }
    shard_cols = (
        shard_for_key("id", weights).alias(name) for name, weights in layouts.items()
    )
    rows = spark.range(40_000).select(*shard_cols).toPandas()
    for name, weights in layouts.items():
        shares = np.bincount(rows[name]) / len(rows)
        np.testing.assert_allclose(shares, np.divide(weights, sum(weights)), atol=0.01)
    assert set(rows.grown[rows.grown != rows.base]) == {3}
    assert set(rows.heavier[rows.heavier != rows.base]) == {0}
    assert set(rows.base[rows.less != rows.base]) == {1}


def test_slots_are_independent_of_partitioning_with_hot_key(spark):
    results = []
    for num_partitions in (2, 13):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        skewed_df = session.range(0, 3000, 1, num_partitions).selectExpr(
            "id", "IF(id % 3 = 0, 0, id) AS host"
        )
        results.append(assign_shards(skewed_df, [1] * 4, key_col="host", id_col="id"))
    assert collect_sorted_tuples(results[0]) == collect_sorted_tuples(results[1])
    assignments = results[0].toPandas()
    assert_contiguous_slots(assignments)
    assert assignments.groupby("host").shard.nunique().max() == 1


def test_handles_null_ids_duplicates_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        create_partitioned_df(spark, [(None, "a"), (None, None), (1, "b"), (1, "b")])
    )
    sharded_df = assign_shards(
        docs.selectExpr("*", "'old' AS shard", "-1 AS slot"), [1, 1]
    )
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs)
    assert_contiguous_slots(sharded_df.toPandas())
    assert assign_shards(documents(spark, []), [1, 1]).count() == 0


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        shard_for_key("id", weights)


def test_write_shards_preserves_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, list("abcdefghijklmnop")), [1, 1, 1])
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_task=2)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_tuples(
        written_df.select(*sharded_df.columns)
    ) == collect_sorted_tuples(sharded_df)


def test_document_shards_computes_metadata_without_python_udfs(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_shards(spark, tmp_path)
    assignments = result_df.toPandas().sort_values("doc_id")
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert list(assignments["size"]) == [len(text) + 1 for text in encoded]
    assert list(assignments.text_crc32) == [zlib.crc32(text) for text in encoded]
    assert (
        (assignments.grown_shard == assignments.shard) | (assignments.grown_shard == 16)
    ).all()
    assert_contiguous_slots(assignments)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_executed_plan(result_df)
    )


def test_shards_and_slots_match_rendezvous_hashing_reference(spark):
    def hash_to_uniform(*values: str | int) -> float:
        """Hash values to (0, 1). As in Spark, each hash seeds the next, starting from seed 42."""
        seed = 42
        for value in values:
            data = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(4, "little")
            )
            seed = xxhash.xxh64_intdigest(data, seed)
        return ((seed >> 12) + 0.5) / 2**52

    weights, shards = [1, 0, 2.5, 4], [[], [], [], []]
    for key in sorted(range(500), key=lambda key: hash_to_uniform(7, str(key))):
        scores = [
            weight / -math.log(hash_to_uniform(str(key), shard, 7))
            for shard, weight in enumerate(weights)
        ]
        shards[scores.index(max(scores))].append(key)
    expected = [
        (key, shard, slot)
        for shard, keys in enumerate(shards)
        for slot, key in enumerate(keys)
    ]
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), weights, seed=7)
    assert sorted(sharded_df.collect()) == sorted(expected)
