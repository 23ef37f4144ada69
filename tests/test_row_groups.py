"""Test lookups with too many keys to push down as a scan filter."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from growthcast.sources import key_buckets, row_groups
from growthcast.sources.key_buckets import LISTED_KEYS, BucketSizing
from growthcast.sources.keyed_table import KeyedTable
from tests.compare import get_executed_plan

SMALL_SIZING = BucketSizing(bucket_rows=300, group_rows=4)
VALUE_EXPRS = [
    "nullif(id % 3, 0) / 7 AS ratio",
    "timestamp_seconds(id * 10000000) AS moment",
    "IF(id % 5 = 0, NULL, array(named_struct('ts', id, 'value', double(NULL)))) AS evidence",
]


def stored(
    df, base_dir, keys: list[str], sizing: BucketSizing = SMALL_SIZING
) -> KeyedTable:
    table = KeyedTable(
        df.sparkSession, f"{base_dir}/it's here", keys, df.schema, sizing=sizing
    )
    table.upsert(df, "all")
    return table


def uses_arrow_fetch(df) -> bool:
    return "MapInArrow" in get_executed_plan(df)


@pytest.fixture
def nothing_listed(monkeypatch):
    monkeypatch.setattr(key_buckets, "LISTED_KEYS", 0)


def test_large_sparse_lookup_avoids_file_scan(spark, tmp_path):
    df = spark.range(1_200_000).selectExpr("id", "-id AS value")
    keys = range(7, 1_200_000, 20)
    table = stored(df, tmp_path, ["id"], BucketSizing(group_rows=8))
    result_df = table.read(only=spark.range(keys.start, keys.stop, keys.step))
    assert (
        len(keys) > LISTED_KEYS
        and uses_arrow_fetch(result_df)
        and "FileScan" not in get_executed_plan(result_df)
    )
    assert sorted(result_df.collect()) == [(key, -key) for key in keys]

    parquet_file = pq.ParquetFile(next(tmp_path.rglob("*.parquet")))
    file_keys = parquet_file.read(["id"])["id"].to_pylist()
    matching_keys = [key for key in file_keys if key in keys]
    expected_groups = sorted(
        {index // 8 for index, key in enumerate(file_keys) if key in keys}
    )
    assert (
        row_groups.prune_row_groups(parquet_file.metadata, "id", matching_keys)
        == expected_groups
    )


@pytest.mark.parametrize(
    "keys",
    [
        {"code": "int(id) - 500"},
        {"code": "concat(get(array('', 'Z', 'é', '￮', '😀'), int(id % 5)), id)"},
        {"code": "concat(repeat('long', 2000), id)"},
        {"model": "string(id DIV 4)", "day": "date_from_unix_date(int(id % 4))"},
    ],
    ids=["negative", "unicode", "too long for a range", "two columns"],
)
def test_arrow_fetch_matches_semi_join_across_versions(
    spark, tmp_path, nothing_listed, keys
):
    def make_df(ids_df, *value_exprs: str):
        return ids_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in keys.items()), *value_exprs
        )

    table = stored(
        make_df(spark.range(1000), *VALUE_EXPRS, "0 AS turn"), tmp_path, list(keys)
    )
    table.upsert(make_df(spark.range(0, 1200, 2), *VALUE_EXPRS, "1 AS turn"), "later")
    keys_df = make_df(
        spark.range(0, 1400, 61).selectExpr(
            "explode(array(id, id, id + 1, NULL)) AS id"
        )
    )
    result_df = table.read(only=keys_df)
    expected_df = table.read().join(keys_df, list(keys), "left_semi")
    assert uses_arrow_fetch(result_df) and not expected_df.isEmpty()
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_keys_in_empty_buckets_return_no_rows(spark, tmp_path, nothing_listed):
    table = stored(
        spark.range(20), tmp_path, ["id"], BucketSizing(bucket_rows=1, group_rows=1)
    )
    result_df = table.read(only=spark.range(18, 28))
    assert uses_arrow_fetch(result_df) and sorted(result_df.collect()) == [(18,), (19,)]


def test_dense_keys_and_unknown_file_systems_fall_back_to_scan(
    spark, tmp_path, nothing_listed, monkeypatch
):
    table = stored(spark.range(1000), tmp_path, ["id"])
    dense_df = table.read(only=spark.range(900))
    monkeypatch.setattr(row_groups, "to_uri", lambda *_: "unknown://store/table")
    sparse_df = table.read(only=spark.range(3))
    assert not uses_arrow_fetch(dense_df) and not uses_arrow_fetch(sparse_df)
    assert (dense_df.count(), sparse_df.count()) == (900, 3)


def test_row_groups_without_statistics_are_not_pruned(tmp_path):
    path = tmp_path / "plain.parquet"
    pq.write_table(
        pa.table({"id": range(6)}), path, row_group_size=2, write_statistics=False
    )
    assert row_groups.prune_row_groups(pq.read_metadata(path), "id", [3]) == [0, 1, 2]
