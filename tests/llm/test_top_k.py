import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthcast.llm import norm_buckets, queries, top_k
from growthcast.llm.norm_buckets import Vectors, search_tile
from growthcast.llm.top_k import top_inner_products
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    collect_sorted_tuples,
    create_partitioned_df,
    with_clashing_columns,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
INTEGER_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def reference_top_k(query_rows: list, candidate_rows: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, i, float(-score) + 0.0) for rank, (score, i) in ranked
        ]
    return sorted(results, key=repr)


def make_vectors(values: np.ndarray) -> Vectors:
    return Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))


def test_multi_tile_search_with_varied_norms_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    values = np.round(rng.normal(size=(900, 6)) * rng.lognormal(2, 1, (900, 1)))
    values[::3], values[7] = values[0], 0
    rows = list(enumerate(values.tolist()))
    df = with_clashing_columns(create_partitioned_df(spark, rows, SCHEMA))
    result_df = top_inner_products(df.filter("vec_id % 7 = 0"), df, 5, tile_cells=300)
    assert collect_sorted_tuples(result_df) == reference_top_k(rows[::7], rows, 5)
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(1, 5),
    st.sampled_from([1, 3, 500]),
    st.integers(1, 7),
)
def test_pruning_preserves_exact_top_k(seed, dim, max_abs, k):
    values = (
        np.random.default_rng(seed)
        .integers(-max_abs, max_abs + 1, (300, dim))
        .astype(float)
    )
    result = search_tile(
        make_vectors(values[:40]), np.full(40, -np.inf), make_vectors(values), k, False
    )
    expected = np.argsort(-(values[:40] @ values.T), axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(result.ids, expected)


def test_norm_and_coordinate_pruning_both_reduce_inner_product_count(monkeypatch):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(20_000, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def count_products(values: np.ndarray) -> int:
        thresholds = np.full(1, -np.inf)
        return search_tile(
            make_vectors(values[:1]), thresholds, make_vectors(values), 5, True
        ).products

    assert count_products(directions) < 2_000
    monkeypatch.setattr(norm_buckets, "_NARROW_CONE", 1.0)
    assert count_products(directions) > 19_000
    assert count_products(directions * rng.lognormal(0, 1, (20_000, 1))) < 200


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, -1.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = create_partitioned_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0]], SCHEMA
    )
    expected = reference_top_k(valid_rows, [*valid_rows, valid_rows[0]], 9)
    assert collect_sorted_tuples(top_inner_products(df, df, 9)) == expected


def test_empty_queries_or_candidates_return_no_rows(spark):
    nonempty_df = create_partitioned_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = create_partitioned_df(spark, [], SCHEMA)
    assert top_inner_products(nonempty_df, empty_df, 3).count() == 0
    assert top_inner_products(empty_df, nonempty_df, 3).count() == 0


def test_nearest_embeddings_floors_components_and_skips_invalid_vectors(
    spark, tmp_path
):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.999, 0.5]),
        (2, [math.nan, 1.0]),
        (50, [math.inf, 1.0]),
    ]
    df = create_partitioned_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_tuples(queries.nearest_embeddings(spark, tmp_path)) == [
        (0, 1, 1, 256 * 255 - 128)
    ]


def test_integer_scores_are_exact_and_raise_on_int64_overflow(spark):
    def find_nearest(query: list, candidates: list, k: int) -> list[tuple]:
        input_dfs = (
            create_partitioned_df(spark, rows, INTEGER_SCHEMA)
            for rows in ([(-1, query)], list(enumerate(candidates)))
        )
        return [
            tuple(row[2:])
            for row in sorted(top_inner_products(*input_dfs, k).collect())
        ]

    candidates = [
        [2**31, 0],
        [2**31, 1],
        [2**31, 3],
        [0, 2**62 + 2],
        [1, 1],
        [-(2**62), 0],
    ]
    expected = [
        (2, 2**62 + 3),
        (3, 2**62 + 2),
        (1, 2**62 + 1),
        (0, 2**62),
        (4, 2**31 + 1),
    ]
    assert find_nearest([2**31, 1], candidates, 5) == expected
    with pytest.raises(Exception, match="overflows"):
        find_nearest([2**31, 1], candidates, 6)


@pytest.mark.parametrize("seed", range(10))
def test_pruning_preserves_integer_top_k_beyond_float64_precision(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(-2, 3, (200, 3)) * 2**29 + rng.integers(-1, 2, (200, 3))
    vectors = make_vectors(values.astype(float))._replace(values=values)
    result = search_tile(
        vectors.take(slice(30)), np.full(30, -np.inf), vectors, 4, False
    )
    products = values[:30] @ values.T
    np.testing.assert_array_equal(
        result.ids, np.argsort(-products, axis=1, kind="stable")[:, :4]
    )
    assert (
        result.scores.tolist() == np.take_along_axis(products, result.ids, 1).tolist()
    )


def test_pruning_reduces_inner_product_count_for_batched_queries():
    directions = np.random.default_rng(1).normal(size=(20_000, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    thresholds = np.full(500, -np.inf)
    result = search_tile(
        make_vectors(directions[:500]), thresholds, make_vectors(directions), 5, False
    )
    assert result.products < 0.1 * 500 * 20_000
    np.testing.assert_array_equal(
        result.ids, np.argsort(-(directions[:500] @ directions.T))[:, :5]
    )


def test_high_dimensional_vector_widens_only_its_own_tile(spark, monkeypatch):
    layouts = []
    original_tile_layout = top_k._tile_layout
    monkeypatch.setattr(
        top_k,
        "_tile_layout",
        lambda *args: layouts.append(original_tile_layout(*args)) or layouts[0],
    )
    rows = [
        (0, [1.0] * 200_000),
        *((i, [i % 7 - 3.0, i % 11 - 5.0]) for i in range(1, 3000)),
    ]
    df = create_partitioned_df(spark, rows, SCHEMA)
    result_df = top_inner_products(df.filter("vec_id % 50 = 0"), df, 3)
    assert collect_sorted_tuples(result_df) == reference_top_k(rows[::50], rows, 3)
    assert [row.width for row in layouts[0].collect() if row.width > 2] == [200_000]
