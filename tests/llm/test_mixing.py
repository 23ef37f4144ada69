from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from growthcast.llm import mixing
from growthcast.llm.columns import hash_uniform
from growthcast.llm.mixing import SourceMixer
from growthcast.llm.source_targets import with_targets, with_weights
from growthcast.operators.joins import join_lookup
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    create_partitioned_df,
    with_clashing_columns,
    words_of,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(0)
    sources = rng.choice(
        ["a", "b", "c", "d", None], 6000, p=[0.35, 0.05, 0.4, 0.02, 0.18]
    )
    sizes = rng.lognormal(2.5, 1.2, 6000).astype(int)
    return create_partitioned_df(
        spark, [(i, "w " * sizes[i], sources[i]) for i in range(6000)], SCHEMA
    )


@pytest.fixture(scope="module")
def allocation(docs):
    return SourceMixer().allocate(docs).toPandas().set_index("doc_id").sort_index()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = ["", "B", "a10", "a2", "b", "\uffff", "🙂", None]
    rows = [[{"source": name}] for name in reversed(names)]
    weights_df = with_weights(
        create_partitioned_df(session, rows, "stratum STRUCT<source: STRING>"),
        (5, 2, 1),
    )
    assert dict(weights_df.select("stratum.*", "weight").collect()) == dict(
        zip(names, [5, 2, 1] * 3)
    )


def test_targets_match_iterative_redistribution_of_excess(spark):
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(3, 2, 300).astype(int)
    weights = rng.uniform(1, 9, 300)
    targets = weights * sizes.sum() / max(weights.sum(), 1)
    is_uncapped = weights > 0
    while (over_cap := targets > 3 * sizes).any():
        excess = (targets - 3 * sizes)[over_cap].sum()
        is_uncapped = is_uncapped & ~over_cap
        targets[over_cap] = 3 * sizes[over_cap]
        targets[is_uncapped] += (
            excess * weights[is_uncapped] / weights[is_uncapped].sum()
        )
    rows = list(zip(range(300), sizes, weights))
    targets_df = with_targets(
        create_partitioned_df(spark, rows, "id INT, source_size BIGINT, weight DOUBLE"),
        1.0,
        3,
    )
    np.testing.assert_allclose(
        [row.target for row in sorted(targets_df.collect())], targets
    )


def test_each_source_is_within_half_a_document_of_target(allocation):
    assert set(allocation.copies) == {0, 1, 2, 3}
    assert (allocation.taken == allocation.copies * allocation["size"]).all()
    for _, rows in allocation.groupby("source", dropna=False):
        assert set(rows.source_size) == {rows["size"].sum()}
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2


def test_sampling_selects_lowest_pareto_ranks(docs, allocation):
    draw = hash_uniform(col("doc_id").cast("string"), lit("mix"), lit(0))
    draws = dict(docs.select("doc_id", draw).collect())
    always_included_count = 0
    for _, rows in allocation[allocation["size"] > 0].groupby("source", dropna=False):
        sizes = rows["size"].to_numpy()
        u = rows.index.map(draws).to_numpy()
        full_copies, remainder = divmod(rows.target.iloc[0], sizes.sum())
        low, high = 0.0, 1.0
        for _ in range(60):
            scale = (low + high) / 2
            inclusion_probs = np.minimum(scale * np.sqrt(sizes), 1)
            low, high = (
                (scale, high) if inclusion_probs @ sizes < remainder else (low, scale)
            )
        order = np.argsort(u / (1 - u) * (1 - inclusion_probs) / inclusion_probs)
        sample_size = np.abs(np.append(0, sizes[order].cumsum()) - remainder).argmin()
        assert set(rows.index[rows.copies == full_copies + 1]) == set(
            rows.index[order[:sample_size]]
        )
        assert set(rows.copies) <= {full_copies, full_copies + 1}
        always_included_count += (inclusion_probs == 1).sum()
    assert always_included_count > 0


def test_mix_matches_allocation_regardless_of_partitioning(docs, allocation):
    mixed_df = SourceMixer().mix(docs.repartition(7))
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(allocation.copies)
    )
    assert "hashpartitioning" not in get_executed_plan(mixed_df)


def test_allocate_with_custom_weights_share_and_seed(docs):
    rows = SourceMixer({"a": 1, None: 3}, share=0.1, seed=1).allocate(docs).toPandas()
    shares = rows.fillna("none").groupby("source").taken.sum() / rows["size"].sum()
    assert dict(shares) == pytest.approx(
        dict(a=0.025, b=0, c=0, d=0, none=0.075), abs=0.003
    )


def test_handles_edge_case_rows(spark):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None),
        *[(50, "said twice", "small")] * 2,
        (60, None, "wordless"),
    ]
    docs = with_clashing_columns(create_partitioned_df(spark, rows, SCHEMA))
    allocated_rows = SourceMixer().allocate(docs).collect()
    expected_sizes = Counter((doc_id, len(words_of(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for row in allocated_rows) == expected_sizes
    small_source_rows = {
        (row.doc_id, row.target, row.copies)
        for row in allocated_rows
        if row.source != "odd"
    }
    assert small_source_rows == {(None, 6, 3), (50, 12, 3), (60, 0, 0)}

    mixed_df = SourceMixer().mix(docs)
    assert mixed_df.columns == docs.columns and set(
        collect_sorted_tuples(mixed_df)
    ) <= set(collect_sorted_tuples(docs))
    assert mixed_df.count() == sum(row.copies for row in allocated_rows)


def test_empty_input_returns_no_rows(spark):
    assert SourceMixer().allocate(create_partitioned_df(spark, [], SCHEMA)).count() == 0


def test_shuffle_join_fallback_produces_same_mix(docs, allocation, monkeypatch):
    shuffle_join = partial(join_lookup, broadcast_rows=1, hot_key_rows=500)
    monkeypatch.setattr(mixing, "join_lookup", shuffle_join)
    copies = Counter(row.doc_id for row in SourceMixer().mix(docs).collect())
    assert copies == Counter(dict(allocation.copies))
