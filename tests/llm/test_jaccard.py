import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from growthcast.llm import components, jaccard
from growthcast.llm.incidence import ENTRY_DTYPE, build_incidence_rows
from growthcast.llm.jaccard import drop_near_duplicates, jaccard_components
from growthcast.llm.parcels import make_records
from growthcast.llm.sparse_product import Block, overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
    insert_words,
    words_of,
)


def reference_jaccard_groups(
    texts: list, ngram_size: int = 5, percent: int = 75
) -> list[tuple]:
    ngram_sets = [
        {
            tuple(words[i : i + ngram_size])
            for i in range(max(len(words) - ngram_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(ngram_sets[a]) + len(ngram_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            root_id, merged_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                root_id if label == merged_id else label for label in component_ids
            ]
    return sorted(
        zip(range(len(texts)), map(len, ngram_sets), component_ids, link_counts),
        key=repr,
    )


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def texts() -> list:
    base_text = generate_text(2, 120)
    passage = generate_text(3, 60)
    corpus = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and a new end",
        *[base_text] * 20,
        *(insert_words(base_text, ["added"] * (seed % 5), seed) for seed in range(90)),
        # Documents with a shared passage and increasing amounts of unique text.
        *(f"{passage} {generate_text(100 + size, size)}" for size in range(1, 40)),
        # Texts with identical shared n-grams: "x" has no links, "y" links only via a third text.
        *(
            f"{make_numbered_words(0, 20, 'x')} {make_numbered_words(0, 4, prefix)}"
            for prefix in "abc"
        ),
        *(
            f"{make_numbered_words(0, 20, 'y')} {make_numbered_words(0, 4, prefix)}"
            for prefix in "abc"
        ),
        make_numbered_words(0, 20, "y"),
        # A long transitive chain, then pairs exactly at and just below the threshold.
        *(make_numbered_words(start, start + 40) for start in range(0, 200, 4)),
        *(make_numbered_words(0, stop, "p") for stop in (79, 104)),
        *(make_numbered_words(0, stop, "q") for stop in (78, 104)),
    ]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_components_and_link_counts_match_brute_force(spark, texts, block_rows):
    docs = with_clashing_columns(documents(spark, texts, parts=5))
    assert collect_sorted_tuples(
        jaccard_components(docs, block_rows=block_rows)
    ) == reference_jaccard_groups(texts)


def test_disabling_link_counts_preserves_components(spark, texts):
    actual_df = jaccard_components(
        documents(spark, texts), block_rows=4, count_links=False
    )
    assert collect_sorted_tuples(actual_df) == [
        row[:3] for row in reference_jaccard_groups(texts)
    ]


def test_large_component_needs_about_one_tile_per_block_without_link_counts(
    spark, monkeypatch
):
    tile_counts = []
    original_multiply = jaccard._multiply
    monkeypatch.setattr(
        jaccard,
        "_multiply",
        lambda *args: tile_counts.append(args[1].count()) or original_multiply(*args),
    )
    near_duplicates = [
        insert_words(generate_text(0, 300), ["added"] * 3, seed) for seed in range(400)
    ]
    deduped_df = drop_near_duplicates(documents(spark, near_duplicates), block_rows=8)
    assert collect_sorted_tuples(deduped_df) == [(0, near_duplicates[0])]
    assert 40 < sum(tile_counts) < 60


def make_overlapping_texts(count: int, pool_size: int) -> list[str]:
    """Generate texts that each contain six passages sampled from a shared pool."""
    passages = [make_numbered_words(0, 20, f"p{i}-") for i in range(pool_size)]
    rng = random.Random(count)
    return [" ".join(rng.sample(passages, 6)) for _ in range(count)]


def test_tile_count_scales_linearly_when_texts_only_share_passages(spark, monkeypatch):
    tile_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(blocks, pairs, threshold):
        tile_counts.append(blocks.count() + pairs.count())
        return original_multiply(blocks, pairs, threshold)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    for count in (1500, 3000):
        actual_df = jaccard_components(
            documents(spark, make_overlapping_texts(count, count // 4)), block_rows=32
        )
        assert actual_df.filter("n_links > 0").isEmpty()
    assert (
        tile_counts[1] < 2.2 * tile_counts[0]
        and tile_counts[1] < (3000 / 32) ** 2 / 2 / 5
    )


def test_pairs_in_multiple_candidate_groups_are_counted_once(spark):
    texts = make_overlapping_texts(300, 14)
    actual_df = jaccard_components(
        documents(spark, texts), threshold=0.55, block_rows=32
    )
    assert collect_sorted_tuples(actual_df) == reference_jaccard_groups(
        texts, percent=55
    )


def test_supports_custom_ngram_size_and_threshold(spark, texts):
    actual_df = jaccard_components(documents(spark, texts), 2, 0.4, block_rows=32)
    assert collect_sorted_tuples(actual_df) == reference_jaccard_groups(texts, 2, 40)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "same text"),
        (5, "same text"),
        (None, "same text"),
        (9, "Same  text"),
        (7, None),
    ]
    docs = with_clashing_columns(create_partitioned_df(spark, rows))
    expected = [
        (5, 1, 5, 2),
        (5, 1, 5, 2),
        (7, 0, 7, 0),
        (9, 1, 5, 2),
        (None, 1, None, 0),
    ]
    assert collect_sorted_tuples(jaccard_components(docs)) == expected
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("NOT doc_id <=> 9")
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert collect_sorted_tuples(jaccard_components(documents(spark, []))) == []
    assert collect_sorted_tuples(
        jaccard_components(documents(spark, ["", " "]))
    ) == reference_jaccard_groups(["", " "])


def test_shared_passage_collapses_to_one_column_and_yields_no_candidates(spark):
    passage = make_numbered_words(0, 54)
    extended_texts = (
        f"{passage} {make_numbered_words(0, 30, f'd{i}-')}" for i in range(30)
    )
    docs = documents(spark, [passage, *extended_texts])
    rows = build_incidence_rows(docs, 5, Fraction(3, 4), "doc_id", "text").collect()
    assert {row.shared for row in rows} == {50}
    assert [(row.id, len(row.entries)) for row in rows if row.prefix] == [
        (0, ENTRY_DTYPE.itemsize)
    ]


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = rng.choice([0.01, 0.5], 1500)
    weights = rng.integers(1, 99, 1500)
    left, right = (rng.random((row_count, 1500)) < density for row_count in (90, 70))

    def to_block(matrix: np.ndarray) -> Block:
        columns = np.nonzero(matrix)[1]
        entries = make_records(ENTRY_DTYPE, column=columns, weight=weights[columns])
        return Block.from_rows(entries, matrix.sum(axis=1))

    np.testing.assert_array_equal(
        overlaps(to_block(left), to_block(right)), (left * weights) @ right.T
    )


def test_connected_components_merges_chains_and_hubs_across_tasks(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 5)
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (500, 500),
    ]
    actual_df = components.connected_components(
        create_partitioned_df(spark, edges, "a BIGINT, b BIGINT")
    )
    expected = [(n, -50) for n in range(-49, 50)] + [
        (n, 100) for n in [*range(101, 160), 999]
    ]
    assert collect_sorted_tuples(actual_df) == sorted(expected, key=repr)
