"""Test the Merkle manifest against an in-memory reference tree. All texts are synthetic."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, sha2, spark_partition_id

from growthcast.llm.manifest import (
    EMPTY_ROOT,
    MerkleLayout,
    Manifest,
    proof_digest,
    root_from_proof,
)
from growthcast.llm.midstates import MerkleTile, compute_root
from growthcast.llm.positions import with_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    create_partitioned_df,
    with_clashing_columns,
)

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
# Sizes near powers of the fan-out, and partition keys that sort differently in UTF-8 and UTF-16.
PARTITION_SIZES = {
    None: 3,
    "": 1,
    "de": 8,
    "en": 65,
    "es": 9,
    "fr": 64,
    "Z": 2,
    "～": 1,
    "🙂": 1,
    "é": 17,
}


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def merkle_root_and_proof(
    nodes: list[str], index: int, fan_out: int
) -> tuple[str, list[tuple]]:
    """Return the Merkle root of `nodes` and the inclusion proof for the node at `index`."""
    proof = []
    while len(nodes) > 1:
        start = index - index % fan_out
        proof.append(
            ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + fan_out]))
        )
        nodes = [
            sha256_hex(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)
        ]
        index //= fan_out
    return nodes[0], proof


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    partitions = [
        list(partition)
        for _, partition in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    leaves = [list(map(leaf_of, partition)) for partition in partitions]
    subroots = [merkle_root_and_proof(partition, 0, fan_out)[0] for partition in leaves]
    entries = []
    for partition_index, partition in enumerate(partitions):
        root, partition_proof = merkle_root_and_proof(
            subroots, partition_index, fan_out
        )
        for leaf_index, row in enumerate(partition):
            subroot, leaf_proof = merkle_root_and_proof(
                leaves[partition_index], leaf_index, fan_out
            )
            entries.append(
                (row[0], leaf_of(row), subroot, root, leaf_proof + partition_proof)
            )
    return sorted(entries, key=repr)


def collect_proofs(manifest: Manifest) -> list[tuple]:
    rows = manifest.proofs().collect()
    return sorted(((*row[:4], list(map(tuple, row.proof))) for row in rows), key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    langs = [lang for lang, count in PARTITION_SIZES.items() for _ in range(count)]
    regular_rows = [
        (i * 37 % 211 - 50, "web", lang, i, f"Text {i}") for i, lang in enumerate(langs)
    ]
    edge_cases = [
        (500 + i, None, "odd", None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "-", "1:-"])
    ]
    return [
        *regular_rows,
        *edge_cases,
        edge_cases[3],
        edge_cases[3],
        (503, "", "odd", 0, "same id"),
        (None, None, None, 0, ""),
    ]


@pytest.fixture(scope="module")
def manifest(spark, rows) -> Manifest:
    return Manifest.build(
        with_clashing_columns(create_partitioned_df(spark, rows, SCHEMA))
    )


def test_proofs_match_reference_tree(manifest, rows):
    expected = reference_manifest(rows)
    assert collect_proofs(manifest) == expected
    assert {row.subroot for row in manifest.subroots().collect()} == {
        row[2] for row in expected
    }


@pytest.mark.parametrize("fan_out, tile_levels", [(8, 1), (2, 3)])
def test_multi_tier_tiling_matches_reference_tree(
    spark, rows, small_batches, fan_out, tile_levels
):
    layout = MerkleLayout(fan_out=fan_out, tile_levels=tile_levels)
    tiled_manifest = Manifest.build(
        create_partitioned_df(spark, rows[::-1], SCHEMA, parts=5), layout
    )
    assert collect_proofs(tiled_manifest) == reference_manifest(rows, fan_out)


def test_verify_detects_changed_missing_and_unknown_rows(spark, manifest, rows):
    changed = (*rows[20][:4], "other text")
    moved = (rows[21][0], "web", "elsewhere", *rows[21][3:])
    modified_rows = [*rows[:20], changed, moved, *rows[23:], (999, *rows[22][1:])]
    results = manifest.verify(
        with_clashing_columns(create_partitioned_df(spark, modified_rows, SCHEMA))
    ).collect()
    failures = {row.doc_id: row.status for row in results if not row.verified}
    expected = {
        changed[0]: "changed",
        moved[0]: "changed",
        rows[22][0]: "missing",
        999: "unknown",
    }
    assert failures == expected
    assert Counter(row.status for row in results)["intact"] == len(rows) - 3
    (recomputed_root,) = (
        row.folded_root for row in results if row.doc_id == changed[0]
    )
    assert (
        recomputed_root == reference_manifest([*rows[:20], changed, *rows[21:]])[0][3]
    )


def test_verify_flags_only_mismatched_rows_among_duplicate_ids(spark):
    def make_rows(doc_id: int | None, texts: str) -> list[tuple]:
        return [(doc_id, "web", "en", 1, text) for text in texts]

    original_rows = [
        *make_rows(1, "abcdefgh"),
        *make_rows(2, "abcdefgg"),
        *make_rows(None, "abcdefgh"),
    ]
    modified_rows = [
        *make_rows(1, "XYcdefgh"),
        *make_rows(2, "bcdefg"),
        *make_rows(None, "abcdefghaZ"),
    ]
    results = Manifest.build(
        create_partitioned_df(spark, original_rows, SCHEMA)
    ).verify(create_partitioned_df(spark, modified_rows, SCHEMA))
    results = results.collect()
    intact = Counter(row.leaf for row in results if row.verified)
    assert intact == Counter(map(leaf_of, original_rows)) & Counter(
        map(leaf_of, modified_rows)
    )
    failures = Counter((row.doc_id, row.status) for row in results if not row.verified)
    assert failures == {(1, "changed"): 2, (2, "missing"): 2, (None, "unknown"): 2}


def test_proof_can_be_verified_without_manifest(manifest):
    proof = col("proof")
    roots = (root_from_proof(leaf, proof) for leaf in (col("leaf"), sha2("leaf", 256)))
    roots_df = manifest.proofs().select(proof, proof_digest(proof), *roots)
    for steps, digest, valid_root, forged_root in roots_df.collect():
        assert valid_root == manifest.root != forged_root
        assert digest == sha256_hex(*(siblings for step in steps for siblings in step))


def test_load_restores_saved_manifest_and_rejects_tampered_leaves(
    spark, manifest, tmp_path
):
    manifest.save(f"{tmp_path}/true")
    assert collect_proofs(Manifest.load(spark, f"{tmp_path}/true")) == collect_proofs(
        manifest
    )
    tampered_df = manifest.leaves.withColumn(
        "digest", expr("IF(position = 5, sha2('', 256), digest)")
    )
    tampered_df.write.parquet(f"{tmp_path}/forged/leaves")
    spark.read.text(f"{tmp_path}/true/summary").write.text(f"{tmp_path}/forged/summary")
    with pytest.raises(ValueError, match="root"):
        Manifest.load(spark, f"{tmp_path}/forged")


def test_empty_and_single_row_inputs(spark, rows):
    empty_df = create_partitioned_df(spark, [], SCHEMA)
    single_row_df = create_partitioned_df(spark, rows[:1], SCHEMA)
    empty_manifest = Manifest.build(empty_df)
    assert (
        empty_manifest.root == EMPTY_ROOT
        and empty_manifest.verify(empty_df).collect() == []
    )
    assert [row.status for row in empty_manifest.verify(single_row_df).collect()] == [
        "unknown"
    ]
    leaf = leaf_of(rows[0])
    expected = (rows[0][0], leaf, leaf, leaf, [], leaf, True, "intact")
    assert collect_sorted_tuples(
        Manifest.build(single_row_df).verify(single_row_df)
    ) == [expected]


def test_compute_root_resumes_from_midstates_without_left_siblings():
    digests = [sha256_hex(str(i)) for i in range(70)]
    tile = MerkleTile(
        [digest.encode() for digest in digests], width=70, fan_out=8, levels=4
    )
    for index in range(70):
        path_without_left = [step._replace(left=None) for step in tile.path(index)]
        updated_digests = [*digests[:index], sha256_hex("new"), *digests[index + 1 :]]
        assert (
            compute_root(sha256_hex("new").encode(), path_without_left).decode()
            == merkle_root_and_proof(updated_digests, 0, 8)[0]
        )
        assert compute_root(digests[index].encode(), path_without_left) == tile.top


def test_with_positions_spreads_identical_hot_key_rows_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(30_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 50) AS tree", "0 AS id"
    )
    hot_rows = with_positions(skewed_df, "tree", ["id"]).withColumn(
        "task", spark_partition_id()
    )
    hot_rows = hot_rows.filter("tree = 0").collect()
    assert (
        sorted(row.position for row in hot_rows) == list(range(15_000))
        and hot_rows[0].width == 15_000
    )
    assert max(Counter(row.task for row in hot_rows).values()) < 6_000


def test_changes_since_matches_row_level_diff(spark, manifest, rows):
    edited = (*rows[0][:4], "edited")
    moved = (*rows[5][:2], "new", *rows[5][3:])
    updated_rows = [
        edited,
        moved,
        *rows[2:5],
        *rows[6:],
        rows[20],
        (None, None, None, 1, "x"),
    ]

    def count_rows_for_key(table: list[tuple], key: tuple) -> Counter:
        return Counter(row for row in table if (row[2], row[0]) == key)

    expected = {
        (*key, "added" if not before else "removed" if not after else "changed")
        for key in {(row[2], row[0]) for row in [*rows, *updated_rows]}
        if (before := count_rows_for_key(rows, key))
        != (after := count_rows_for_key(updated_rows, key))
    }
    changes = (
        Manifest.build(create_partitioned_df(spark, updated_rows, SCHEMA))
        .changes_since(manifest)
        .collect()
    )
    assert Counter(map(tuple, changes)) == Counter(expected) and len(expected) == 6
    assert manifest.changes_since(manifest).isEmpty()
