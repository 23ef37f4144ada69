"""A Merkle manifest of a dataset: one root hash for all rows, and an inclusion proof for each.

Each row is hashed to a leaf. The leaves of a partition, such as a language, form a tree ordered by
id, and the partitions' subroots form the top tree, ordered by partition value with nulls first.

Trees are split into *tiles* of a few levels, so no task holds more than a few thousand digests.
Tiles are hashed bottom-up, one tier at a time. Proofs propagate top-down, and each tile receives
only the siblings on its path to the root. Neither texts nor per-row proofs are shuffled.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from growthcast.frames import create_local_df
from growthcast.functions.sql import quoted
from growthcast.llm.columns import arrow_schema
from growthcast.llm.midstates import MerkleTile, compute_root, build_proof_steps
from growthcast.llm.positions import with_positions
from growthcast.llm.texts import Batches
from growthcast.workspace import materialize

EMPTY_ROOT = hashlib.sha256().hexdigest()

# The left and right sibling digests at each level, from the leaf up to the root.
_PROOF_TYPE = "ARRAY<STRUCT<left: STRING, right: STRING>>"
_PROOF_RESULT_SCHEMA = f"proof {_PROOF_TYPE}, folded_root STRING"
_PROOF_BATCH_SIZE = 1024
# Maximum number of unchanged partitions to broadcast and skip in a diff. The rest are compared.
_SKIPPED_PARTS = 100_000


@dataclass(frozen=True)
class MerkleLayout:
    """The columns hashed into each leaf, and the tree shape. `tile_levels` affects no digest."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_col: str = "doc_id"
    part_col: str = "lang"
    fan_out: int = 8
    tile_levels: int = 4

    def __post_init__(self) -> None:
        if not self.columns or self.fan_out < 2 or self.tile_levels < 1:
            raise ValueError(
                "A layout needs a column, a fan-out of 2 or more, and a tile level"
            )

    @property
    def tile_nodes(self) -> int:
        return self.fan_out**self.tile_levels

    def leaf(self) -> Column:
        """Hash the columns, encoding each as `<UTF-8 byte length>:<text>`, or as `-` if null."""
        values = (col(quoted(column)).cast("string") for column in self.columns)
        encoded = (concat(octet_length(v).cast("string"), lit(":"), v) for v in values)
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


@dataclass(frozen=True)
class _MerkleForest:
    """Merkle trees stored as tiers of tiles, lowest first. `roots` has `tree` and root `digest`."""

    tiers: Sequence[DataFrame]
    roots: DataFrame


class Manifest:
    """Merkle trees over a DataFrame of `leaves`. Create one with `build` or `load`.

    Null hashes differently from every value, including the empty string, and long texts are hashed
    in full. Null is a valid partition value, and null ids sort first. Duplicate rows get separate
    leaves, and rows that share an id are ordered by digest. An empty dataset has the root
    `EMPTY_ROOT`. Columns outside the layout are ignored.
    """

    def __init__(self, leaves: DataFrame, layout: MerkleLayout) -> None:
        self.leaves, self.layout = leaves, layout
        self._parts = _build_forest(
            _compute_tile_roots(_group_into_tiles(leaves, layout), layout), layout
        )
        subroots = self._parts.roots.selectExpr("0 AS tree", "tree AS part", "digest")
        self._subroots = materialize(with_positions(subroots, "tree", ["part"]))
        self._top = _build_forest(self._subroots, layout)
        self.root: str = next(
            (row.digest for row in self._top.roots.collect()), EMPTY_ROOT
        )

    @classmethod
    def build(cls, df: DataFrame, layout: MerkleLayout = MerkleLayout()) -> "Manifest":
        """Build a manifest, reading the input only once."""
        hashed = df.select(
            _null_safe_key(layout.part_col),
            _null_safe_key(layout.id_col),
            layout.leaf(),
        )
        leaves = with_positions(
            hashed.toDF("tree", "id", "digest"), "tree", ["id", "digest"]
        )
        return cls(leaves, layout)

    def save(self, path: str) -> None:
        """Write the leaves as Parquet, then the layout and root as JSON, to a new directory."""
        self.leaves.write.parquet(f"{path}/leaves")
        summary = json.dumps({"root": self.root, "layout": asdict(self.layout)})
        summary_df = create_local_df(
            self.leaves.sparkSession, [[summary]], "value STRING"
        )
        summary_df.write.text(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a saved manifest. Raise ValueError if its leaves don't hash to the stored root."""
        summary = json.loads(spark.read.text(f"{path}/summary").first().value)
        manifest = cls(
            spark.read.parquet(f"{path}/leaves"), MerkleLayout(**summary["layout"])
        )
        if manifest.root != summary["root"]:
            raise ValueError(
                f"The leaves in {path} don't give the root {summary['root']}"
            )
        return manifest

    def subroots(self) -> DataFrame:
        """Return each partition with its subroot, which changes whenever its data changes."""
        partition = col("part.value").alias(self.layout.part_col)
        return self._subroots.select(partition, col("digest").alias("subroot"))

    def proofs(self) -> DataFrame:
        """Return the id, leaf, subroot, root and `proof` of each leaf. See `root_from_proof`."""
        unclaimed = self.leaves.withColumn("claim", lit(None).cast("string"))
        return self._open(unclaimed).drop("folded_root")

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning the `proofs` output with three extra columns.

        `folded_root` is the root recomputed from the row's hash and its leaf's proof, and
        `verified` is whether it matches the manifest root. `status` is intact, changed, missing (a
        leaf without a row) or unknown (a row without a leaf). For duplicate ids, intact rows are
        matched to their own leaves, and the rest are paired with the remaining leaves in digest
        order.
        """
        claims = df.select(_null_safe_key(self.layout.id_col), self.layout.leaf()).toDF(
            "id", "claim"
        )
        joined = materialize(_match_claims(self.leaves, claims))
        unknown_df = joined.filter("digest IS NULL").select(
            col("id.value").alias(self.layout.id_col), lit(self.root).alias("root")
        )
        proofs_df = self._open(joined.filter("digest IS NOT NULL"))
        status_expr = """CASE
            WHEN leaf IS NULL THEN 'unknown'
            WHEN folded_root IS NULL THEN 'missing'
            WHEN folded_root = root THEN 'intact'
            ELSE 'changed'
        END"""
        return proofs_df.unionByName(unknown_df, allowMissingColumns=True).selectExpr(
            "*", "folded_root <=> root AS verified", f"{status_expr} AS status"
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return the partition, id and `change` of added, removed or changed rows, without texts.

        Partitions with equal subroots are not shuffled. A row that moved is reported as removed
        from one partition and added to another. A different duplicate count is reported as changed.
        """
        layout = self.layout
        column_specs = (
            (m.layout.id_col, m.layout.part_col, *m.layout.columns)
            for m in (self, previous)
        )
        if len(set(column_specs)) > 1 or layout.id_col not in layout.columns:
            raise ValueError(
                "Both manifests must hash the same columns, the id among them"
            )
        unchanged = self._subroots.join(
            previous._subroots, ["part", "digest"], "left_semi"
        )
        skipped = broadcast(
            materialize(unchanged.selectExpr("part AS tree").limit(_SKIPPED_PARTS))
        )
        current = self.leaves.selectExpr(
            "tree", "id", "digest", "1 AS now", "0 AS before"
        )
        combined = current.union(
            previous.leaves.selectExpr("tree", "id", "digest", "0", "1")
        )
        sums = F.sum("now").alias("now"), F.sum("before").alias("before")
        digest_counts = (
            combined.join(skipped, "tree", "left_anti")
            .groupBy("tree", "id", "digest")
            .agg(*sums)
        )
        id_counts = digest_counts.groupBy("tree", "id").agg(
            *sums, expr("bool_or(now != before) AS differs")
        )
        return id_counts.filter("differs").select(
            col("tree.value").alias(layout.part_col),
            col("id.value").alias(layout.id_col),
            expr(
                "IF(before = 0, 'added', IF(now = 0, 'removed', 'changed')) AS change"
            ),
        )

    def _open(self, leaves_with_claims: DataFrame) -> DataFrame:
        """Build each leaf's proof, and recompute the root from its `claim` if it has one."""
        layout = self.layout
        empty_proof = f"CAST(array() AS {_PROOF_TYPE}) AS proof"
        root_proof = self._top.roots.selectExpr("tree", "0L AS tile", empty_proof)
        subroot_proofs = _propagate_proofs(
            self._top, root_proof, layout
        ).withColumnRenamed("tile", "position")
        partition_proofs = self._subroots.join(
            subroot_proofs, ["tree", "position"]
        ).selectExpr("part AS tree", "0L AS tile", "proof", "digest AS subroot")
        tile_proofs = _propagate_proofs(self._parts, partition_proofs, layout)
        tiles = _group_into_tiles(leaves_with_claims, layout, "id", "claim").join(
            tile_proofs, ["tree", "tile"]
        )
        return _expand_tile_proofs(tiles, layout).select(
            col("id.value").alias(layout.id_col),
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).alias("root"),
            "proof",
            "folded_root",
        )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. Recipients can run this without the manifest."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step.left, node, step.right), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step.left, step.right))
    return sha2(concat_ws("", siblings), 256)


def _null_safe_key(column: str) -> Column:
    """Wrap a column in a struct so that nulls match in joins and sort first."""
    return struct(col(quoted(column)).alias("value"))


def _match_claims(leaves: DataFrame, claims: DataFrame) -> DataFrame:
    """Match leaves to claims one-to-one by id, preferring equal digests. Keep unmatched rows."""
    if all(
        df.groupBy("id").count().filter("count > 1").isEmpty()
        for df in (leaves, claims)
    ):
        return leaves.join(claims, "id", "full")
    joined = materialize(
        _join_by_occurrence(leaves, claims, col("digest"), col("claim"))
    )
    unmatched_leaves = joined.filter("claim IS NULL").select(leaves.columns)
    unmatched_claims = joined.filter("digest IS NULL").select(claims.columns)
    fallback_matches = _join_by_occurrence(
        unmatched_leaves, unmatched_claims, lit(""), lit("")
    )
    return joined.filter("digest = claim").unionByName(fallback_matches)


def _join_by_occurrence(
    leaves: DataFrame, claims: DataFrame, leaf_key: Column, claim_key: Column
) -> DataFrame:
    """Full outer join the n-th leaf to the n-th claim with the same id and join key."""

    def number_occurrences(
        df: DataFrame, join_key: Column, *order_cols: str
    ) -> DataFrame:
        group_key = struct("id", join_key.alias("value")).alias("kind")
        numbered = with_positions(
            df.select(group_key, struct("*").alias("row")), "kind", order_cols
        )
        return numbered.select("row.*", "kind.value", col("position").alias("copy"))

    leaves = number_occurrences(leaves, leaf_key, "row.digest", "row.position")
    claims = number_occurrences(claims, claim_key, "row.claim")
    return leaves.join(claims, ["id", "value", "copy"], "full").drop("value", "copy")


def _group_into_tiles(
    nodes: DataFrame, layout: MerkleLayout, *extra_cols: str
) -> DataFrame:
    """Group (tree, position, width, digest) rows into tree, tile, width and sorted `nodes`."""
    tile = expr(f"position DIV {layout.tile_nodes}").alias("tile")
    sorted_nodes = sort_array(collect_list(struct("position", "digest", *extra_cols)))
    return nodes.groupBy("tree", tile).agg(
        F.max("width").alias("width"), sorted_nodes.alias("nodes")
    )


def _build_tile(nodes: pa.StructArray, width: int, layout: MerkleLayout) -> MerkleTile:
    return MerkleTile(
        _as_bytes(nodes.field("digest")), width, layout.fan_out, layout.tile_levels
    )


def _as_bytes(digests: pa.Array) -> list[bytes | None]:
    return digests.cast(pa.large_binary()).to_pylist()


def _compute_tile_roots(tiles: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Compute the root of each tile. These roots are the nodes of the next tier."""

    @arrow_udf("string")
    def hash_tiles(nodes: pa.Array, widths: pa.Array) -> pa.Array:
        merkle_tiles = (
            _build_tile(node_list.values, width.as_py(), layout)
            for node_list, width in zip(nodes, widths)
        )
        return pa.array([tile.top for tile in merkle_tiles], pa.string())

    width = expr(f"(width - 1) DIV {layout.tile_nodes} + 1")
    roots = tiles.select("tree", "tile", width, hash_tiles("nodes", "width"))
    return materialize(roots.toDF("tree", "position", "width", "digest"))


def _build_forest(nodes: DataFrame, layout: MerkleLayout) -> _MerkleForest:
    """Add tiers until each tree is reduced to a single root node."""
    tiers = []
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while layout.tile_nodes ** len(tiers) < max_width:
        tiers.append(_group_into_tiles(nodes, layout))
        nodes = _compute_tile_roots(tiers[-1], layout)
    return _MerkleForest(tiers, nodes.select("tree", "digest"))


def _propagate_proofs(
    forest: _MerkleForest, proofs: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Propagate proofs, keyed by tree and tile, from the roots down to the lowest nodes."""
    for tiles in reversed(forest.tiers):
        expanded = _expand_tile_proofs(tiles.join(proofs, ["tree", "tile"]), layout)
        proofs = expanded.withColumn("tile", col("position")).select(proofs.columns)
    return proofs


def _expand_tile_proofs(tiles: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Expand each tile's `proof` into one proof per node, recomputing the root for any claim."""
    tile_fields = [
        field for field in tiles.schema if field.name not in ("nodes", "proof")
    ]
    node_schema = tiles.schema["nodes"].dataType.elementType
    schema = StructType(
        [*tile_fields, *node_schema, *StructType.fromDDL(_PROOF_RESULT_SCHEMA)]
    )
    proof_type = arrow_schema(_PROOF_RESULT_SCHEMA).field("proof").type

    def expand_tile(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes = row["nodes"][0].values
        siblings = row["proof"][0].values
        tile = _build_tile(nodes, row["width"][0].as_py(), layout)
        path_to_root = build_proof_steps(zip(*map(_as_bytes, siblings.flatten())))
        claims = (
            _as_bytes(nodes.field("claim"))
            if "claim" in node_schema.names
            else [None] * len(nodes)
        )
        for indices in batched(range(len(nodes)), _PROOF_BATCH_SIZE):
            paths = {index: tile.path(index) + path_to_root for index in indices}
            proofs = [
                [(step.left, step.right) for step in path] for path in paths.values()
            ]
            roots = [
                claims[index] and compute_root(claims[index], path)
                for index, path in paths.items()
            ]
            columns = [
                *(pa.repeat(row[field.name][0], len(indices)) for field in tile_fields),
                *nodes.slice(indices[0], len(indices)).flatten(),
                pa.array(proofs, proof_type),
                pa.array(roots, pa.string()),
            ]
            yield pa.record_batch(columns, schema.names)

    def expand_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from expand_tile(batch.slice(row_index, 1))

    return tiles.mapInArrow(expand_batches, schema)
