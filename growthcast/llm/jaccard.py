"""An exact n-gram Jaccard self-join, as a blocked product of the incidence matrix with itself.

A cell of the product counts the shingles that two documents share. Bounds that follow from set
sizes leave out nearly all of it, and can't lose a link:

- A document with too many shingles of its own reaches the threshold with nobody.
- Two documents must share one of the rarest few shingles of each. So rows are placed in blocks by
  those columns (see `neighbourhoods`), and common boilerplate joins nothing.
- Sizes must lie within the threshold of each other, which rules out whole pairs of blocks.

*Twins*, documents with equal rows, are multiplied once. They include exact copies, and copies that
differ only in shingles of their own. A large neighbourhood is cut into many tiles, and each tile
gives back link counts and a spanning forest, never its pairs. Where the counts aren't wanted, tiles
between rows that are already known to be connected are left out too.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    lpad,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from growthcast.llm.arrays import flatten_list_array
from growthcast.llm.columns import hash_salt, hash_uniform
from growthcast.llm.components import connected_components, min_reachable_nodes
from growthcast.llm.incidence import ENTRY_DTYPE, build_incidence_rows
from growthcast.llm.neighbourhoods import assign_neighbourhoods
from growthcast.llm.parcels import make_records, unpack
from growthcast.llm.sparse_product import Block, overlaps
from growthcast.llm.texts import Batches
from growthcast.operators.joins import broadcast_if_small
from growthcast.session import get_shuffle_partitions
from growthcast.workspace import materialize

_BLOCK_ENTRIES = 2**20
_SIZE_BAND = 1.1  # the ratio of the largest size in a band to the smallest
_LOTS = 4096  # the known clusters of a neighbourhood are hashed into this many
_ROW_FIELDS = ("twins", "id", "size", "members", "entries", "earlier")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Per row: the id, n_shingles, component_id (the smallest id that links reach) and n_links.

    Two rows link if the Jaccard similarity of their shingle sets is at least `threshold`. Words
    are split at ASCII white space, with A to Z in lower case. Shingles are compared by 64-bit
    hashes. Counting links takes time in the square of a group's distinct near copies, though
    memory only in that of `block_rows`. Without `count_links`, and so without n_links, such a group
    takes about linear time.

    Long texts are read whole, and one with fewer words than a shingle is one shingle. One that is
    null or has no words has none, and links with nothing. Nor does a row with a null id, whose
    component is null. Repeated rows link like any copies, and linked rows that share an id share a
    component. No rows give no rows, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    fingerprint = sha2(
        concat("entries", lpad(F.hex("size"), 16, "0").cast("binary")), 224
    )
    rows = build_incidence_rows(docs, shingle_words, ratio, id_col, text_col)
    rows = materialize(
        rows.withColumns({"twins": unhex(fingerprint), "salt": hash_salt("id")})
    )

    candidates = rows.filter("prefix > 0")
    classes = materialize(
        candidates.groupBy("twins", "size", "shared", "prefix").agg(
            F.min("id").alias("id"),
            count("*").alias("members"),
            first("entries").alias("entries"),
            collect_set("salt").alias("salts"),
        )
    )
    forests = _build_spanning_forests(
        assign_neighbourhoods(classes, ratio), ratio, block_rows, count_links
    )
    outcomes = candidates.join(
        _resolve_members(classes, forests, ratio), ["twins", "salt"]
    )
    everyone = outcomes.unionByName(rows.filter("prefix = 0"), allowMissingColumns=True)
    result = everyone.select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **settings
) -> DataFrame:
    """The rows, unchanged, whose id is the smallest of their component.

    Rows go by id: those that share one stay or go together, and those without one stay. `settings`
    and all other odd cases are those of `jaccard_components`.
    """
    components = jaccard_components(docs, id_col=id_col, count_links=False, **settings)
    later = broadcast_if_small(
        components.filter(col("component_id") < col(id_col))[[id_col]]
    )
    return docs.join(later, docs[id_col] == later[id_col], "left_anti")


def _meets_threshold(overlap, size, other_size, threshold: Fraction):
    """The Jaccard test in whole numbers, for arrays as well as columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _build_spanning_forests(
    classes: DataFrame, threshold: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """The output of all tiles or, without `count_links`, of enough to give the same components."""
    blocks = _assign_blocks(
        classes.withColumn("cluster", lit(None).cast("bigint")), block_rows
    )
    if count_links or not blocks.filter("block > 2").count():
        return _multiply(blocks, _candidate_block_pairs(blocks, threshold), threshold)

    # Each block and the next one find the large clusters. These are then given blocks of their own.
    nearby = _multiply(
        blocks, _candidate_block_pairs(blocks, threshold, next_only=True), threshold
    )
    roots = connected_components(nearby.select("id", "root")).toDF("id", "root")
    clustered = classes.join(roots, "id", "left").withColumn(
        "cluster", coalesce("root", "id")
    )
    blocks = _assign_blocks(clustered, block_rows)
    return nearby.union(
        _multiply(blocks, _candidate_block_pairs(blocks, threshold), threshold)
    )


def _assign_blocks(classes: DataFrame, block_rows: int) -> DataFrame:
    """Cut each neighbourhood of two or more classes into blocks of bounded load.

    Only the loads of its bands are lined up, by cluster and then by size. Within its band, a class
    lands by a hash. A block keeps a `cluster` only if all its classes have the same.
    """
    # What a row takes of a block, in entries.
    load = greatest(
        length("entries") / ENTRY_DTYPE.itemsize, lit(_BLOCK_ENTRIES // block_rows)
    )
    band = struct(pmod(xxhash64("cluster"), lit(_LOTS)), floor(log(_SIZE_BAND, "size")))
    banded = classes.withColumns({"band": band, "salt": hash_salt("id")})
    bands = banded.groupBy("neighbourhood", "band").agg(
        F.sum(load).alias("load"),
        count("*").alias("classes"),
        collect_set("salt").alias("salt"),
    )
    around = Window.partitionBy("neighbourhood")
    totals = {
        "through": F.sum("load").over(around.orderBy("band")),
        "classes": F.sum("classes").over(around),
    }
    lined_up = (
        bands.withColumns(totals)
        .filter("classes > 1")
        .withColumn("salt", explode("salt"))
    )
    position = col("through") - col("load") * hash_uniform(col("twins"))
    return materialize(
        banded.join(lined_up, ["neighbourhood", "band", "salt"])
        .groupBy("neighbourhood", floor(position / _BLOCK_ENTRIES).alias("block"))
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            when(F.min("cluster") == F.max("cluster"), F.min("cluster")).alias(
                "cluster"
            ),
            collect_list(struct(*_ROW_FIELDS)).alias("rows"),
        )
    )


def _candidate_block_pairs(
    blocks: DataFrame, threshold: Fraction, next_only: bool = False
) -> DataFrame:
    """The blocks `left` and `right` whose sizes allow a link, unless they are of one cluster."""
    around = Window.partitionBy("neighbourhood")
    number = row_number().over(around.orderBy("cluster", "block"))
    cluster_end = count("*").over(around.orderBy("cluster"))
    numbered = blocks.drop("rows").withColumns(
        {
            "number": number,
            "start": when(col("cluster").isNull(), number).otherwise(cluster_end) + 1,
            "end": count("*").over(around),
        }
    )
    partners = explode(sequence("start", "start" if next_only else "end"))
    left = numbered.filter("start <= end").repartition("neighbourhood", "block")
    left = left.withColumn("number", partners).alias("l")
    return (
        left.join(numbered.alias("r"), ["neighbourhood", "number"])
        .filter(
            least("l.largest", "r.largest") * threshold.denominator
            >= greatest("l.smallest", "r.smallest") * threshold.numerator
        )
        .selectExpr("neighbourhood", "l.block AS left", "r.block AS right")
    )


def _multiply(blocks: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """The forests of these pairs, and of each block with itself unless it is of one cluster."""

    def forests(tiles: Batches) -> Iterator[pa.RecordBatch]:
        for batch in tiles:
            found = [
                _tile_spanning_forest(a.values, b.values, threshold)
                for a, b in zip(*batch.columns)
            ]
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    contents = blocks.select("neighbourhood", "block", "rows")
    for side in ("left", "right"):
        named = contents.toDF("neighbourhood", side, f"{side}_rows")
        pairs = pairs.join(named, ["neighbourhood", side])
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "neighbourhood", "left", "right"
    )
    diagonal = blocks.filter("cluster IS NULL").selectExpr("rows", "NULL")
    tiles = pairs.select("left_rows", "right_rows").union(diagonal)
    schema = "twins BINARY, id BIGINT, root BIGINT, links BIGINT"
    return materialize(tiles.mapInArrow(forests, schema))


def _tile_spanning_forest(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Per linked class of a tile: the smallest id it reaches there, and the documents it links."""
    rows = left if right is None else pa.concat_arrays([left, right])
    ours = slice(len(left))
    theirs = slice(0 if right is None else len(left), None)
    ids, sizes, members = (
        rows.field(name).to_numpy() for name in ("id", "size", "members")
    )
    block = Block.from_rows(*unpack(left.field("entries"), ENTRY_DTYPE))
    other = (
        block
        if right is None
        else Block.from_rows(*unpack(right.field("entries"), ENTRY_DTYPE))
    )
    linked = _meets_threshold(
        overlaps(block, other), sizes[ours, None], sizes[theirs], threshold
    )
    if right is None:
        linked = np.triu(linked, 1)
    if linked.any():
        # A pair counts only in the first neighbourhood that it shares.
        linked &= (
            overlaps(
                _earlier_neighbourhoods(rows[ours]),
                _earlier_neighbourhoods(rows[theirs]),
            )
            == 0
        )

    links = np.zeros(len(rows), np.int64)
    links[ours] += np.einsum("ij,j->i", linked, members[theirs])
    links[theirs] += np.einsum("ij,i->j", linked, members[ours])
    nodes, roots = np.unique(ids, return_inverse=True)
    # One link for each row and column at a time, since nearly all those of a dense tile are spare.
    while (apart := linked & (roots[ours, None] != roots[theirs])).any():
        across = np.flatnonzero(apart.any(axis=1))
        down = np.flatnonzero(apart.any(axis=0))
        here = np.concatenate([across, apart.argmax(axis=0)[down]])
        there = np.concatenate([apart.argmax(axis=1)[across], down])
        roots = min_reachable_nodes(
            roots[ours][here], roots[theirs][there], len(nodes)
        )[roots]
    forest = {
        "twins": rows.field("twins"),
        "id": ids,
        "root": nodes[roots],
        "links": links,
    }
    return pa.record_batch(forest).filter(links > 0)


def _earlier_neighbourhoods(rows: pa.StructArray) -> Block:
    """The rows by the neighbourhoods that they were in before this one."""
    visited, per_row = flatten_list_array(rows.field("earlier"))
    return Block.from_rows(make_records(ENTRY_DTYPE, column=visited, weight=1), per_row)


def _resolve_members(
    classes: DataFrame, forests: DataFrame, threshold: Fraction
) -> DataFrame:
    """Per class of twins and salt: each member's `links`, and its `component` if it has any."""
    outside = forests.groupBy("twins").agg(F.sum("links").alias("outside"))
    roots = connected_components(forests.select("id", "root")).toDF("id", "root")
    mutual = _meets_threshold(col("shared"), col("size"), col("size"), threshold)
    links = coalesce("outside", lit(0)) + when(mutual, col("members") - 1).otherwise(0)
    return (
        classes.join(outside, "twins", "left")
        .join(roots, "id", "left")
        .select(
            "twins",
            explode("salts").alias("salt"),
            links.alias("links"),
            when(links > 0, coalesce("root", "id")).alias("component"),
        )
    )
