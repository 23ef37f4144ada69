"""Exact top-k maximum inner product search over vectors bucketed by norm.

1. Score the highest-norm candidates to get a lower bound on each query's k-th best score.
2. Bucket candidates into norm bands and route each query only to bands that can meet its bound.
3. Partition each band and its queries into tiles of bounded size, which `search_tile` prunes.
4. Merge the per-tile results for each query.

Vectors are also bucketed by width (number of dimensions) to limit zero padding within a tile.
Neither input is broadcast or collected in full, so both can be arbitrarily large.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    log2,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from growthcast.frames import create_local_df
from growthcast.llm.norm_buckets import SLACK, Vectors, search_tile, to_vectors
from growthcast.llm.texts import Batches
from growthcast.workspace import materialize

_SEED_ROWS = 1024
# Each norm band spans a factor of 2 ** (1 / 2), so doubles yield at most about 2,000 bands.
_BANDS_PER_DOUBLING = 2
# Upper bound on the number of width buckets (`shape`), each spanning a factor of 8 in width.
_SHAPES = 16
_TILE = ("band", "shape", "part", "block")
# Intermediate integer scores are clamped decimals, since one that overflows may miss the top k.
_SCORE_DIGITS = 20


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    tile_cells: int = 2**22,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query.

    The output columns are query_id, rank (1-based), the candidate's `id_col` and score. Ties are
    broken by ascending id, and a query with fewer than `k` candidates returns all of them. If both
    inputs hold integer vectors, scores are exact BIGINTs and the job fails if a returned score
    overflows. Otherwise scores are doubles. Each side of a tile holds about `tile_cells` elements,
    or a single vector if it exceeds that size.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate candidates can occupy multiple ranks,
    while queries with the same id share one ranking. The result is empty if either input is empty.
    Other input columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    input_cols = col(id_col).cast("bigint"), col(vector_col).cast(
        _vector_sql_type(is_integral)
    )
    queries = _valid_vectors(queries.select(*input_cols)).distinct()
    candidates = materialize(
        _valid_vectors(candidates.select(*input_cols)).withColumn("band", _band_id())
    )
    band_aggs = F.count("*").alias("rows"), F.max("norm").alias("longest"), _max_width()
    bands = candidates.groupBy("band").agg(*band_aggs).collect()

    bounded_queries = _with_score_lower_bounds(
        queries, _select_seed_candidates(candidates, bands, tile_cells), k, skip_own_id
    )
    query_bands = bounded_queries.withColumns(
        {"band": explode(_candidate_bands(bands)), "shape": _width_bucket()}
    )
    layout = broadcast(_tile_layout(query_bands, bands, tile_cells))
    # Truncation is safe: dimensions missing from the other side add nothing to the inner product.
    truncated = F.slice("vector", 1, col("width"))
    query_tiles = query_bands.join(layout, ["band", "shape"]).withColumns(
        {
            "block": _hash_block_id("blocks"),
            "part": _explode_block_ids("parts"),
            "vector": truncated,
        }
    )
    candidate_tiles = candidates.join(layout, "band").withColumns(
        {
            "part": _hash_block_id("parts"),
            "block": _explode_block_ids("blocks"),
            "vector": truncated,
        }
    )

    def compute_tile_top_k(
        query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        query_vecs, candidate_vecs = _align_widths(query_table, candidate_table)
        top_k = search_tile(
            query_vecs, query_table["floor"].to_numpy(), candidate_vecs, k, skip_own_id
        )
        hit_mask = top_k.scores > -np.inf
        query_ids = query_vecs.ids[np.nonzero(hit_mask)[0]]
        scores = top_k.scores[hit_mask]
        scores = _as_decimals(scores) if is_integral else scores
        return pa.table(
            {"query_id": query_ids, "id": top_k.ids[hit_mask], "score": scores}
        )

    columns = (*_TILE, "id", "vector", "norm")
    tiles = query_tiles.select(*columns, "floor").groupBy(*_TILE)
    tiles = tiles.cogroup(candidate_tiles.select(*columns).groupBy(*_TILE))
    score_type = f"DECIMAL({_SCORE_DIGITS})" if is_integral else "DOUBLE"
    hits = tiles.applyInArrow(
        compute_tile_top_k, f"query_id BIGINT, id BIGINT, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = hits.withColumn("rank", rank).filter(col("rank") <= k)
    score = col("score")
    if is_integral:
        overflow_error = raise_error(
            format_string("A score of query %d overflows", "query_id")
        )
        score = coalesce(score.try_cast("bigint"), overflow_error).alias("score")
    return ranked.select("query_id", "rank", col("id").alias(id_col), score)


def _vector_sql_type(is_integral: bool) -> str:
    return "array<bigint>" if is_integral else "array<double>"


def _as_decimals(scores: np.ndarray) -> pa.Array:
    limit = 10**_SCORE_DIGITS - 1
    clamped = [max(min(int(score), limit), -limit) for score in scores]
    return pa.array(clamped, pa.decimal128(_SCORE_DIGITS))


def _align_widths(*tables: pa.Table) -> list[Vectors]:
    """Convert the tables to `Vectors`, padded or truncated to the narrowest table's max width."""
    width = min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )
    return [to_vectors(table, width) for table in tables]


def _valid_vectors(rows: DataFrame) -> DataFrame:
    """Return id, vector and norm for rows with a non-null id and a finite norm.

    Null and non-finite elements propagate to the norm, so vectors containing them are dropped.
    """
    double_vector = col("vector").cast("array<double>")
    norm = sqrt(aggregate(double_vector, lit(0.0), lambda acc, x: acc + x * x))
    with_norm = rows.toDF("id", "vector").withColumn("norm", norm)
    return with_norm.filter(col("id").isNotNull() & (col("norm") < math.inf))


def _max_width() -> Column:
    return F.max(greatest(size("vector"), lit(1))).alias("width")


def _width_bucket() -> Column:
    return floor(log2(size("vector") + 1.0) / 3).cast("int")


def _band_id() -> Column:
    norm_bucket = floor(log2(greatest("norm", lit(1e-200))) * _BANDS_PER_DOUBLING)
    return norm_bucket.cast("int") * _SHAPES + _width_bucket()


def _hash_block_id(count: str) -> Column:
    return pmod(xxhash64("id"), col(count)).cast("int")


def _explode_block_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _select_seed_candidates(
    candidates: DataFrame, bands: list, tile_cells: int
) -> pa.Table:
    """Collect the highest-norm candidates, limited to what fits in one side of a tile.

    Vectors wider than those in the band with the most rows are excluded.
    """
    _, typical_width = max(((band.rows, band.width) for band in bands), default=(0, 1))
    sorted_by_norm = candidates.filter(size("vector") <= typical_width).orderBy(
        desc("norm"), "id"
    )
    return sorted_by_norm.limit(min(_SEED_ROWS, tile_cells // typical_width)).toArrow()


def _with_score_lower_bounds(
    queries: DataFrame, seeds: pa.Table, k: int, skip_own_id: bool
) -> DataFrame:
    """Add `floor`, a lower bound on each query's k-th best score (-inf with too few seeds)."""
    broadcast_seeds = queries.sparkSession.sparkContext.broadcast(seeds)

    def add_lower_bounds(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Cap each chunk at the seed count so the query matrix is no larger than the seed matrix.
        chunk_size = broadcast_seeds.value.num_rows or _SEED_ROWS
        for query_batch in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(chunk_size)
        ):
            query_vecs, seed_vecs = _align_widths(
                pa.table(query_batch), broadcast_seeds.value
            )
            top_k = search_tile(
                query_vecs,
                np.full(query_batch.num_rows, -np.inf),
                seed_vecs,
                k,
                skip_own_id,
            )
            tolerance = SLACK * query_vecs.norms * seed_vecs.norms.max(initial=0)
            yield query_batch.append_column(
                "floor", pa.array(top_k.scores[:, -1].astype(float) - tolerance)
            )

    schema = f"{queries.schema.toNullable().toDDL()}, floor DOUBLE"
    return materialize(queries.mapInArrow(add_lower_bounds, schema))


def _candidate_bands(bands: list) -> Column:
    """Return the ids of bands whose max norm is large enough to meet the query's lower bound."""
    band_ids = lit([band.band for band in bands]).cast("array<int>")
    norm_bounds = lit([band.longest * (1 + SLACK) for band in bands]).cast(
        "array<double>"
    )
    return F.filter(band_ids, lambda _, i: norm_bounds[i] * col("norm") >= col("floor"))


def _tile_layout(visits: DataFrame, bands: list, tile_cells: int) -> DataFrame:
    """Compute the tile layout for each band and query width bucket (`shape`).

    `visits` has one row per (query, band) pair. The result gives the vector `width` and the number
    of candidate partitions (`parts`) and query partitions (`blocks`).
    """
    spark = visits.sparkSession
    band_stats = {band.band: band for band in bands}
    rows_per_core = math.ceil(
        sum(band.rows for band in bands) / spark.sparkContext.defaultParallelism
    )
    query_stats = (
        visits.groupBy("band", "shape").agg(F.count("*"), _max_width()).collect()
    )
    layout = []
    for band, width_bucket, num_queries, max_query_width in query_stats:
        width = min(max_query_width, band_stats[band].width)
        tile_rows = max(tile_cells // width, 1)
        num_parts = math.ceil(band_stats[band].rows / min(tile_rows, rows_per_core))
        layout.append(
            (band, width_bucket, width, num_parts, math.ceil(num_queries / tile_rows))
        )
    return create_local_df(
        spark, layout, "band INT, shape INT, width INT, parts INT, blocks INT"
    )
