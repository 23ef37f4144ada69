"""Top-k maximum inner product search within one tile, using LEMP (Teflioudi et al., 2015).

Candidates are bucketed by norm and scanned in descending norm order. To beat a query's current
k-th best score, a vector in the bucket needs a cosine similarity of at least

    local threshold = score / (query norm * maximum norm in the bucket).

Above 1, the query terminates early. Near 1, only a narrow cone qualifies, and a few coordinates
prune most vectors. Otherwise only the norm bound applies. The remaining candidates are scored.

Bounds always use doubles. Integer inner products do too, but only while the result is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from growthcast.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    concat_ranges,
)

_BUCKET_ROWS = 1024
_SMALLEST_BUCKET = 32
_BUCKET_SPREAD = 0.9  # ratio of the smallest norm in a bucket to the largest
_QUERIES_AT_ONCE = 256
_FOCUS_COORDINATES = 4
_NARROW_CONE = 0.8  # minimum local threshold for coordinate pruning
# Relative tolerance applied to every bound, so that rounding never prunes a true result.
SLACK = 1e-9
# No partial sum exceeds the product of the two norms, and doubles hold integers exactly up to here.
_EXACT_IN_DOUBLES = 2.0**52
# Below this fraction of a block's pairs, scoring only unpruned pairs beats a dense matrix product.
_SPARSE_SHARE = 1 / 8
_CELLS_AT_ONCE = 2**20


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])


def to_vectors(rows: pa.Table, width: int) -> Vectors:
    """Convert `id`, `vector` and `norm` to arrays, truncating or zero-padding vectors to `width`."""
    flat, lengths = flatten_list_array(rows["vector"].combine_chunks())
    values = np.zeros((rows.num_rows, width), flat.dtype)
    flat_indices = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.minimum(lengths, width)
    )
    values[np.arange(width) < lengths[:, None]] = flat[flat_indices]
    return Vectors(rows["id"].to_numpy(), values, rows["norm"].to_numpy())


def _score_dtype(queries: Vectors, candidates: Vectors) -> type:
    """Return `object` (Python ints) if doubles could round an integer product, else `float`."""
    is_integer = queries.values.dtype.kind == candidates.values.dtype.kind == "i"
    upper_bound = queries.norms.max(initial=0) * candidates.norms.max(initial=0)
    return object if is_integer and upper_bound >= _EXACT_IN_DOUBLES else float


def _compute_inner_products(
    queries: Vectors, bucket: Vectors, mask: np.ndarray
) -> tuple[np.ndarray, int]:
    """Score at least the pairs in `mask`. Return the query-by-candidate matrix and pairs scored."""
    dtype = _score_dtype(queries, bucket)
    left, right = (
        vectors.values.astype(dtype, copy=False) for vectors in (queries, bucket)
    )
    if mask.sum() >= _SPARSE_SHARE * mask.size:
        return left @ right.T, mask.size
    scores = np.full(mask.shape, -np.inf, dtype)
    pairs = np.array(np.nonzero(mask))
    for rows, cols in np.array_split(
        pairs, pairs.size * left.shape[1] // _CELLS_AT_ONCE + 1, 1
    ):
        scores[rows, cols] = (left[rows] * right[cols]).sum(axis=1)
    return scores, pairs.shape[1]


class TopKBuffer:
    """The running top-k candidates per query, best first. Empty slots score negative infinity."""

    def __init__(self, queries: int, k: int, score_type: type = float):
        self.scores = np.full((queries, k), -np.inf, score_type)
        self.ids = np.zeros((queries, k), np.int64)
        self.products = 0  # number of inner products computed

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        k = self.scores.shape[1]
        slot_counts = np.full(len(updated_rows), k)
        rows = np.concatenate([updated_rows[lengths_to_row_indices(slot_counts)], rows])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores])
        order = np.lexsort((ids, -np.unique(scores, return_inverse=True)[1], rows))
        top_indices = order[
            concat_ranges(find_runs(rows[order])[0], slot_counts)
        ].reshape(-1, k)
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_indices],
            scores[top_indices],
        )


def _iter_norm_buckets(candidates: Vectors) -> Iterator[Vectors]:
    order = np.lexsort((candidates.ids, -candidates.norms))
    neg_norms, start = -candidates.norms[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(neg_norms, neg_norms[start] * _BUCKET_SPREAD, "right")
            - start
        )
        stop = start + int(np.clip(num_similar, _SMALLEST_BUCKET, _BUCKET_ROWS))
        yield candidates.take(order[start:stop])
        start = stop


def _norm_bound_mask(
    queries: Vectors, cosines: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a query-by-candidate mask of candidates whose norm could reach the threshold."""
    return bucket.norms >= cosines[:, None] * bucket.norms[0]


def _coordinate_bound_mask(
    queries: Vectors, cosines: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a query-by-candidate mask of candidates that could lie in the cone around the query.

    Within the cone, a vector's angle to an axis differs from the query's by at most the cone angle.
    Only the axes of the query's largest components are checked.
    """
    directions = queries.values / queries.norms[:, None]
    cone_angles = np.arccos(cosines)
    mask = _norm_bound_mask(queries, cosines, bucket)
    for axes in np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES].T:
        angles = np.arccos(directions[np.arange(len(axes)), axes].clip(-1, 1))
        lower_bounds = np.cos(np.minimum(angles + cone_angles, np.pi)) - SLACK
        upper_bounds = np.cos(np.maximum(angles - cone_angles, 0)) + SLACK
        components = bucket.values.T[axes]
        mask &= components >= np.outer(lower_bounds, bucket.norms)
        mask &= components <= np.outer(upper_bounds, bucket.norms)
    return mask


def search_tile(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    exclude_self: bool,
) -> TopKBuffer:
    """Return each query's top-k candidates among those that reach its minimum score."""
    top_k = TopKBuffer(len(queries.ids), k, _score_dtype(queries, candidates))

    def score_candidates(rows: np.ndarray, mask: np.ndarray, bucket: Vectors) -> None:
        if exclude_self:
            mask &= queries.ids[rows, None] != bucket.ids
        unpruned = np.flatnonzero(mask.any(axis=0))
        scores, num_products = _compute_inner_products(
            queries.take(rows), bucket.take(unpruned), mask[:, unpruned]
        )
        ids, top_k.products = bucket.ids[unpruned], top_k.products + num_products
        kth_score = top_k.scores[rows, -1:]
        kth_id = top_k.ids[rows, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        hit_rows, hit_cols = np.nonzero(
            is_better & mask[:, unpruned] & (scores >= min_scores[rows, None])
        )
        top_k.offer(rows[hit_rows], ids[hit_cols], scores[hit_rows, hit_cols])

    for bucket in _iter_norm_buckets(candidates):
        thresholds = np.maximum(min_scores, top_k.scores[:, -1].astype(float))
        max_scores = queries.norms * bucket.norms[0]
        # With a zero vector every product is 0, so either all candidates qualify or none do.
        fallback = np.where(thresholds > 0, 2.0, -1.0)
        cosines = (
            np.divide(thresholds, max_scores, out=fallback, where=max_scores > 0).clip(
                -1, 2
            )
            - SLACK
        )
        if (cosines > 1).all():
            break
        is_narrow = cosines >= _NARROW_CONE
        for mask_fn, selected in (
            (_norm_bound_mask, ~is_narrow),
            (_coordinate_bound_mask, is_narrow & (cosines <= 1)),
        ):
            selected = np.flatnonzero(selected)
            for start in range(0, len(selected), _QUERIES_AT_ONCE):
                rows = selected[start : start + _QUERIES_AT_ONCE]
                score_candidates(
                    rows, mask_fn(queries.take(rows), cosines[rows], bucket), bucket
                )
    return top_k
