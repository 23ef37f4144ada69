"""Multiply two row blocks of a sparse binary matrix with weighted columns."""

from typing import NamedTuple

import numpy as np

from growthcast.llm.arrays import (
    bounded_slices,
    lengths_to_row_indices,
    find_runs,
    concat_ranges,
)

# Dense multiplication is faster for columns shared by more than this fraction of a tile's row pairs.
_DENSITY_THRESHOLD = 1 / 128
_PANEL_COLUMNS = 512
_PAIR_BATCH_SIZE = 2**20


class Block(NamedTuple):
    """A block of matrix rows in a compressed sparse column layout."""

    height: int
    columns: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def from_rows(cls, entries: np.ndarray, row_lengths: np.ndarray) -> "Block":
        order = np.argsort(entries["column"])
        starts, lengths = find_runs(entries["column"][order])
        columns = entries[order[starts]]
        rows = lengths_to_row_indices(row_lengths)[order]
        return cls(
            len(row_lengths),
            columns["column"],
            columns["weight"],
            starts,
            lengths,
            rows,
        )

    def rows_in(self, col_indices: np.ndarray) -> np.ndarray:
        return self.rows[
            concat_ranges(self.starts[col_indices], self.lengths[col_indices])
        ]

    def panel(self, col_indices: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense binary matrix."""
        dense = np.zeros((self.height, len(col_indices)))
        dense[
            self.rows_in(col_indices), lengths_to_row_indices(self.lengths[col_indices])
        ] = 1
        return dense


def overlaps(left: Block, right: Block) -> np.ndarray:
    """Return the total weight of the shared columns for each pair of left and right rows."""
    _, l_idx, r_idx = np.intersect1d(
        left.columns, right.columns, True, return_indices=True
    )
    total = np.zeros((left.height, right.height))
    pair_counts = left.lengths[l_idx] * right.lengths[r_idx]
    is_dense = pair_counts > _DENSITY_THRESHOLD * total.size

    dense_cols = np.flatnonzero(is_dense)
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        cols = dense_cols[start : start + _PANEL_COLUMNS]
        total += (left.panel(l_idx[cols]) * left.weights[l_idx[cols]]) @ right.panel(
            r_idx[cols]
        ).T

    sparse_cols = np.flatnonzero(~is_dense)
    for batch_slice in bounded_slices(pair_counts[sparse_cols], _PAIR_BATCH_SIZE):
        cols = sparse_cols[batch_slice]
        r_cols = np.repeat(r_idx[cols], left.lengths[l_idx[cols]])
        counts = right.lengths[r_cols]
        flat_idx = np.repeat(
            left.rows_in(l_idx[cols]) * right.height, counts
        ) + right.rows_in(r_cols)
        weights = np.repeat(right.weights[r_cols], counts)
        total += np.bincount(flat_idx, weights, total.size).reshape(total.shape)
    return total.astype(np.int64)
