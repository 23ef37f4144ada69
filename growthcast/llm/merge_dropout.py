"""BPE-dropout: merge symbols into pieces, skipping some merges (Provilkov et al., 2020).

A priority queue holds every adjacent pair that forms a piece. The lowest-ranked pair is popped,
leftmost first on ties. A keyed hash decides whether it is dropped; otherwise it is merged, and the
two resulting pairs are pushed.

No merge spans two characters that are never adjacent in a piece, so a text splits into independent
runs, mostly words. Short runs are vectorized with NumPy. Each long run uses its own heap.
"""

import heapq

import numpy as np

from growthcast.llm.arrays import mix, lengths_to_row_indices, concat_ranges
from growthcast.llm.piece_vocabulary import NO_PIECE, PieceVocabulary, pair_key

# A queue entry packs the rank above the position in the run, so the smallest entry is popped next.
_POSITION_BITS = 6
_RUN_WIDTHS = (1, 4, 8, 16, 2**_POSITION_BITS)
_NO_ENTRY = 2**30


class DropoutMerger:
    """Applies BPE-dropout merges to a batch of texts, stored as linked lists of symbols.

    `keys` holds a hash key per symbol, which determines whether merges starting there are dropped.
    `text_starts` holds the start offset of each text; merges never cross these boundaries.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        symbols: np.ndarray,
        keys: np.ndarray,
        text_starts: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._keys = keys
        self._skip_below = round(dropout * 2**32)
        self._entries = np.append(
            vocabulary.ranks << _POSITION_BITS, np.int32(_NO_ENTRY)
        )

        pairs = np.full(len(symbols), -1)
        pairs[:-1] = vocabulary.find_pairs(symbols[:-1], symbols[1:])
        pairs[text_starts[text_starts > 0] - 1] = -1
        run_ends = np.flatnonzero(pairs < 0)
        self._lengths = np.diff(run_ends, prepend=-1)
        self._starts = run_ends - self._lengths + 1
        self._offer = vocabulary.pair_pieces[
            pairs
        ]  # piece formed by merging with the next symbol
        self._next = np.arange(len(symbols)) + 1
        self._previous = np.arange(len(symbols)) - 1
        self._next[run_ends] = self._previous[self._starts] = -1

    def merge(self) -> np.ndarray:
        """Apply the merges and return the symbols, with `NO_PIECE` at merged-away positions."""
        for prev_width, width in zip(_RUN_WIDTHS, _RUN_WIDTHS[1:]):
            in_bucket = (self._lengths > prev_width) & (self._lengths <= width)
            self._merge_together(
                self._starts[in_bucket], self._lengths[in_bucket], width
            )
        for run in np.flatnonzero(self._lengths > _RUN_WIDTHS[-1]):
            self._merge_alone(
                slice(self._starts[run], self._starts[run] + self._lengths[run])
            )
        return self._symbols

    def _is_kept(self, keys: np.ndarray, pairs: np.ndarray | int) -> np.ndarray:
        return mix(keys ^ pairs) >> 32 >= self._skip_below

    def _merge_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short runs in a batch. Each run has a queue column, popped once per iteration."""
        symbols, num_runs = self._symbols, len(starts)
        queue = np.full(width * num_runs, _NO_ENTRY, np.int32)

        def push(runs: np.ndarray, indices: np.ndarray) -> None:
            positions = indices - starts[runs]
            queue[positions * num_runs + runs] = (
                self._entries[self._offer[indices]] | positions
            )

        push(lengths_to_row_indices(lengths), concat_ranges(starts, lengths))
        while True:
            min_entries = queue.reshape(width, num_runs).min(axis=0)
            runs = np.flatnonzero(min_entries < _NO_ENTRY)
            if not len(runs):
                return
            positions = min_entries[runs].astype(np.int64) & 2**_POSITION_BITS - 1
            queue[positions * num_runs + runs] = _NO_ENTRY
            left = starts[runs] + positions
            right = self._next[left]
            keep_mask = self._is_kept(
                self._keys[left], pair_key(symbols[left], symbols[right])
            )
            runs, left, right = runs[keep_mask], left[keep_mask], right[keep_mask]

            symbols[left], symbols[right] = self._offer[left], NO_PIECE
            queue[(right - starts[runs]) * num_runs + runs] = _NO_ENTRY
            self._next[left] = successor = self._next[right]
            for first, second in ((self._previous[left], left), (left, successor)):
                valid = np.flatnonzero((first | second) >= 0)
                first, second = first[valid], second[valid]
                self._previous[second] = first
                pairs = self._vocabulary.find_pairs(symbols[first], symbols[second])
                self._offer[first] = self._vocabulary.pair_pieces[pairs]
                push(runs[valid], first)

    def _merge_alone(self, run: slice) -> None:
        """Merge a single long run using a heap, in O(n log n) time."""
        # The extra symbol is a sentinel for both ends of the linked list.
        symbols = [*self._symbols[run].tolist(), NO_PIECE]
        keys = self._keys[run]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        merges = self._vocabulary.merges
        ranks = self._vocabulary.ranks
        heap = []

        def push(left: int, right: int) -> None:
            pair = pair_key(symbols[left], symbols[right])
            if (piece := merges.get(pair, NO_PIECE)) != NO_PIECE:
                heapq.heappush(heap, (int(ranks[piece]), left, right, pair))

        for index in range(len(symbols) - 1):
            push(index, index + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            is_current = pair_key(symbols[left], symbols[right]) == pair
            if is_current and self._is_kept(keys[left : left + 1], pair)[0]:
                symbols[left], symbols[right] = merges[pair], NO_PIECE
                next_index[left] = successor = next_index[right]
                prev_index[successor] = left
                push(prev_index[left], left)
                push(left, successor)
        self._symbols[run] = symbols[:-1]
