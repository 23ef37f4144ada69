"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is stored as the events (key, 0) through (key, floor(log2 c)). Probing successive levels
until the first miss recovers the count to within a factor of two. Errors are one-sided: there are
no false negatives. All bits of an event are in the same word, so a probe takes one memory read.
"""

import math

import numpy as np

from growthcast.llm.arrays import mix

_NUM_HASHES = 5
_MAX_LEVELS = 63


def _bit_positions(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each event in a filter of `num_words` words."""
    hashes = mix(keys + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 32).view(np.int64) * num_words >> 32, masks


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_event: float
) -> np.ndarray:
    """Build a filter, as an array of 64-bit words, from distinct keys and their positive counts."""
    num_events = int(np.frexp(counts)[1].sum())
    words = np.zeros(max(math.ceil(num_events * bits_per_event / 64), 1), np.uint64)
    for level in range(int(counts.max(initial=0)).bit_length()):
        has_level = counts >> level > 0
        keys, counts = keys[has_level], counts[has_level]
        np.bitwise_or.at(words, *_bit_positions(keys, level, len(words)))
    return words


def estimate_counts(
    words: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate each key's count as the midpoint of its highest level's range, or 0 if absent.

    `words` holds one or more concatenated filters. `offsets` and `sizes` locate each key's filter.
    """
    counts = np.zeros(len(keys))
    active = np.flatnonzero(sizes)
    for level in range(_MAX_LEVELS):
        word_indices, masks = _bit_positions(keys[active], level, sizes[active])
        active = active[words[offsets[active] + word_indices] & masks == masks]
        if not len(active):
            break
        counts[active] = 1.5 * 2**level - 0.5
    return counts
