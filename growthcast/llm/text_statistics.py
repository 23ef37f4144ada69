"""Document-level text quality statistics. All are language-agnostic and need no word list."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthcast.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
)
from growthcast.llm.parcels import unpack
from growthcast.llm.texts import split_words

# Unlisted bytes (ASCII symbols and control characters) default to the first class.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD, _LONG_WORD, _SHORT_LINE = 3, 15, 30  # in bytes


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line statistics per text. Ratios with a zero denominator are 0."""
    return _byte_stats(texts) | _word_stats(texts) | _line_stats(texts)


def _segment_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the mean of each text's segment of integer `values`, given the segment lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(counts)]) / np.maximum(
        counts, 1
    )


def _repetition_stats(
    item_ids: np.ndarray, counts: np.ndarray, name: str
) -> dict[str, np.ndarray]:
    """Return each text's share of duplicate items and the share of its most frequent item."""
    keys = np.sort(lengths_to_row_indices(counts) << 32 | item_ids)
    run_starts, run_lengths = find_runs(keys)
    text_indices = keys[run_starts] >> 32
    denominators = np.maximum(counts, 1)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, text_indices, run_lengths)
    return {
        f"repeated_{name}_share": np.bincount(
            text_indices, run_lengths - 1, len(counts)
        )
        / denominators,
        f"commonest_{name}_share": max_frequencies / denominators,
    }


def _byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    data, sizes = unpack(texts, np.uint8)
    bin_indices = np.repeat(np.arange(len(sizes)) * len(_BYTE_CLASSES), sizes)
    bin_indices += byte_to_class[data]
    class_counts = np.bincount(bin_indices, minlength=len(sizes) * len(_BYTE_CLASSES))
    shares = class_counts.reshape(-1, len(_BYTE_CLASSES)).T / np.maximum(sizes, 1)
    return {"bytes": sizes} | {
        f"{name}_share": share for name, share in zip(_BYTE_CLASSES, shares)
    }


def _word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, ids, counts = split_words(texts)
    lengths = pc.binary_length(vocabulary).to_numpy().astype(np.int64)[ids]
    mean_length = _segment_means(lengths, counts)
    is_same_text = np.diff(lengths_to_row_indices(counts)) == 0
    _, bigram_ids = factorize((ids[:-1].astype(np.int64) << 32 | ids[1:])[is_same_text])
    return {
        "words": counts,
        "mean_word_length": mean_length,
        "word_length_variance": _segment_means(lengths**2, counts) - mean_length**2,
        "short_word_share": _segment_means(lengths <= _SHORT_WORD, counts),
        "long_word_share": _segment_means(lengths >= _LONG_WORD, counts),
        **_repetition_stats(ids, counts, "word"),
        **_repetition_stats(bigram_ids, np.maximum(counts - 1, 0), "word_pair"),
    }


def _line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    counts = line_lists.value_lengths().to_numpy()
    lengths = pc.binary_length(lines).to_numpy()
    return {
        "lines": counts,
        "mean_line_length": _segment_means(lengths, counts),
        "short_line_share": _segment_means(lengths <= _SHORT_LINE, counts),
        "finished_line_share": _segment_means(
            np.asarray(pc.ends_with(lines, ".")), counts
        ),
        **_repetition_stats(
            lines.dictionary_encode().indices.to_numpy(), counts, "line"
        ),
    }
