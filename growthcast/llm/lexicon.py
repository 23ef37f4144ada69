"""Select the word and character n-gram features that a text network learns embeddings for.

A few thousand labelled texts contain far more features than labels, and a network that embedded all
of them would overfit. So the lexicon keeps only features that occur significantly more often in one
class, along with the most frequent words as context.

Near-duplicates of a toxic text are not independent evidence against its harmless words. So a word in
a passage repeated from an earlier text of the same class is weighted by the novelty of its own text.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthcast.llm.arrays import (
    hash_strings,
    mix,
    lengths_to_offsets,
    find_runs,
    concat_ranges,
)
from growthcast.llm.classifier import sigmoid
from growthcast.llm.parcels import unpack
from growthcast.llm.texts import Words

# An n-gram of up to 8 bytes is used directly as its key. None stands for the whole word.
_NGRAM_BYTES = (None, 3, 4, 5, 6, 7, 8)
_CONTEXT_WORDS = 256
# Whole-word keys end in a byte that never occurs in UTF-8.
_WORD_MARKER = 0xFF
# Class distribution of the texts that contain a toxic feature, allowing for label noise.
_TOXIC_CLASS_PROBS = ((0.05,), (0.95,))
_EXPLAINED_WEIGHT = 0.5


class Spelling(NamedTuple):
    """A ragged array that maps each vocabulary word to its features."""

    entries: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lengths(cls, entries: np.ndarray, lengths: np.ndarray) -> "Spelling":
        return cls(entries, lengths_to_offsets(lengths)[:-1], lengths)

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.entries[
            concat_ranges(self.starts[word_ids], self.lengths[word_ids])
        ]


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase each word, strip surrounding punctuation and pad it with a space on each side."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation).cast(
        pa.string()
    )
    return pc.binary_join_element_wise("", trimmed, "", " ")


def _keys(normalized: pa.Array, ngram_bytes: int | None) -> Spelling:
    """Return each word's n-gram keys of the given size, or its whole-word key if the size is None."""
    if ngram_bytes is None:
        return Spelling.from_lengths(
            hash_strings(normalized) | _WORD_MARKER, np.ones(len(normalized), int)
        )
    data, lengths = unpack(normalized, np.uint8)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    counts = np.maximum(lengths - ngram_bytes + 1, 0)
    keys = byte_windows[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
    keys &= np.uint64(256**ngram_bytes - 1)
    return Spelling.from_lengths(keys, counts)


class _LabelledText(NamedTuple):
    """A text's label and word ids, with a mask of the words that are not in a repeated passage."""

    label: int
    words: np.ndarray
    is_new: np.ndarray

    def testify(self, word_features: Spelling, counts: np.ndarray) -> None:
        """Add up to 1 to `counts` for each feature in the text. A repeated index is counted once."""
        novelty = self.is_new.mean() if len(self.words) else 1
        counts[word_features.of(self.words)] += novelty
        if novelty < 1:
            counts[word_features.of(self.words[self.is_new])] += 1 - novelty


def _iter_labelled_texts(
    words: Words, labels: np.ndarray, passage_words: int
) -> Iterator[_LabelledText]:
    num_passages = max(len(words.ids) - passage_words + 1, 0)
    keys = np.repeat(labels.astype(np.uint64), words.counts)[:num_passages]
    for shift in range(passage_words):
        keys = mix(keys)
        keys += words.ids[shift : shift + num_passages].view(np.uint32)
    # Store the start offset in the low bits, so each passage sorts right after its earlier occurrences.
    offset_mask = np.uint64(2 ** num_passages.bit_length() - 1)
    keys = mix(keys)
    keys &= ~offset_mask
    keys |= np.arange(num_passages, dtype=np.uint32)
    keys.sort()
    duplicate_starts = keys[1:][keys[1:] ^ keys[:-1] <= offset_mask] & offset_mask
    is_new = np.ones(len(words.ids), bool)
    for shift in range(passage_words):
        is_new[duplicate_starts + shift] = False
    return map(
        _LabelledText,
        labels,
        words.by_text(),
        np.split(is_new, np.cumsum(words.counts)),
    )


def _document_frequencies(
    texts: list[_LabelledText], word_features: Spelling
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys found in more than one text, and their weighted document frequency per class."""
    keys = np.sort(word_features.entries)
    keys = keys[find_runs(keys)[0]]
    word_features = word_features._replace(
        entries=np.searchsorted(keys, word_features.entries)
    )
    counts = np.zeros((2, len(keys)), np.float32)
    for text in texts:
        text.testify(word_features, counts[text.label])
    is_recurring = counts.sum(axis=0).round() > 1
    return keys[is_recurring], counts[:, is_recurring]


class Lexicon(NamedTuple):
    keys: np.ndarray
    beliefs: (
        np.ndarray
    )  # confidence, from 0 to 1, that each feature is toxic rather than neutral

    @classmethod
    def select(
        cls,
        words: Words,
        labels: np.ndarray,
        max_features: int,
        min_evidence: float,
        passage_words: int,
    ) -> "Lexicon":
        """Select at most `max_features` discriminative features, plus the context words.

        With so many candidates, some occur only in a few toxic texts purely by chance. So a text
        already explained by a high-confidence feature is down-weighted for the uncertain ones.
        """
        normalized = _normalize_words(words.vocabulary)
        texts = list(_iter_labelled_texts(words, labels, passage_words))
        freqs_by_size = (
            _document_frequencies(texts, _keys(normalized, size))
            for size in _NGRAM_BYTES
        )
        keys, counts = map(np.hstack, zip(*freqs_by_size))
        class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        totals = counts.sum(axis=0)
        llr_scores = (
            counts * np.log(np.maximum(counts, 1) / (class_priors * totals))
        ).sum(axis=0)
        top_indices = np.argsort(-llr_scores, kind="stable")[:max_features]
        word_indices = np.flatnonzero(keys & _WORD_MARKER == _WORD_MARKER)
        context_indices = word_indices[
            np.argsort(-totals[word_indices], kind="stable")[:_CONTEXT_WORDS]
        ]
        selected = np.union1d(
            top_indices[llr_scores[top_indices] >= min_evidence], context_indices
        )
        keys, (clean_counts, toxic_counts) = keys[selected], counts[:, selected]

        clean_log_ratio, toxic_log_ratio = np.log(_TOXIC_CLASS_PROBS / class_priors)
        base_log_odds = clean_log_ratio * clean_counts - 1.5 * min_evidence
        strict_lexicon = cls(
            keys, sigmoid(toxic_log_ratio * toxic_counts + base_log_odds) ** 2
        )
        unexplained = strict_lexicon._unexplained_counts(words.vocabulary, texts)
        support = unexplained + _EXPLAINED_WEIGHT * (toxic_counts - unexplained)
        return cls(
            keys,
            np.maximum(
                strict_lexicon.beliefs,
                sigmoid((toxic_log_ratio * support + base_log_odds) / 2),
            ),
        )

    def _unexplained_counts(
        self, vocabulary: pa.Array, texts: list[_LabelledText]
    ) -> np.ndarray:
        """Count, per feature, the toxic texts that contain it but no feature scored as toxic."""
        word_features = self.spell(vocabulary)
        counts = np.zeros(len(self.keys))
        for text in texts:
            if (
                text.label
                and not (self.beliefs[word_features.of(text.words)] > 0.5).any()
            ):
                text.testify(word_features, counts)
        return counts

    @property
    def is_word(self) -> np.ndarray:
        return self.keys & _WORD_MARKER == _WORD_MARKER

    def spell(self, vocabulary: pa.Array) -> Spelling:
        normalized = _normalize_words(vocabulary)
        feature_ids = []
        word_ids = []
        for size in _NGRAM_BYTES:
            keys = _keys(normalized, size)
            lexicon_indices = pc.index_in(keys.entries, pa.array(self.keys))
            feature_ids.append(lexicon_indices.drop_null().to_numpy())
            match_positions = np.flatnonzero(lexicon_indices.is_valid())
            word_ids.append(np.searchsorted(keys.starts, match_positions, "right") - 1)
        feature_ids = np.concatenate(feature_ids)
        word_ids = np.concatenate(word_ids)
        lengths = np.bincount(word_ids, minlength=len(normalized))
        return Spelling.from_lengths(
            feature_ids[np.argsort(word_ids, kind="stable")], lengths
        )
