"""Texts inside tasks: batches of bounded size, and their words as arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from growthcast.llm.arrays import bounded_slices, hash_strings, lengths_to_offsets

Batches = Iterable[pa.RecordBatch]

# A word is a stretch of anything but ASCII white space.
WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tasks work on this much text at a time, so their memory doesn't depend on the partition size.
PIECE_BYTES = 4 * 2**20


def text_or_empty(column: str) -> Column:
    """A text column in which null is the empty text."""
    return coalesce(col(column), lit(""))


def corpus_bytes(docs: DataFrame, text_col: str) -> int:
    """The UTF-8 bytes of all texts, plus one for each row."""
    return docs.agg(F.sum(octet_length(text_or_empty(text_col)) + 1)).first()[0] or 0


def text_slices(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Slices of about `limit` bytes. No text is ever cut."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Batches, limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose `text` column holds about `limit` bytes at most."""
    for batch in batches:
        for rows in text_slices(batch["text"], limit):
            yield batch[rows]


class Words(NamedTuple):
    """The words of some texts, in reading order."""

    vocabulary: pa.Array  # each distinct word once
    ids: np.ndarray  # for each word, its place in the vocabulary
    counts: np.ndarray  # for each text, its number of words

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def by_text(self) -> list[np.ndarray]:
        """The ids of each text."""
        return np.split(self.ids, np.cumsum(self.counts))[:-1]


def split_words(texts: pa.Array) -> Words:
    """The words of texts that are not null, with A to Z in lower case."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[parts.offsets.to_numpy()])
    encoded = flat.filter(is_word).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)
