"""Encode texts as byte-level BPE ids, and decode ids to bytes, without a shuffle.

Each task splits its texts into roughly word-sized *chunks*, at boundaries that no match of the
split pattern crosses. Only distinct chunks are pre-tokenized and encoded; vectorized operations
then reassemble the ids for each text.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from growthcast.functions.sql import quoted
from growthcast.llm.arrays import (
    as_bytes,
    bounded_slices,
    flatten_list_array,
    lengths_to_offsets,
    to_list_array,
)
from growthcast.llm.byte_vocabulary import BacktrackingEncoder, ByteVocabulary
from growthcast.llm.parcels import pack, unpack
from growthcast.llm.splitting import splitter
from growthcast.llm.texts import (
    PIECE_BYTES,
    WHITE_SPACE,
    Batches,
    split_batches,
    text_or_empty,
)

# Pre-tokenization pattern for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_BLANK = np.isin(np.arange(256), [*WHITE_SPACE, 0xC2, 0xE1, 0xE2, 0xE3])
_MEMO_WORDS = 2**18
_MEMO_WORD_LENGTH = 32
_ID = np.dtype("<i4")


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer matching tiktoken's `encode_ordinary`. Encodes each `pattern` match separately.

    There are no special tokens. Null texts and id lists are treated as empty, and empty texts
    produce no tokens. Long texts and words are not truncated. Invalid UTF-8 is replaced with
    U+FFFD. Null document ids pass through, duplicate rows get the same token ids, and empty input
    produces empty output.
    """

    vocabulary: ByteVocabulary
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if regex.compile(self.pattern).groups:
            raise ValueError(
                "The split pattern must not capture; write its groups as (?:...)"
            )

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Tokenize each row, returning only its id, token_ids and n_tokens."""

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            encode_texts = self.text_encoder()
            for batch in split_batches(batches):
                ids = encode_texts(batch["text"])
                counts = ids.value_lengths().cast(pa.int64())
                yield pa.record_batch(
                    {id_col: batch["id"], "token_ids": ids, "n_tokens": counts}
                )

        text_df = docs.select(
            quoted(id_col), make_valid_utf8(text_or_empty(quoted(text_col)))
        )
        token_schema = StructType.fromDDL("token_ids ARRAY<INT>, n_tokens BIGINT")
        schema = StructType([text_df.schema[0], *token_schema])
        return text_df.toDF("id", "text").mapInArrow(encode_batches, schema)

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded"
    ) -> DataFrame:
        """Decode each row's token ids into `bytes_col`, replacing any column of that name.

        The output is binary because a truncated id list may end mid-character. Null and
        out-of-vocabulary ids are skipped.
        """
        id_to_token = {rank: token for token, rank in self.vocabulary.ranks.items()}
        unknown_id = max(id_to_token) + 1
        token_bytes = pa.array(
            [id_to_token.get(rank, b"") for rank in range(unknown_id + 1)]
        )

        def decode_lists(id_lists: pa.ListArray) -> pa.Array:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            data, token_lengths = unpack(token_bytes.take(lookup_ids), np.uint8)
            return pack(data, _segment_sums(token_lengths, _lengths(id_lists)))

        @arrow_udf("binary")
        def to_bytes(id_lists: pa.Array) -> pa.Array:
            slices = bounded_slices(_lengths(id_lists), PIECE_BYTES // _ID.itemsize)
            decoded = [decode_lists(id_lists[rows]) for rows in slices]
            return pa.chunked_array(decoded, pa.binary()).combine_chunks()

        return df.withColumn(bytes_col, to_bytes(quoted(ids_col)))

    def text_encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a function that encodes a batch of texts to token ids, caching recent words."""
        encoder = BacktrackingEncoder(self.vocabulary)
        split = splitter(self.pattern)

        @_memoize
        def encode_piece(piece: str) -> bytes:
            ids = encoder.encode(piece.encode())
            return struct.pack(f"<{len(ids)}i", *ids)

        @_memoize
        def encode_chunk(chunk: bytes) -> bytes:
            return b"".join(map(encode_piece, split(chunk.decode())))

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            chunks, chunks_per_text = self._chunks(texts)
            chunks = chunks.dictionary_encode()
            encoded = pa.array(
                map(encode_chunk, as_bytes(chunks.dictionary)), pa.large_binary()
            )
            ids, tokens_per_chunk = unpack(encoded.take(chunks.indices), _ID)
            return to_list_array(ids, _segment_sums(tokens_per_chunk, chunks_per_text))

        return encode_texts

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning all chunks and the chunk count per text.

        The default pattern always starts a match at a space not followed by whitespace. Custom
        patterns have no such guarantee, so each text is treated as a single chunk.
        """
        data, sizes = unpack(texts, np.uint8)
        text_offsets = lengths_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern == SPLIT_PATTERN:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_BLANK[data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack(data, np.diff(boundaries)), np.diff(
            np.searchsorted(boundaries, text_offsets)
        )


def pack_token_ids(ids_col: str = "token_ids") -> Column:
    """Serialize each id list as little-endian 32-bit integers, the format used by token files."""

    @arrow_udf("binary")
    def to_binary(id_lists: pa.Array) -> pa.Array:
        ids, counts = flatten_list_array(id_lists)
        return pack(ids.astype(_ID, copy=False), counts)

    return to_binary(quoted(ids_col))


def _memoize(encode: Callable) -> Callable:
    """Wrap `encode` in a bounded cache that stores only short words and is cleared when full."""

    class Cache(dict):
        def __missing__(self, word: str | bytes) -> bytes:
            if len(self) >= _MEMO_WORDS:
                self.clear()
            ids = encode(word)
            if len(word) <= _MEMO_WORD_LENGTH:
                self[word] = ids
            return ids

    return Cache().__getitem__


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive segments of the given lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])
