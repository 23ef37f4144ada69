"""Encode text as SentencePiece ids with seeded BPE-dropout, and decode it losslessly.

Encoding and decoding run per partition, with no shuffle. Whether a merge is skipped depends only
on the seed, the row id, the position in the text and the two symbols. The same word can therefore
be segmented differently at each occurrence, while reruns and task retries produce the same ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType

from growthcast.llm.arrays import (
    as_bytes,
    bounded_slices,
    flatten_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from growthcast.llm.merge_dropout import DropoutMerger
from growthcast.llm.parcels import pack, unpack
from growthcast.llm.piece_vocabulary import NO_PIECE, PieceVocabulary
from growthcast.llm.texts import Batches, split_batches, text_or_empty

# Merging does random access across a dozen arrays; this size keeps them in the CPU cache.
_PIECE_BYTES = 2**18


@dataclass(frozen=True)
class PieceTokenizer:
    """BPE tokenizer that skips each merge with probability `dropout`. Use a new seed per epoch.

    Without dropout the ids match SentencePiece, except that literal space markers are preserved.

    Null texts and null id lists are treated as empty, and empty text produces no tokens. Long texts
    are not truncated, and invalid UTF-8 becomes U+FFFD. Null row ids are hashed like any other, and
    duplicate rows get the same tokens. Empty input gives empty output; other columns are ignored.
    """

    vocabulary: PieceVocabulary
    dropout: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, `token_ids`, `n_tokens` and a `lossless` round-trip flag."""

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _PIECE_BYTES):
                ids = self.encode_texts(batch["text"], batch["key"].to_numpy())
                yield pa.record_batch(
                    {
                        id_col: batch["id"],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "lossless": pc.equal(self.decode_ids(ids), batch["text"]),
                    }
                )

        key = xxhash64(col(id_col).cast("string"), lit(self.seed))
        texts = docs.select(id_col, key, make_valid_utf8(text_or_empty(text_col)))
        schema = _schema_with_id(
            docs, id_col, "token_ids ARRAY<INT>, n_tokens BIGINT, lossless BOOLEAN"
        )
        return texts.toDF("id", "key", "text").mapInArrow(encode_batches, schema)

    def decode(
        self, encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Return each row's id and decoded text, skipping null, unknown and control token ids."""

        def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in bounded_slices(
                    flatten_list_array(batch["ids"])[1], _PIECE_BYTES
                ):
                    texts = self.decode_ids(batch["ids"][rows])
                    yield pa.record_batch({id_col: batch["id"][rows], "text": texts})

        valid_ids = F.filter(ids_col, lambda x: x.between(0, self.vocabulary.size - 1))
        ids_df = encoded.select(id_col, valid_ids).toDF("id", "ids")
        return ids_df.mapInArrow(
            decode_batches, _schema_with_id(encoded, id_col, "text STRING")
        )

    def encode_texts(self, texts: pa.Array, keys: np.ndarray) -> pa.ListArray:
        """Encode a batch of texts as token ids, using one 64-bit dropout key per text."""
        prefixed = (
            text and self.vocabulary.prefix + text for text in texts.to_pylist()
        )
        chunks = [
            (row, *part)
            for row, text in enumerate(prefixed)
            for part in self._parts(text)
        ]
        counts = np.zeros(len(texts), np.int64)
        id_arrays = [np.empty(0, np.int32)]
        for batch_slice in bounded_slices(
            [len(part) for *_, part in chunks], _PIECE_BYTES
        ):
            rows, starts, parts = map(list, zip(*chunks[batch_slice]))
            piece_ids, chunk_counts = self._encode_parts(parts, keys[rows] + starts)
            id_arrays.append(piece_ids)
            np.add.at(counts, rows, chunk_counts)
        return to_list_array(np.concatenate(id_arrays), counts)

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists to text. All ids must be valid."""
        piece_ids, counts = flatten_list_array(ids)
        data, lengths = unpack(self.vocabulary.surfaces.take(piece_ids), np.uint8)
        joined = as_bytes(
            pack(data, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(counts)]))
        )
        texts = (text.decode(errors="replace") for text in joined)
        return pa.array(
            [text.removeprefix(self.vocabulary.prefix) for text in texts], pa.string()
        )

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield (offset, chunk) pairs of bounded size, splitting only where no merge can cross."""
        start = 0
        while start < len(text):
            stop = start + _PIECE_BYTES
            while stop < len(text) and self.vocabulary.may_join(
                text[stop - 1], text[stop]
            ):
                stop += 1
            yield start, text[start:stop]
            start = stop

    def _encode_parts(
        self, parts: list[str], keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the token count of each chunk."""
        lengths = np.fromiter(map(len, parts), np.int64)
        bounds = lengths_to_offsets(lengths)
        symbols = self.vocabulary.to_symbols("".join(parts))
        position_keys = mix(concat_ranges(keys, lengths)).view(np.int64)
        merged = DropoutMerger(
            self.vocabulary, symbols, position_keys, bounds, self.dropout
        ).merge()
        remaining = np.flatnonzero(merged != NO_PIECE)
        piece_ids, offsets = self.vocabulary.to_pieces(merged[remaining])
        return piece_ids, np.diff(offsets[np.searchsorted(remaining, bounds)])


def _schema_with_id(rows: DataFrame, id_col: str, ddl: str) -> StructType:
    return StructType([*rows.select(id_col).schema, *StructType.fromDDL(ddl)])
