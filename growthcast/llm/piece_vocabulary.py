"""A SentencePiece BPE vocabulary, stored as arrays for vectorised lookups on executors."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from growthcast.llm.arrays import lengths_to_offsets
from growthcast.llm.parcels import unpack

NO_PIECE = -1
_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class PieceVocabulary:
    """Vocabulary of a SentencePiece model with byte fallback and no normalisation.

    A *symbol* is a piece id or, for an out-of-vocabulary (OOV) character, `size` plus its code
    point. Pieces are stored with literal spaces, so the model's space marker (U+2581) is OOV.
    Unlike in SentencePiece itself, text that contains the marker is therefore preserved.
    """

    surfaces: pa.Array  # bytes of each piece; empty for control pieces
    ranks: np.ndarray  # merge priority of each piece; lower ranks merge first
    byte_pieces: np.ndarray
    characters: dict[int, int]  # code point to piece id
    pair_keys: np.ndarray  # symbol pairs that merge or are adjacent within a piece
    pair_pieces: (
        np.ndarray
    )  # merged piece id per pair, plus a final sentinel for unknown pairs
    prefix: str  # dummy prefix that the model prepends to non-empty text

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "ﬁ  A"  # normalising models change the ligature, the spaces or the case
        normalised = model.normalize(probe).replace(_SPACE_MARKER, " ")
        if not all(map(model.is_byte, byte_pieces)) or not normalised.endswith(probe):
            raise ValueError(
                "A lossless model must fall back to bytes and must not normalise"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        surfaces = {piece_id: text.encode() for text, piece_id in piece_to_id.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }
        merge_table = _build_merge_table(piece_to_id, len(ids))
        _, ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in ids], return_inverse=True
        )
        return cls(
            pa.array(
                [surfaces.get(piece_id, b"") for piece_id in ids], pa.large_binary()
            ),
            ranks.astype(np.int32),
            np.array(byte_pieces, np.int32),
            {
                ord(text): piece_id
                for text, piece_id in piece_to_id.items()
                if len(text) == 1
            },
            np.array([pair_key(*pair) for pair in merge_table], np.int64),
            np.array([*merge_table.values(), NO_PIECE], np.int64),
            normalised.removesuffix(probe),
        )

    @property
    def size(self) -> int:
        return len(self.surfaces)

    @cached_property
    def _symbol_table(self) -> np.ndarray:
        table = np.arange(_NUM_CODE_POINTS) + self.size
        table[list(self.characters)] = list(self.characters.values())
        return table

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pair_keys)

    @cached_property
    def merges(self) -> dict[int, int]:
        """Mapping from `pair_key` to merged piece id, for scalar lookups."""
        return dict(zip(self.pair_keys.tolist(), self.pair_pieces.tolist()))

    def to_symbols(self, text: str) -> np.ndarray:
        return self._symbol_table[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def may_join(self, left: str, right: str) -> bool:
        """Return whether the two characters are adjacent in any piece."""
        return pair_key(*self.to_symbols(left + right).tolist()) in self.merges

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair in `pair_pieces`, or -1 if it occurs in no piece."""
        return self._pair_index.get_indexer(pair_key(left, right))

    def to_pieces(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and per-symbol offsets, using byte fallback for OOV characters."""
        is_oov = symbols >= self.size
        oov_chars = pa.array(
            map(chr, (symbols[is_oov] - self.size).tolist()), pa.large_string()
        )
        oov_bytes, oov_lengths = unpack(oov_chars, np.uint8)
        lengths = np.ones(len(symbols), np.int64)
        lengths[is_oov] = oov_lengths
        piece_ids = np.repeat(symbols.astype(np.int32), lengths)
        piece_ids[piece_ids >= self.size] = self.byte_pieces[oov_bytes]
        return piece_ids, lengths_to_offsets(lengths)


def pair_key(left, right):
    """Pack two symbols into one integer key. Works element-wise on arrays."""
    return left << 24 | right


def _build_merge_table(
    piece_to_id: dict[str, int], vocab_size: int
) -> dict[tuple[int, int], int]:
    symbols = {
        char: vocab_size + ord(char) for text in piece_to_id for char in text
    } | piece_to_id
    merge_table = {}
    for text, piece_id in piece_to_id.items():
        for split in range(1, len(text)):
            merge_table.setdefault(
                (symbols[text[split - 1]], symbols[text[split]]), NO_PIECE
            )
            if text[:split] in symbols and text[split:] in symbols:
                merge_table[symbols[text[:split]], symbols[text[split:]]] = piece_id
    return merge_table
