"""Byte-level BPE vocabulary and a backtracking encoder for pre-tokenized text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: merging the pair's bytes on their own yields the same two tokens. Each text has
exactly one such sequence, so it can be found by search instead of merging (van Antwerpen and
Neubeck, 2024). The search tries the longest matching token first, backtracks to shorter ones, and
never revisits a dead end, so it runs in linear time.

Bytes are stored as Latin-1 strings, one character per byte, because the automaton only matches
strings.
"""

import base64
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick

_PAIR_CACHE_SIZE = 2**18
_NO_TOKEN = -1


@dataclass(frozen=True)
class ByteVocabulary:
    """Maps token bytes to ranks, which serve as ids, and each merged token to its merge pair."""

    ranks: Mapping[bytes, int]
    halves: Mapping[int, tuple[int, int]]

    @classmethod
    def load(cls, path: str) -> "ByteVocabulary":
        """Load a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "ByteVocabulary":
        """Build a vocabulary. All bytes must be tokens, and merges must rank after their inputs."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("Ranks must be distinct and not negative")
        merges = (
            (rank, _find_last_merge(token, ranks)) for token, rank in ranks.items()
        )
        return cls(dict(ranks), {rank: pair for rank, pair in merges if pair})


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the pair of ids in the token's final merge, or None if no merge produces it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    max_rank = 0
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[pos : pos + 2], max_rank = [parts[pos] + parts[pos + 1]], max(
            max_rank, rank
        )
    if max_rank > ranks[token]:
        raise ValueError(f"The token {token!r} ranks before one that it is merged from")
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class BacktrackingEncoder:
    """BPE encoder for a single vocabulary. Built per task, with a bounded token-pair cache."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._halves = vocabulary.halves
        self._merged = {pair: token for token, pair in self._halves.items()}
        reachable = {
            token.decode("latin-1"): rank
            for token, rank in self._ranks.items()
            if len(token) == 1 or rank in self._halves
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = [0] * (max(reachable.values()) + 1)
        self._shorter = [_NO_TOKEN] * len(self._lengths)
        for token_str, token in reachable.items():
            self._automaton.add_word(token_str, token)
            prefixes = (token_str[:stop] for stop in range(len(token_str) - 1, 0, -1))
            prefix_ids = (
                reachable[prefix] for prefix in prefixes if prefix in reachable
            )
            self._lengths[token], self._shorter[token] = len(token_str), next(
                prefix_ids, _NO_TOKEN
            )
        self._automaton.make_automaton()
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: bytes) -> list[int]:
        """Return the piece's token ids. As in tiktoken, an exact vocabulary match skips merging."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self.compatible
        # Matches are ordered by end offset, so the longest match at each start is written last.
        longest_match = [0] * (len(piece) + 1)
        for last_index, token in self._automaton.iter(piece.decode("latin-1")):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens, start, token = [], 0, longest_match[0]
        while start < len(piece):
            if token == _NO_TOKEN:
                longest_match[start] = _NO_TOKEN
                start -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            end = start + lengths[token]
            if longest_match[end] != _NO_TOKEN and (
                not tokens or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                start, token = end, longest_match[end]
            else:
                token = next_prefix[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary in reverse order, checking for a cross-boundary merge
        that would apply first. Equal-rank merges apply left to right, so a cross-boundary merge
        wins a tie only against a merge on its right.
        """
        merge_pairs, rank_limit = self._halves, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False
