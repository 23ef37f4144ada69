"""A Merkle tree tile that caches the SHA-256 midstates of its parent nodes.

A parent is the hash of its children's concatenated lowercase hex digests. While hashing, the state
is saved before each child. To recompute the parent with one child replaced, hashing resumes from
that state with the replacement and the right siblings; the left siblings are never rehashed.
"""

import hashlib
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

DIGEST_CHARS = 64


class ProofStep(NamedTuple):
    """One level of a proof: the hash state before a child, and its left and right siblings."""

    state: "hashlib._Hash"
    left: bytes
    right: bytes


def build_proof_steps(siblings: Iterable[tuple[bytes, bytes]]) -> list[ProofStep]:
    """Build steps from sibling pairs. Hash states can't be serialized, so tasks rebuild them."""
    return [ProofStep(hashlib.sha256(left), left, right) for left, right in siblings]


def compute_root(digest: bytes, path: Iterable[ProofStep]) -> bytes:
    """Compute the root digest by hashing `digest` up the proof path."""
    for step in path:
        state = step.state.copy()
        state.update(digest + step.right)
        digest = state.hexdigest().encode()
    return digest


def _hash_children(children: Sequence[bytes]) -> tuple[bytes, list[ProofStep]]:
    state = hashlib.sha256()
    steps = []
    joined = b"".join(children)
    for start, child in zip(range(0, len(joined), DIGEST_CHARS), children):
        steps.append(
            ProofStep(state.copy(), joined[:start], joined[start + DIGEST_CHARS :])
        )
        state.update(child)
    return state.hexdigest().encode(), steps


class MerkleTile:
    """A subtree of consecutive nodes from one level, and their ancestors up to `levels` above.

    `width` is the node count of that entire tree level. A level with multiple nodes always has a
    parent level, even if this tile holds only one of those nodes.
    """

    def __init__(
        self, digests: Sequence[bytes], width: int, fan_out: int, levels: int
    ) -> None:
        self._fan_out, self._levels = fan_out, []
        while len(self._levels) < levels and fan_out ** len(self._levels) < width:
            digests, steps_by_parent = zip(
                *map(_hash_children, batched(digests, fan_out))
            )
            self._levels.append([step for steps in steps_by_parent for step in steps])
        (self.top,) = digests

    def path(self, index: int) -> list[ProofStep]:
        """Return the proof steps from the node at `index` in the tile up to the tile's root."""
        return [
            steps[index // self._fan_out**level]
            for level, steps in enumerate(self._levels)
        ]
