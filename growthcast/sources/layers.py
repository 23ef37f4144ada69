"""Incremental outputs with tiered compaction to limit read amplification.

Each change is written as a separate version, called a *layer*. Every `fan_in` layers are compacted
into one, then every `fan_in` compacted layers, and so on, so each row is rewritten only a few times.
A compacted layer records the first version it covers, which lets readers walk the live layers from
newest to oldest while skipping superseded versions.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import lru_cache, partial

from growthcast.sources.filesystem import remove_folder
from growthcast.sources.outputs import ConcurrentWriteError, VersionedOutput, Version

_UPSERT_PREFIX = "upsert-"
_MERGED_SINCE_PREFIX = "merged-since-"


def _first_covered_version(layer: Version) -> int:
    """Return the first version a layer covers: itself for an upsert, 1 for a full snapshot."""
    if layer.label.startswith(_MERGED_SINCE_PREFIX):
        return int(layer.label.removeprefix(_MERGED_SINCE_PREFIX))
    return layer.number if layer.label.startswith(_UPSERT_PREFIX) else 1


def select_layers_to_compact(
    layers: Sequence[Version], fan_in: int
) -> Sequence[Version]:
    """Return the latest layers if they fill a tier, cascading to each tier their merge fills."""
    num_retained = len(layers)
    tier_span = fan_in
    carry = 0
    while True:
        start = num_retained
        while (
            start
            and layers[start - 1].number - _first_covered_version(layers[start - 1])
            < tier_span
        ):
            start -= 1
        if num_retained - start + carry < fan_in:
            return layers[num_retained:]
        num_retained = start
        tier_span = tier_span * fan_in
        carry = 1


class LayerStore:
    """Manages the layers of one output. The caller defines their contents and merge logic."""

    def __init__(self, output: VersionedOutput, fan_in: int = 8) -> None:
        self.output, self.fan_in = output, max(fan_in, 2)
        # Safe to cache: only versions before a committed one are looked up, and they are immutable.
        self._earlier = lru_cache(output.version)
        self._written: set[Version] = set()

    def live(self, head: Version | None) -> list[Version]:
        """Return the layers that make up the output as of `head`, oldest first."""
        layers = []
        while head:
            layers.append(head)
            head = self._earlier(_first_covered_version(head) - 1)
        return layers[::-1]

    def has_applied(self, change_id: str) -> bool:
        return self.output.has_label(_UPSERT_PREFIX + change_id)

    def add(
        self,
        head: Version | None,
        change_id: str,
        write: Callable[[str], object],
        merge: Callable[[Sequence[Version], str], object],
    ) -> Version:
        """Append a layer after `head` using `write`, then compact any full tiers using `merge`.

        Returns the last version written. Fails if another writer has published after `head`.
        """
        head = self.output.publish_after(head, write, _UPSERT_PREFIX + change_id)
        self._written.add(head)
        to_compact = select_layers_to_compact(self.live(head), self.fan_in)
        return self.combine(to_compact, merge) if to_compact else head

    def combine(
        self,
        layers: Sequence[Version],
        merge: Callable[[Sequence[Version], str], object],
    ) -> Version:
        """Compact the latest `layers` into one and return the resulting head version."""
        head = layers[-1]
        label = f"{_MERGED_SINCE_PREFIX}{_first_covered_version(layers[0])}"
        # A write conflict is harmless: the layers stay valid and a later compaction includes them.
        with suppress(ConcurrentWriteError):
            head = self.output.publish_after(head, partial(merge, layers), label)
            self._written.add(head)
        return head

    def expire(self, grace: int) -> None:
        """Delete layers written by this instance and compacted at least `grace` versions ago."""
        cutoff = max((version.number for version in self._written), default=0) - grace
        candidates = {version for version in self._written if version.number <= cutoff}
        if live_layers := self.live(self._earlier(cutoff)):
            for version in candidates.difference(live_layers):
                remove_folder(self.output.spark, version.path)
                self._written.remove(version)
