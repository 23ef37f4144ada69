"""Group a task's records by content in bounded memory using Grace hashing.

Records that fit in memory go directly into an open-addressing hash table. Otherwise they are
hash-partitioned into spill files, and any file whose distinct contents still don't fit is
recursively repartitioned with a new seed. Duplicates take no extra space in the table, so the
recursion terminates regardless of group size.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from growthcast.llm.arrays import as_bytes, hash_strings
from growthcast.llm.texts import Batches
from growthcast.sources.filesystem import resolve_arrow_path

_FIELDS = ["content", "length", "id", "copies"]
# Approximate memory overhead per table entry, excluding its content.
_ENTRY_BYTES = 256


@dataclass(slots=True)
class DuplicateGroup:
    """A group of records with identical content."""

    content: bytes
    size: int = 0
    preference: tuple | None = None  # sort key of the record to keep; the lowest wins
    keep_id: int | None = None
    keep_position: int = -1


class ContentHashTable:
    """Open-addressing hash table with linear probing. Keys match on full content, not on hash."""

    def __init__(
        self, max_bytes: int, hasher: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
    ):
        # Every entry counts against the memory budget, so the load factor never exceeds 0.5.
        self._slots: list[DuplicateGroup | None] = [None] * (
            2 * (max_bytes // _ENTRY_BYTES + 2)
        )
        self._hasher = hasher
        self._room = max_bytes
        self._entries = 0

    @property
    def overflows(self) -> bool:
        """Whether the table is over budget. One entry always fits, as it can't be partitioned."""
        return self._room < 0 and self._entries > 1

    def group_of(self, content: bytes) -> DuplicateGroup:
        """Return the group for `content`, creating it if it doesn't exist."""
        slot = self._hasher(content) % len(self._slots)
        while (group := self._slots[slot]) is not None:
            if group.content == content:
                return group
            slot = (slot + 1) % len(self._slots)
        self._slots[slot] = group = DuplicateGroup(content)
        self._room -= len(content) + _ENTRY_BYTES
        self._entries += 1
        return group


# A record batch, each record's final duplicate group, and a mask of the records to keep.
ResolvedBatch = tuple[pa.RecordBatch, list[DuplicateGroup | None], np.ndarray]


@dataclass(frozen=True)
class GraceHashDeduplicator:
    """Resolves duplicates using `content`, `length`, `id` and `copies`; other columns pass through.

    Each group keeps its longest record, breaking ties by smallest id, nulls last. Records with null
    content belong to no group. Each task attempt spills to its own directory under `spill_uri` and
    deletes it on completion.
    """

    spill_uri: str
    table_bytes: int
    fan_out: int = 16

    def settle(self, records: Batches) -> Iterator[ResolvedBatch]:
        records = iter(records)
        buffer = []
        buffer_bytes = 0
        for batch in records:
            buffer.append(batch)
            buffer_bytes += batch.nbytes + _ENTRY_BYTES * batch.num_rows
            if buffer_bytes > self.table_bytes:
                drained = (buffer.pop(0) for _ in range(len(buffer)))
                yield from self._settle_in_buckets(chain(drained, records), depth=1)
                return
        if buffer:
            yield from _probe(self._build(buffer, buffer_bytes), buffer)

    def _settle_in_buckets(
        self, records: Batches, depth: int
    ) -> Iterator[ResolvedBatch]:
        filesystem, root = resolve_arrow_path(self.spill_uri)
        folder = f"{root}/spill-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        try:
            for path in self._spill(records, filesystem, folder, depth):
                read_bucket = partial(_read_spill, filesystem, path)
                if table := self._build(read_bucket(), self.table_bytes):
                    yield from _probe(table, read_bucket())
                else:
                    yield from self._settle_in_buckets(read_bucket(), depth + 1)
        finally:
            filesystem.delete_dir(folder)

    def _spill(
        self, records: Batches, filesystem: FileSystem, folder: str, seed: int
    ) -> list[str]:
        """Hash-partition the records into at most `fan_out` spill files and return their paths."""
        writers = {}
        with ExitStack() as stack:
            for batch in records:
                buckets = (
                    hash_strings(batch["content"].fill_null(b""), seed) % self.fan_out
                )
                for bucket in np.unique(buckets):
                    path = f"{folder}/{bucket}.arrow"
                    if path not in writers:
                        stream = stack.enter_context(
                            filesystem.open_output_stream(path)
                        )
                        writers[path] = stack.enter_context(
                            pa.ipc.new_stream(stream, batch.schema)
                        )
                    writers[path].write_batch(batch.filter(buckets == bucket))
        return list(writers)

    @staticmethod
    def _build(records: Batches, max_bytes: int) -> ContentHashTable | None:
        """Build a hash table of duplicate groups, or return None if it overflows `max_bytes`."""
        table = ContentHashTable(max_bytes)
        rows = chain.from_iterable(
            zip(*b.select(_FIELDS).to_pydict().values()) for b in records
        )
        for position, (content, length, record_id, copies) in enumerate(rows):
            if content is None:
                continue
            group = table.group_of(content)
            if table.overflows:
                return None
            group.size += copies
            sort_key = (-length, record_id is None, record_id or 0)
            if group.preference is None or sort_key < group.preference:
                group.preference, group.keep_id = sort_key, record_id
                group.keep_position = position
        return table


def _read_spill(filesystem: FileSystem, path: str) -> Iterator[pa.RecordBatch]:
    with filesystem.open_input_stream(path) as stream:
        yield from pa.ipc.open_stream(stream)


def _probe(table: ContentHashTable, records: Batches) -> Iterator[ResolvedBatch]:
    """Look up each record's group. `records` must match the build input, in the same order."""
    offset = 0
    for batch in records:
        groups = [
            None if c is None else table.group_of(c) for c in as_bytes(batch["content"])
        ]
        positions = np.arange(offset, offset + batch.num_rows)
        yield batch, groups, positions == [
            group.keep_position if group else -1 for group in groups
        ]
        offset += batch.num_rows
