"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from growthcast.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. No record spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        offset = len(self._open_frame)
        self._open_frame += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _close_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._stream.write(frame)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(frame), len(self._open_frame))
            )
            self._open_frame.clear()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        end = file.size() - struct.calcsize(_FOOTER_FORMAT)
        if end < struct.calcsize(_HEADER_FORMAT):
            raise ValueError("The file is too short to hold a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(file.size() - end, end)
        )
        table_bytes = num_frames * struct.calcsize(_ENTRY_FORMAT)
        if magic != _SEEKABLE_MAGIC or flags or table_bytes > end:
            raise ValueError("The file does not end in a plain seek table")
        sizes = np.frombuffer(file.read_at(table_bytes, end - table_bytes), "<u4")
        self._file = file
        self._starts = lengths_to_offsets(sizes[::2]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. Raises on a checksum mismatch."""
        start, stop = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
