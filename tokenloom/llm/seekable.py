"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Constants defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_TABLE_HEADER = struct.Struct("<II")
_SIZES = struct.Struct("<II")
_SIZES_AND_CHECKSUM = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame, self._table = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._table), len(self._frame) - len(record)

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        seek_table = b"".join(self._table) + _FOOTER.pack(
            len(self._table), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            _TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._table.append(_SIZES.pack(len(compressed), len(self._frame)))
            self._frame = bytearray()


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` if the table is missing or invalid."""

    def __init__(self, file: pa.NativeFile):
        file_size = file.size()
        if file_size < _TABLE_HEADER.size + _FOOTER.size:
            raise ValueError("the file is too short for a seek table")
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, file_size - _FOOTER.size)
        )
        entry_format = _SIZES_AND_CHECKSUM if flags & CHECKSUM_FLAG else _SIZES
        table_start = file_size - _FOOTER.size - n_frames * entry_format.size
        if magic != SEEKABLE_MAGIC or table_start < _TABLE_HEADER.size:
            raise ValueError("the file does not end in a seek table")
        entries = entry_format.iter_unpack(
            file.read_at(n_frames * entry_format.size, table_start)
        )
        self._offsets = list(accumulate((entry[0] for entry in entries), initial=0))
        if self._offsets[-1] != table_start - _TABLE_HEADER.size:
            raise ValueError("the seek table does not fit the frames")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
