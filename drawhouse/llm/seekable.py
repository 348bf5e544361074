"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard tool can
decompress the file as usual.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_CHECKED_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if self._open_frame and len(self._open_frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._open_frame)))
        self._open_frame.clear()


class SeekableReader:
    """Provides random access to a file, reading only the seek table and the requested frames."""

    def __init__(self, source: BinaryIO, size: int):
        self._source = source
        if size < _TABLE_HEADER.size + _FOOTER.size:
            raise ValueError("the file is too short to hold a seek table")
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(size - _FOOTER.size, _FOOTER.size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file doesn't end in a seek table")
        entry_struct = _CHECKED_ENTRY if flags & _HAS_CHECKSUMS else _ENTRY
        seek_table = self._read(
            size - _FOOTER.size - num_frames * entry_struct.size,
            num_frames * entry_struct.size,
        )
        self._starts = [
            0,
            *accumulate(entry[0] for entry in entry_struct.iter_unpack(seek_table)),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress a frame. A corrupt frame fails its checksum and raises an error."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, offset: int, length: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(length)
