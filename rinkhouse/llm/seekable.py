"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard
from xxhash import xxh64_intdigest

# The format's magic numbers and layouts, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")  # skippable magic, seek table size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # number of frames, descriptor, seekable magic


class SeekableWriter:
    """Packs whole records into frames of about `frame_bytes`, so reading a record decompresses only one frame."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(
            _ENTRY.pack(len(frame), len(self._pending), _checksum(self._pending))
        )
        self._pending = bytearray()


class SeekableReader:
    """Reads individual frames from a file written by `SeekableWriter`. Raises `ValueError` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER.size
        if table_end < _HEADER.size:
            raise ValueError("the file is too short to hold a seek table")
        num_frames, descriptor, magic = _FOOTER.unpack(
            self._read(table_end, _FOOTER.size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table with checksums")
        self._entries = list(
            _ENTRY.iter_unpack(
                self._read(
                    table_end - num_frames * _ENTRY.size, num_frames * _ENTRY.size
                )
            )
        )
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def frame(self, index: int) -> bytes:
        """Return the decompressed bytes of a frame after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._offsets[index], compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
