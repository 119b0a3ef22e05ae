"""Read and write token id files in the Zstandard seekable format.

A file stores its documents' concatenated little-endian token ids, so ``zstd -d`` yields one flat array::

    frame | frame | ... | document table | seek table

Frames are compressed independently, and both tables are skippable frames. The document table stores the token id width
and each document's id and length. The seek table stores each frame's compressed and uncompressed sizes and the low
32 bits of the XXH64 of its uncompressed bytes. Readers start at the footer and fetch only the frames they need.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from caselake.llm.arrays import lengths_to_offsets

# Magic numbers and layouts of the seekable format. The document table uses its own skippable-frame magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
DOCUMENT_TABLE_MAGIC = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
SEEK_FOOTER = struct.Struct("<IBI")
SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


class TokenFileWriter:
    """Streams documents to one file, using ``width`` bytes per token id and ``frame_tokens`` tokens per frame."""

    def __init__(self, stream: BinaryIO, width: int, frame_tokens: int, level: int = 3):
        self.n_tokens = 0
        self._stream = stream
        self._width = width
        self._frame_bytes = width * frame_tokens
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = b""
        self._frames = []
        self._documents = [np.empty(0, DOCUMENT_ENTRY)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        documents = np.empty(len(token_counts), DOCUMENT_ENTRY)
        documents["doc_id"], documents["id_is_null"] = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
        )
        documents["n_tokens"] = token_counts
        self._documents.append(documents)
        self.n_tokens += len(token_ids)
        buffer = self._pending + token_ids.astype(f"<u{self._width}").tobytes()
        full_frames_end = len(buffer) - len(buffer) % self._frame_bytes
        for start in range(0, full_frames_end, self._frame_bytes):
            self._write_frame(buffer[start : start + self._frame_bytes])
        self._pending = buffer[full_frames_end:]

    def finish(self) -> np.ndarray:
        """Flush the last frame, write both tables and return the document table entries."""
        if self._pending:
            self._write_frame(self._pending)
        documents = np.concatenate(self._documents)
        doc_table = _build_skippable_frame(
            DOCUMENT_TABLE_MAGIC,
            self._compressor.compress(bytes([self._width]) + documents.tobytes()),
        )
        seek_entries = np.array(
            [*self._frames, (len(doc_table), 0, _checksum(b""))], SEEK_ENTRY
        )
        footer = SEEK_FOOTER.pack(len(seek_entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(
            doc_table
            + _build_skippable_frame(SEEK_TABLE_MAGIC, seek_entries.tobytes() + footer)
        )
        return documents

    def _write_frame(self, data: bytes) -> None:
        frame = self._compressor.compress(data)
        self._stream.write(frame)
        self._frames.append((len(frame), len(data), _checksum(data)))


class TokenFile:
    """Reads individual documents from a seekable stream. ``frames_read`` counts the frames decompressed so far."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._frames = self._read_seek_table()
        self._stored_at, self._plain_at = lengths_to_offsets(
            self._frames["stored"]
        ), lengths_to_offsets(self._frames["plain"])
        doc_table = self._decompress(
            self._stored_at[-2] + SKIPPABLE_HEADER.size, self._stored_at[-1]
        )
        self._width = doc_table[0]
        documents = np.frombuffer(doc_table[1:], DOCUMENT_ENTRY)
        self._latest = (-1, b"")
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.offsets = lengths_to_offsets(documents["n_tokens"])
        self.frames_read = 0

    def read(self, position: int) -> np.ndarray:
        """Return the token ids of the document at index ``position`` in the file."""
        start, end = (self.offsets[position : position + 2] * self._width).tolist()
        chunks = []
        for frame_idx in range(
            self._plain_at.searchsorted(start, "right") - 1,
            self._plain_at.searchsorted(end),
        ):
            frame_start = int(self._plain_at[frame_idx])
            chunks.append(
                self._frame(frame_idx)[max(start - frame_start, 0) : end - frame_start]
            )
        return np.frombuffer(b"".join(chunks), f"<u{self._width}")

    def _frame(self, frame_idx: int) -> bytes:
        if self._latest[0] != frame_idx:
            data = self._decompress(*self._stored_at[frame_idx : frame_idx + 2])
            if (len(data), _checksum(data)) != self._frames[frame_idx].item()[1:]:
                raise CorruptTokenFileError(
                    f"frame {frame_idx} does not match the seek table"
                )
            self._latest = (frame_idx, data)
            self.frames_read += 1
        return self._latest[1]

    def _read_seek_table(self) -> np.ndarray:
        end = self._stream.seek(0, 2) - SEEK_FOOTER.size
        n_frames, flags, magic = SEEK_FOOTER.unpack(
            self._bytes(end, end + SEEK_FOOTER.size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise CorruptTokenFileError("the file does not end with a seek table")
        start = end - n_frames * SEEK_ENTRY.itemsize
        seek_entries = np.frombuffer(self._bytes(start, end), SEEK_ENTRY)
        if seek_entries["stored"].sum() + SKIPPABLE_HEADER.size != start:
            raise CorruptTokenFileError("the seek table does not add up to the file")
        return seek_entries

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return zstandard.decompress(self._bytes(int(start), int(end)))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(f"bytes {start} to {end}: {error}") from error

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("the file is too short")
        self._stream.seek(start)
        return self._stream.read(end - start)
