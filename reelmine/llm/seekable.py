"""Reader and writer for token files in the Zstandard seekable format, one frame per document.

    frame, frame, ...    one document's token ids (little-endian), compressed independently
    skippable frame      bytes per token id, number of leading null doc ids, checksum, all doc ids
    skippable frame      seek table: per-frame compressed size, decompressed size and checksum,
                         followed by the frame count

Any Zstandard tool can decompress a whole file into a raw stream of token ids.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import pairwise
from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from reelmine.llm.buffers import lengths_to_offsets, spans_by_size

# Constants defined by the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"

_DOC_IDS_MAGIC = 0x184D2A50
_DOC_IDS_HEADER_FORMAT = "<III"
_READ_BYTES = 4 << 20


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class TokenFileWriter:
    """Streaming token file writer. Documents must be sorted by ascending id, nulls first."""

    def __init__(self, sink: BinaryIO, id_type: np.dtype, level: int = 1) -> None:
        self._sink, self._id_type = sink, id_type
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = bytearray()
        self._n_null_ids = self.n_docs = self.n_tokens = 0

    def write(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append one frame per document; ``offsets`` are document boundaries in ``token_ids``."""
        token_ids = token_ids.astype(self._id_type, copy=False)
        frames = []
        for start, end in pairwise(offsets.tolist()):
            content = token_ids[start:end].tobytes()
            frames.append(self._compressor.compress(content))
            self._entries += pack(
                _ENTRY_FORMAT, len(frames[-1]), len(content), _checksum(content)
            )
        self._sink.write(b"".join(frames))
        self._doc_ids += doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        self._n_null_ids += doc_ids.null_count
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Append the doc ids and the seek table."""
        checksum = _checksum(self._doc_ids)
        header = pack(
            _DOC_IDS_HEADER_FORMAT, self._id_type.itemsize, self._n_null_ids, checksum
        )
        id_frame = _build_skippable_frame(_DOC_IDS_MAGIC, header + self._doc_ids)
        entries = self._entries + pack(_ENTRY_FORMAT, len(id_frame), 0, _checksum(b""))
        footer = pack(_FOOTER_FORMAT, self.n_docs + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._sink.write(
            id_frame + _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)
        )


class TokenFile:
    """Random-access token file reader that addresses documents by frame index.

    ``doc_ids`` holds each frame's document id, and ``starts`` its token offset in the file.
    """

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        file_end = source.seek(0, io.SEEK_END)
        table_end = file_end - calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = unpack(
            _FOOTER_FORMAT, self._bytes(table_end, file_end)
        )
        _require(
            (flags, magic) == (_CHECKSUM_FLAG, _SEEKABLE_MAGIC),
            "no seek table at the end",
        )
        table_start = table_end - n_frames * calcsize(_ENTRY_FORMAT)
        seek_table = np.frombuffer(self._bytes(table_start, table_end), "<u4").reshape(
            -1, 3
        )
        self._frame_sizes, content_sizes, self._checksums = seek_table.T
        self._places = lengths_to_offsets(self._frame_sizes)
        _require(
            self._places[-1] + calcsize(_SKIPPABLE_HEADER_FORMAT) == table_start,
            "wrong frame sizes",
        )

        id_frame = self._bytes(
            self._places[-2] + calcsize(_SKIPPABLE_HEADER_FORMAT), self._places[-1]
        )
        bytes_per_token, self._n_null_ids, checksum = unpack_from(
            _DOC_IDS_HEADER_FORMAT, id_frame
        )
        _require(
            _checksum(id_frame[calcsize(_DOC_IDS_HEADER_FORMAT) :]) == checksum,
            "damaged doc ids",
        )
        doc_ids = np.frombuffer(id_frame[calcsize(_DOC_IDS_HEADER_FORMAT) :], "<i8")
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self.doc_ids = pa.array(
            doc_ids, mask=np.arange(len(doc_ids)) < self._n_null_ids
        )
        self.starts = lengths_to_offsets(content_sizes[:-1]) // bytes_per_token

    def frames_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the frame indices for ``doc_ids`` in file order, ignoring ids not in the file."""
        non_null_ids = self.doc_ids[self._n_null_ids :].to_numpy()
        return self._n_null_ids + np.flatnonzero(np.isin(non_null_ids, doc_ids))

    def read(self, frames: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each frame's token ids after verifying its checksum.

        Only the requested frames are fetched, and reads of adjacent frames are coalesced.
        """
        decompressor = zstandard.ZstdDecompressor()
        for adjacent in np.split(frames, np.flatnonzero(np.diff(frames) != 1) + 1):
            for first, end in spans_by_size(self._frame_sizes[adjacent], _READ_BYTES):
                offsets = self._places[adjacent[first] : adjacent[end - 1] + 2]
                data = memoryview(self._bytes(offsets[0], offsets[-1]))
                for frame, (start, stop) in zip(
                    adjacent[first:end], pairwise(offsets - offsets[0])
                ):
                    try:
                        content = decompressor.decompress(data[start:stop])
                    except zstandard.ZstdError as error:
                        raise CorruptTokenFileError(
                            f"damaged frame {frame}: {error}"
                        ) from error
                    _require(
                        _checksum(content) == self._checksums[frame],
                        f"damaged frame {frame}",
                    )
                    yield np.frombuffer(content, self._id_type)

    def _bytes(self, start: int, end: int) -> bytes:
        _require(start >= 0, "the file is cut short")
        self._source.seek(int(start))
        return self._source.read(int(end - start))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptTokenFileError(message)
