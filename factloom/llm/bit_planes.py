"""A file format for token ids: fixed-size blocks, transposed into independently compressed planes.

The high bits of ids have much lower entropy than the low bits, and bits beyond the vocabulary size are all zero.
Storing planes separately lets each compress by its own statistics. Planes above a block's largest id are omitted.

File layout (all integers are little-endian):

    chunks          per block and plane, lowest plane first, a zstandard frame with a checksum
    chunk index     per block and plane, the frame length as uint32; 0 for an omitted plane
    document index  per document, its id and token count as int64
    footer          ids per block, bits per plane, block count and document count as uint64, then ``MAGIC``
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from factloom.llm import ragged
from factloom.llm.piece_cache import TOKEN_TYPE

MAGIC = b"IDPLANE1"
_FOOTER = struct.Struct("<4Q8s")


@dataclass(frozen=True)
class Layout:
    """The number of token ids per block and the plane width (1 or 8 bits)."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("a block needs an id or more, and a plane has 1 or 8 bits")

    @property
    def planes(self) -> int:
        """The number of planes in a 32-bit id."""
        return 32 // self.plane_bits

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        """Split a block into planes, up to the highest nonzero plane."""
        shifts = range(0, int(ids.max()).bit_length(), self.plane_bits)
        planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
        return [
            (plane if self.plane_bits == 8 else np.packbits(plane & 1)).tobytes()
            for plane in planes
        ]

    def restore(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct ``count`` token ids from their planes."""
        ids = np.zeros(count, TOKEN_TYPE)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype(TOKEN_TYPE) << (plane_index * self.plane_bits)
        return ids


class Writer:
    """Writes documents to a single file, buffering less than one block of token ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: Layout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, TOKEN_TYPE)
        self._frame_lengths: list[list[int]] = []
        self._documents: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their ``token_counts`` and concatenated ``token_ids``."""
        self._documents.append(np.column_stack([doc_ids, token_counts]).astype("<i8"))
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(
            token_ids
        )
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and the footer."""
        if len(self._waiting):
            self._write_block()
        self._sink.write(np.array(self._frame_lengths, "<u4").tobytes())
        self._sink.write(b"".join(part.tobytes() for part in self._documents))
        n_blocks = len(self._frame_lengths)
        self._sink.write(
            _FOOTER.pack(
                self._layout.block_ids,
                self._layout.plane_bits,
                n_blocks,
                self.n_docs,
                MAGIC,
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        frames = [
            self._compressor.compress(plane) for plane in self._layout.transpose(block)
        ]
        self._sink.write(b"".join(frames))
        self._frame_lengths.append(
            [len(frame) for frame in frames] + [0] * (self._layout.planes - len(frames))
        )


class Reader:
    """Random-access file reader. Document i has id ``doc_ids[i]`` and spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        footer_start = max(source.size() - _FOOTER.size, 0)
        footer = source.read_at(_FOOTER.size, footer_start)
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a whole file of token ids")
        block_ids, plane_bits, n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        self._source = source
        self._layout = Layout(block_ids, plane_bits)
        n_frames = n_blocks * self._layout.planes
        index_bytes = 4 * n_frames + 16 * n_docs
        indexes = source.read_at(index_bytes, footer_start - index_bytes)
        self._frame_lengths = np.frombuffer(indexes, "<u4", n_frames).reshape(
            n_blocks, self._layout.planes
        )
        self._chunk_offsets = ragged.counts_to_offsets(
            self._frame_lengths.sum(1, dtype=np.int64)
        )
        self.doc_ids, token_counts = (
            np.frombuffer(indexes[4 * n_frames :], "<i8").reshape(n_docs, 2).T
        )
        self.offsets = ragged.counts_to_offsets(token_counts)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, fetching only the chunks that contain them."""
        block_size = self._layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_TYPE), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._chunk_offsets[block_index : block_index + 2]
        chunk = pa.BufferReader(self._source.read_at(end - start, start))
        planes = [
            zstandard.decompress(chunk.read(length))
            for length in self._frame_lengths[block_index]
            if length
        ]
        block_size = self._layout.block_ids
        return self._layout.restore(
            planes, min(block_size, self.offsets[-1] - block_index * block_size)
        )
