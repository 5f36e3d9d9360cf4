"""A tokenization cache that avoids re-encoding repeated pieces of text."""

from array import array
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factloom.llm import ragged
from factloom.llm.hashing import hash_spans

TOKEN_TYPE = np.dtype("<u4")
_CAPACITY_BYTES = 64 << 20
_SLOT_BITS = 22


def split_ids(ids: np.ndarray, separator: int) -> list[bytes]:
    """Split ``ids`` into segments terminated by ``separator`` and return each as packed bytes."""
    packed = ids.astype(TOKEN_TYPE).tobytes()
    itemsize = TOKEN_TYPE.itemsize
    ends = np.flatnonzero(ids == separator) * itemsize
    return [
        packed[start:end]
        for start, end in zip([0, *(ends + itemsize).tolist()], ends.tolist())
    ]


class _ByteStringPool:
    """An append-only pool of byte strings that avoids a Python object per entry. Index 0 is the empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    @property
    def size(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: Sequence[bytes]) -> np.ndarray:
        """Append ``values`` and return their indices."""
        start = len(self._offsets) - 1
        self._offsets.extend(accumulate(map(len, values), initial=self._offsets.pop()))
        self._data += b"".join(values)
        return np.arange(start, start + len(values))

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers).take(
            indices
        )


def _hash_to_slots(pieces: pa.BinaryArray) -> np.ndarray:
    offsets = ragged.counts_to_offsets(pc.binary_length(pieces).to_numpy())
    joined = pc.binary_join(ragged.to_list_array([len(pieces)], pieces), b"")[
        0
    ].as_py() + bytes(8)
    return (
        hash_spans(np.frombuffer(joined, np.uint8), offsets[:-1], offsets[1:])
        >> (64 - _SLOT_BITS)
    ).view(np.int64)


class PieceCache:
    """A memory-bounded cache of packed token ids per piece. The ``encode`` callback encodes cache misses in bulk.

    The cache is direct-mapped: a hash selects one candidate entry, and a byte comparison confirms the hit.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._pieces, self._ids, self._places = (
            _ByteStringPool(),
            _ByteStringPool(),
            np.zeros(1 << _SLOT_BITS, np.int32),
        )

    def encode(self, texts: pa.ListArray) -> list[bytes]:
        """Return the packed token ids of each text, given as a list of pieces."""
        if self._pieces.size + self._ids.size > _CAPACITY_BYTES:
            self._clear()
        pieces = texts.flatten().cast(pa.binary()).dictionary_encode()
        slots = _hash_to_slots(pieces.dictionary)
        pool_indices = self._places[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._pieces.take(pool_indices), pieces.dictionary)
        ).to_numpy()
        if len(misses):
            uncached_pieces = pieces.dictionary.take(misses).to_pylist()
            self._ids.extend(self._encode(uncached_pieces))
            pool_indices[misses] = self._places[slots[misses]] = self._pieces.extend(
                uncached_pieces
            )
        ids = self._ids.take(pool_indices).take(pieces.indices)
        return pc.binary_join(
            ragged.to_list_array(texts.value_lengths().to_numpy(), ids), b""
        ).to_pylist()
