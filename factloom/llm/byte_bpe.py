"""Byte-level byte-pair encoding (BPE) using a bucket queue backed by a hierarchical bitmap.

The bytes of the pre-tokens form a linked list. Each mergeable adjacent pair is queued in the bucket for its rank,
and find-first-set on the bitmap gives the next rank to merge. Entries invalidated by an earlier merge are skipped
(lazy deletion). No step scans the list, so a pre-token of millions of bytes costs no more per byte than a word.

Token ids are serialized as little-endian unsigned 32-bit integers.
"""

import base64
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from factloom.llm import ragged
from factloom.llm.batches import annotate
from factloom.llm.piece_cache import TOKEN_TYPE, PieceCache, split_ids

# Standard pre-tokenization pattern for byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGED = -1


class RankQueue:
    """A bucket queue of positions for ranks below ``size``. A set bit marks an active bucket or lower-level word."""

    def __init__(self, size: int):
        self.buckets: list[list[int] | None] = [None] * size
        self._levels = [[0] * ((size >> 6) + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) >> 6) + 1))

    def open(self, rank: int) -> list[int]:
        """Create and return the bucket for ``rank``, which must not already have one."""
        bucket = self.buckets[rank] = []
        for level in self._levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6
        return bucket

    def lowest(self) -> int:
        """Return the lowest rank with a bucket, or ``size`` if the queue is empty."""
        if not self._levels[-1][0]:
            return len(self.buckets)
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        return rank

    def take(self, rank: int) -> list[int]:
        """Remove a bucket and return its positions in ascending order."""
        positions, self.buckets[rank] = sorted(self.buckets[rank]), None
        for level in self._levels:
            level[rank >> 6] ^= 1 << (rank & 63)
            rank >>= 6
            if level[rank]:
                break
        return positions


class _TokenLinkedList:
    """A doubly linked list of tokens indexed by starting byte offset, with the merge rank of each adjacent pair."""

    def __init__(
        self, tokens: np.ndarray, pair_ranks: np.ndarray, merges: list[dict[int, int]]
    ):
        self.tokens = tokens.tolist()
        self._pair_ranks = pair_ranks.tolist()
        self._merges = merges
        self._none = len(merges) - 1
        positions = list(range(-1, len(tokens) + 1))
        self._before = positions[:-2]
        self._after = positions[2:]
        self._queue = RankQueue(self._none)
        order = np.argsort(pair_ranks, kind="stable")[
            : np.count_nonzero(pair_ranks != self._none)
        ]
        for start, count in zip(*ragged.find_runs(pair_ranks[order])):
            self._queue.open(self._pair_ranks[order[start]]).extend(
                order[start : start + count].tolist()
            )

    def merge_below(self, limit: int) -> None:
        """Apply all merges ranked below ``limit``, lowest rank first, breaking ties from left to right."""
        tokens = self.tokens
        pair_ranks = self._pair_ranks
        prev_links = self._before
        next_links = self._after
        merges = self._merges
        sentinel = self._none
        queue = self._queue
        buckets = self._queue.buckets
        while (rank := queue.lowest()) < limit:
            right_merges = merges[rank]
            for pos in queue.take(rank):
                if pair_ranks[pos] != rank:
                    continue
                prev_pos = prev_links[pos]
                removed_pos = next_links[pos]
                next_pos = next_links[pos] = next_links[removed_pos]
                prev_links[next_pos] = pos
                tokens[pos] = rank
                tokens[removed_pos] = pair_ranks[removed_pos] = _MERGED
                left_rank = pair_ranks[prev_pos] = merges[tokens[prev_pos]].get(
                    rank, sentinel
                )
                right_rank = pair_ranks[pos] = right_merges.get(
                    tokens[next_pos], sentinel
                )
                if left_rank != sentinel:
                    (buckets[left_rank] or queue.open(left_rank)).append(prev_pos)
                if right_rank != sentinel:
                    (buckets[right_rank] or queue.open(right_rank)).append(pos)
                if left_rank < rank or right_rank < rank:
                    self.merge_below(rank)


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and the priority of the merges that produce it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        # The highest rank plus one is the "no token" sentinel, marking pre-token boundaries and unmergeable pairs.
        self._none = max(ranks.values()) + 1

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._ranks, self._pattern.pattern)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as packed token ids."""
        pieces = [
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts
        ]
        return self._cache.encode(pa.array(pieces, pa.list_(pa.string())))

    def decode(self, packed: Sequence[bytes]) -> pa.BinaryArray:
        """Decode each sequence of packed token ids to bytes. Raise ``ValueError`` on an unknown id."""
        ids = np.frombuffer(b"".join(packed), TOKEN_TYPE)
        tokens = self._tokens.take(np.minimum(ids, self._none))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        return pc.binary_join(
            ragged.to_list_array(
                [len(seq) // TOKEN_TYPE.itemsize for seq in packed], tokens
            ),
            b"",
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(tokens_by_rank.get, range(self._none + 1)), pa.binary())

    @cached_property
    def _merges(self) -> list[dict[int, int]]:
        """The merge lookup table: ``merges[left][right]`` is the rank of the merged token."""
        merges: list[dict[int, int]] = [{} for _ in range(self._none + 1)]
        for token, rank in self._ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self._ranks and token[split:] in self._ranks:
                    merges[self._ranks[token[:split]]][
                        self._ranks[token[split:]]
                    ] = rank
        return merges

    @cached_property
    def _byte_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Rank lookup tables for single bytes and byte pairs. Index 256 marks a pre-token boundary."""
        byte_ranks = [*(self._ranks[bytes([byte])] for byte in range(256)), self._none]
        pair_ranks = [
            [self._merges[left].get(right, self._none) for right in byte_ranks]
            for left in byte_ranks
        ]
        return np.array(byte_ranks), np.array(pair_ranks)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode all ``pieces`` with one linked list and queue. A piece in the vocabulary maps to its own token id."""
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        data = np.insert(
            data, ragged.counts_to_offsets([len(piece) for piece in pieces]), 256
        )
        byte_ranks, pair_ranks = self._byte_tables
        linked_list = _TokenLinkedList(
            byte_ranks[data], pair_ranks[data, np.roll(data, -1)], self._merges
        )
        linked_list.merge_below(self._none)
        tokens = np.array(linked_list.tokens)
        merged = split_ids(tokens[tokens != _MERGED][1:], self._none)
        piece_ranks = map(self._ranks.get, pieces)
        return [
            ids if rank is None else rank.to_bytes(4, "little")
            for ids, rank in zip(merged, piece_ranks)
        ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding the packed ``token_ids`` and their count ``n_tokens`` to ``docs``.

    ``and_decode`` also adds the output of ``decode``, avoiding a second Python process per task. Rows are encoded
    independently, without special tokens. Null text is treated as empty and yields no tokens. Existing columns with
    the output names are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts):
        packed = broadcast_vocab.value.encode(texts)
        decoded = [broadcast_vocab.value.decode(packed)] if and_decode else []
        return packed, [len(ids) // TOKEN_TYPE.itemsize for ids in packed], *decoded

    return annotate(
        docs,
        encode_batch,
        "token_ids binary, n_tokens long" + (", decoded binary" if and_decode else ""),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null is treated as empty; unknown ids raise an error."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return annotate(
        df,
        lambda packed: [broadcast_vocab.value.decode(packed)],
        "decoded binary",
        ["token_ids"],
    )
