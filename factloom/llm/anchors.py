"""Near-duplicate detection against reference texts, using exact n-gram matches as anchors."""

from collections.abc import Iterator

import numpy as np

from factloom.llm import ragged
from factloom.llm.hashing import combine, ngram_hashes
from factloom.llm.latent_space import Passages

_MAX_SEGMENT_TERMS = 3
_VALUES_PER_CHUNK = 1 << 18


def _slices(counts: np.ndarray) -> Iterator[slice]:
    """Yield slices that group lists of the given lengths into chunks with a bounded number of values."""
    for start, length in zip(
        *ragged.find_runs(ragged.counts_to_offsets(counts)[:-1] // _VALUES_PER_CHUNK)
    ):
        yield slice(start, start + length)


class _HashPrefilter:
    """Approximate membership filter for hashes, with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray):
        num_bits = max(len(hashes).bit_length() + 3, 18)
        self._shift = 64 - num_bits
        self._slots = np.zeros(1 << num_bits, bool)
        self._slots[hashes >> self._shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots.take((hashes >> self._shift).view(np.int64))


class Anchors:
    """Hash index of the n-grams of length ``size`` that start at ``positions`` in ``items.all_terms``."""

    def __init__(self, items: Passages, positions: np.ndarray, size: int):
        hashes = ngram_hashes(items.all_terms, size)[positions]
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._places = positions[order]
        self._size = size
        self._sieve = _HashPrefilter(hashes)

    def find(self, texts: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every occurrence of an indexed n-gram within a text, as batches of (text positions, item positions)."""
        hashes = ngram_hashes(texts.all_terms, self._size)
        text_pos = np.flatnonzero(self._sieve.passes(hashes))
        text_pos = text_pos[
            text_pos + self._size <= texts.offsets[texts.text_at(text_pos) + 1]
        ]
        starts = np.searchsorted(self._hashes, hashes[text_pos])
        counts = np.searchsorted(self._hashes, hashes[text_pos], "right") - starts
        for chunk in _slices(counts):
            yield np.repeat(text_pos[chunk], counts[chunk]), self._places[
                ragged.concat_ranges(starts[chunk], counts[chunk])
            ]


def deduplicate_alignments(
    texts: Passages, items: Passages, text_pos: np.ndarray, item_pos: np.ndarray
) -> np.ndarray:
    """Return the index of the first position pair for each distinct (text, item, offset) alignment."""
    keys = text_pos - item_pos, items.text_at(item_pos), texts.text_at(text_pos)
    order = np.lexsort(keys)
    return order[ragged.find_runs(*(key[order] for key in keys))[0]]


class NearDuplicateMatcher:
    """Finds every copy of an item with at most ``1 - min_overlap`` of its terms substituted, deleted or inserted.

    An item that allows k edits is split into k + 1 segments, so at least one segment matches exactly. A window of
    roughly the item's length around that match must then contain enough of the item's terms.
    """

    def __init__(self, items: Passages, min_overlap: float):
        lengths = np.diff(items.offsets)
        self._items, self._lengths = items, lengths
        self._edits = lengths - np.clip(
            np.ceil(min_overlap * lengths - 1e-9).astype(np.int64), 1, lengths
        )
        self._members = _HashPrefilter(combine(items.all_terms, ragged.owners(lengths)))
        segment_counts = (self._edits + 1) * (lengths > 0)
        item_idx = ragged.owners(segment_counts)
        segment_idx = ragged.concat_ranges(0, segment_counts)
        positions = (
            items.offsets[item_idx]
            + segment_idx * lengths[item_idx] // segment_counts[item_idx]
        )
        sizes = np.minimum(
            lengths[item_idx] // segment_counts[item_idx], _MAX_SEGMENT_TERMS
        )
        self._pieces = [
            Anchors(items, positions[sizes == size], size)
            for size in np.unique(sizes).tolist()
        ]

    def find(self, texts: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of aligned (text positions, item positions), with at least one pair per near-duplicate."""
        for anchors in self._pieces:
            for text_pos, item_pos in anchors.find(texts):
                unique_idx = deduplicate_alignments(
                    texts, self._items, text_pos, item_pos
                )
                yield from self._with_enough_terms(
                    texts, text_pos[unique_idx], item_pos[unique_idx]
                )

    def _with_enough_terms(
        self, texts: Passages, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text_idx = texts.text_at(text_pos)
        item_idx = self._items.text_at(item_pos)
        starts = text_pos - item_pos + self._items.offsets[item_idx]
        lengths = self._lengths[item_idx]
        max_edits = self._edits[item_idx]
        window_starts = np.maximum(starts - max_edits, texts.offsets[text_idx])
        counts = (
            np.minimum(starts + lengths + max_edits, texts.offsets[text_idx + 1])
            - window_starts
        )
        for chunk in _slices(counts):
            terms = texts.all_terms[
                ragged.concat_ranges(window_starts[chunk], counts[chunk])
            ]
            in_item = self._members.passes(
                combine(terms, np.repeat(item_idx[chunk], counts[chunk]))
            )
            is_match = (
                np.add.reduceat(in_item, ragged.counts_to_offsets(counts[chunk])[:-1])
                >= lengths[chunk] - max_edits[chunk]
            )
            yield text_pos[chunk][is_match], item_pos[chunk][is_match]
