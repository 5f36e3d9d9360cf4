"""Vectorized word tokenization for batches of UTF-8 texts, with no per-word Python overhead."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from factloom.llm import ragged
from factloom.llm.hashing import combine, hash_spans, mix

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE_CODE = 32
_PADDING = 8


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, as spans of ``units``: the texts' bytes or code points, delimited by spaces."""

    units: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(
        self, indices: np.ndarray | slice = slice(None), seed: int = 0
    ) -> np.ndarray:
        """Hash each word selected by ``indices``."""
        width = self.units.itemsize
        return hash_spans(
            self.units.view(np.uint8),
            self.starts[indices] * width,
            self.ends[indices] * width,
            seed,
        )

    def character_grams(
        self, indices: np.ndarray, orders: Sequence[int], bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the character n-grams of the selected words, each space-padded at both ends, to ``bits`` bits.

        Returns a matrix with a row per order and a column per start position, and the number of positions per word.
        The value 0 is reserved for n-grams that would run past the end of their word.
        """
        position_counts = self.ends[indices] - self.starts[indices] + 1
        positions = ragged.concat_ranges(self.starts[indices] - 1, position_counts)
        remaining = np.repeat(self.ends[indices] + 1, position_counts) - positions
        hashes, rows = mix(self.units[positions]), []
        for order in range(1, max(orders) + 1):
            if order > 1:
                hashes = combine(hashes, self.units[positions + (order - 1)])
            if order in orders:
                rows.append(
                    np.maximum((hashes >> (64 - bits)).astype(np.int32), 1)
                    * (remaining >= order)
                )
        return np.stack(rows), position_counts


def _words(units: np.ndarray, in_word: np.ndarray, lengths: list[int]) -> WordSpans:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    text_starts = ragged.counts_to_offsets(np.array(lengths, np.int64) + 1) + 1
    return WordSpans(
        units, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def split_words(texts: Sequence[bytes]) -> WordSpans:
    """Split on ASCII whitespace without normalization, equivalent to matching ``WORD_PATTERN``."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * _PADDING]), np.uint8)
    return _words(
        data,
        (data != _SPACE_CODE) & ((data < 9) | (data > 13)),
        [len(text) for text in texts],
    )


@cache
def _build_case_fold_table(categories: str) -> np.ndarray:
    chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in categories
            else _SPACE_CODE
        )
        for char in chars
    )
    return np.fromiter(folded, np.uint32)


def split_terms(texts: Sequence[bytes], digits: bool = True) -> WordSpans:
    """Tokenize into lowercased runs of Unicode letters, marks and, optionally, digits."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *decoded, " " * _PADDING]).encode("utf-32-le"), np.uint32
    )
    units = _build_case_fold_table("LMN" if digits else "LM").take(code_points)
    return _words(units, units != _SPACE_CODE, [len(text) for text in decoded])
