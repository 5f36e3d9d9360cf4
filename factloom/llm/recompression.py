"""Recompression: locally consistent parsing of a word sequence, so that identical passages share interior symbols.

Each level first replaces every run of one symbol, then every pair of a left and a right symbol, with a new symbol.
A symbol's id is the hash of its children, and one bit of the id marks it as left or right. All tasks therefore assign
the same ids without a shared dictionary, and all levels are computed in one pass over the texts.

Near the boundaries of a passage, the parse depends on the surrounding text. Each symbol therefore tracks the span of
words that determined it. The same span of words always produces the same symbol.
"""

from dataclasses import dataclass

import numpy as np

from factloom.llm import ragged
from factloom.llm.hashing import combine


@dataclass(frozen=True)
class Level:
    """A sequence of symbols, each determined by words ``[low, high)``. ``context`` hashes a symbol with that span."""

    name: np.ndarray
    context: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def _next(
        self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> "Level":
        """Build the next level. Each symbol depends on current symbols ``first`` to ``last``, possibly out of range."""
        context = combine(
            combine(symbols, self.context.take(first, mode="clip")),
            self.context.take(last, mode="clip"),
        )
        low = np.where(first < 0, -1, self.low.take(first, mode="clip"))
        high = self.high.take(last, mode="clip") + (last >= len(self.name))
        return Level(symbols, context, low, high)

    def name_runs(self) -> "Level":
        """Compress each run into one symbol. The run's boundaries depend on both neighbours."""
        starts, lengths = ragged.find_runs(self.name)
        return self._next(
            combine(self.name[starts], lengths), starts - 1, starts + lengths
        )

    def name_pairs(self) -> "Level":
        """Merge adjacent left-right pairs. A left symbol depends on its successor, a right one on its predecessor."""
        is_left = (self.name & np.uint64(1)).astype(bool)
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
        symbols = self.name[starts]
        merged = np.where(
            is_pair_start[starts],
            combine(symbols, self.name.take(starts + 1, mode="clip")),
            symbols,
        )
        first = starts - ~is_left[starts]
        return self._next(merged, first, first + 1)

    def interior(
        self, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and the count of the symbols fully determined by each window at ``starts``."""
        end = starts[-1] + window + 2
        first = np.bincount(self.low + 1, minlength=end).cumsum()[starts]
        return (
            first,
            np.bincount(self.high, minlength=end).cumsum()[starts + window] - first,
        )


def level_count(window: int) -> int:
    """Return the highest level at which a typical symbol depends on at most two thirds of a window.

    Each level depends on three more symbols of the previous level and makes symbols a third longer.
    """
    n_levels, span, symbol_length = 0, 1.0, 1.0
    while 3 * (span + 3 * symbol_length) <= 2 * window:
        n_levels = n_levels + 1
        span = span + 3 * symbol_length
        symbol_length = symbol_length * 4 / 3
    return n_levels


def _range_minima(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    minima = np.empty(len(starts), values.dtype)
    width = 1
    while width <= counts.max(initial=0):
        indices = np.flatnonzero((counts >= width) & (counts < 2 * width))
        minima[indices] = np.minimum(
            values[starts[indices]], values[starts[indices] + counts[indices] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def select_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return each window's anchor: the minimum context hash of its interior symbols at the highest level with any.

    ``starts`` must be ascending. Identical windows get the same anchor at any position; adjacent ones often share one.
    """
    anchors = np.empty(len(starts), np.uint64)
    pending = np.arange(len(starts))
    if not len(starts):
        return anchors
    levels = [
        Level(
            word_hashes,
            word_hashes,
            np.arange(len(word_hashes)),
            np.arange(1, len(word_hashes) + 1),
        )
    ]
    for _ in range(level_count(window)):
        levels.append(levels[-1].name_runs().name_pairs())
    while len(pending):
        level = levels.pop()
        symbol_starts, counts = level.interior(starts[pending], window)
        has_interior = counts > 0
        anchors[pending[has_interior]] = _range_minima(
            level.context, symbol_starts[has_interior], counts[has_interior]
        )
        pending = pending[~has_interior]
    return anchors
