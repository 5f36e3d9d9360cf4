"""The geometry of sets under Jaccard distance, for a region that fits one task.

Each set belongs to the cell of its nearest pivot. If two sets are within ``radius`` of each other, then by the
triangle inequality each is at most ``2 * radius`` farther from the other's pivot than from its own. Copying the sets
in that window to the earlier of the two cells therefore loses no pair.

Every set carries ``marks``, one bit for each group whose members need no comparing with each other: the copies in a
window, which meet in their own cells, or sets that are already known to be connected.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

PIVOTS = 16
_MIN_SPLIT_SIZE = 32
# Distances only ever admit candidates, so they are given the benefit of any rounding. Links are decided in integers.
_ROUNDING_TOLERANCE = 1e-9


def should_split(depth, load, parent_load):
    """Whether a cell is worth splitting again: it is clearly smaller than its parent, and marks are left.

    The arguments are numbers or columns.
    """
    return (4 * load <= 3 * parent_load) & (depth < 30)


class ShingleSets:
    """The rows of a table with ``id``, ``size``, ``shingles`` and ``marks``, and the distances between them."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.ids = rows["id"].to_numpy()
        self.marks = rows["marks"].to_numpy()
        self.radius = float(1 - threshold) + _ROUNDING_TOLERANCE
        self._threshold = threshold
        self._sizes = rows["size"].to_numpy().astype(np.int64)
        shingles = rows["shingles"].combine_chunks()
        codes = shingles.values.dictionary_encode()
        self._codes = pa.ListArray.from_arrays(shingles.offsets, codes.indices)
        self._held = np.zeros(len(codes.dictionary), bool)

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distance from row ``one`` to each of the rows ``others``, and whether the two are linked."""
        own = self._codes[one].values.to_numpy()
        theirs = self._codes.take(others)
        self._held[own] = True
        found = self._held.take(theirs.values.to_numpy())
        self._held[own] = False
        common = np.add.reduceat(found, theirs.offsets.to_numpy()[:-1], dtype=np.int64)
        union = self._sizes[one] + self._sizes[others] - common
        return (
            1 - common / union,
            common * self._threshold.denominator >= union * self._threshold.numerator,
        )


@dataclass(frozen=True)
class Cell:
    """The rows at home with a pivot or in its window, with their marks and their distances to it."""

    pivot: int
    members: np.ndarray
    marks: np.ndarray
    distances: np.ndarray


def _transitive_closure(linked: np.ndarray) -> np.ndarray:
    for _ in range(len(linked).bit_length()):
        linked = linked @ linked
    return linked


def split(
    sets: ShingleSets,
    pivots: np.ndarray,
    members: np.ndarray,
    marks: np.ndarray,
    depth: int,
    spanning: bool,
) -> tuple[list[Cell], np.ndarray]:
    """The cells of ``members`` around ``pivots``, and links, as pairs of rows, that the marks of the cells rely on.

    A pivot close to an earlier one gets no cell, as its window would hold nearly all of it. With ``spanning``, the
    sets connected to a cell's pivot are marked, which settles a crowd of near copies in linear time.
    """
    everyone = np.concatenate([pivots, members])
    compared = [sets.compare(pivot, everyone) for pivot in pivots]
    apart, distances = np.hsplit(
        np.stack([distance for distance, _ in compared]), [len(pivots)]
    )
    joined, linked = np.hsplit(
        np.stack([link & spanning for _, link in compared]), [len(pivots)]
    )
    related = _transitive_closure(joined)
    connected = related @ linked

    centres: list[int] = []
    for index in range(len(pivots)):
        if (apart[index, centres] > min(3 * sets.radius, 0.75)).all():
            centres.append(index)
    home = distances[centres].argmin(0)
    nearest = distances[centres].min(0)
    cells = []
    for number, index in enumerate(centres):
        window = (home > number) & (distances[index] <= nearest + 2 * sets.radius)
        inside = window | (home == number)
        new_marks = marks | ((window + 2 * connected[index]) << (2 * depth + 1))
        cells.append(
            Cell(
                pivots[index],
                members[inside],
                new_marks[inside],
                distances[index, inside],
            )
        )

    # One link to each group of related pivots is enough.
    needed = linked & ~(np.tril(related, -1) @ linked)
    first, second = np.nonzero(np.hstack([np.triu(joined, 1), needed]))
    return cells, np.column_stack([pivots[first], everyone[second]])


class LocalJoin:
    """Joins one region by splitting it recursively. With ``spanning``, links within a known component are skipped."""

    def __init__(self, sets: ShingleSets, spanning: bool):
        self._sets, self._spanning = sets, spanning
        self._component = np.arange(len(sets.ids))
        self._links: list[tuple[int, int]] = []

    def links(self, depth: int) -> np.ndarray:
        """The linked pairs of ids, for a region that lies ``depth`` splits deep."""
        by_id = np.argsort(self._sets.ids)
        self._join(
            Cell(0, by_id, self._sets.marks[by_id], np.zeros(len(by_id))),
            depth,
            2 * len(by_id),
        )
        return self._sets.ids[np.array(self._links, np.int64).reshape(-1, 2)]

    def _join(self, cell: Cell, depth: int, parent_count: int) -> None:
        count = len(cell.members)
        if count < 2 or np.bitwise_and.reduce(cell.marks):
            return
        if count >= _MIN_SPLIT_SIZE and should_split(depth, count, parent_count):
            pivots = np.random.default_rng(depth).choice(
                cell.members, PIVOTS, replace=False
            )
            children, links = split(
                self._sets, pivots, cell.members, cell.marks, depth, self._spanning
            )
            for one, other in links:
                self._link(one, other)
            for child in children:
                self._join(child, depth + 1, count)
        else:
            self._compare_all(cell)

    def _compare_all(self, cell: Cell) -> None:
        for place, one in enumerate(cell.members[:-1]):
            later = slice(place + 1, None)
            open_pairs = (
                ((cell.marks[later] & cell.marks[place]) == 0)
                & (
                    abs(cell.distances[later] - cell.distances[place])
                    <= self._sets.radius
                )
                & (self._component[cell.members[later]] != self._component[one])
            )
            others = cell.members[later][open_pairs]
            if len(others):
                for other in others[self._sets.compare(one, others)[1]]:
                    self._link(one, other)

    def _link(self, one: int, other: int) -> None:
        if self._component[one] != self._component[other]:
            self._links.append((one, other))
            if self._spanning:
                self._component[self._component == self._component[other]] = (
                    self._component[one]
                )
