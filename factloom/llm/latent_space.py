"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomized SVD.

Passages are sliding windows of 32 terms with a stride of 16. Terms are hashed to a fixed number of features and count
once per half passage. The passage matrix ``A`` is never materialized: one pass counts features, and a second
multiplies a random matrix by ``A'A``. The leading right singular vectors come from that small sketch (Nystrom method).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from factloom.llm import ragged
from factloom.llm.batches import sum_over_texts
from factloom.llm.words import split_terms

STRIDE = 16
FEATURES = 1 << 15
_OVERSAMPLING = 8
# Each task emits a full sketch, so its input should be many times larger to amortize the transfer.
_PASSAGES_PER_TASK = 3_000_000


class Passages:
    """The passages of a batch of texts. Passage i belongs to text ``owners[i]`` and starts at its term ``starts[i]``.

    ``all_terms`` holds the concatenated term hashes of all texts, with text i starting at ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = split_terms(texts)
        self.all_terms = words.hashes()
        self.offsets = words.offsets
        half_counts = np.maximum(-(-words.counts // STRIDE), 2) * (words.counts > 0)
        half_offsets = ragged.counts_to_offsets(half_counts)[:-1]
        passage_counts = np.maximum(half_counts - 1, 0)
        self._first_half = ragged.concat_ranges(half_offsets, passage_counts)
        self.owners = ragged.owners(passage_counts)
        self.starts = STRIDE * (self._first_half - half_offsets[self.owners])

        # Feature 0 is reserved for padding and duplicate terms.
        features = np.zeros(half_counts.sum() * STRIDE, np.uint16)
        features[ragged.concat_ranges(STRIDE * half_offsets, words.counts)] = (
            hash_to_features(self.all_terms)
        )
        self.halves = np.sort(features.reshape(-1, STRIDE).astype(np.int32)).astype(
            np.uint16
        )
        self.halves[:, 1:] *= self.halves[:, 1:] != self.halves[:, :-1]

    def terms(self, text_index: int) -> np.ndarray:
        """Return the term hashes of one text."""
        return self.all_terms[self.offsets[text_index] : self.offsets[text_index + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the ``positions`` in ``all_terms``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in ``all_terms`` to the last passage containing it and its offset within its text."""
        text_indices = self.text_at(positions)
        first, end = np.searchsorted(self.owners, [text_indices, text_indices + 1])
        local_offsets = positions - self.offsets[text_indices]
        return np.minimum(first + local_offsets // STRIDE, end - 1), local_offsets

    def features(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return one column of feature indices for each selected passage."""
        both_halves = self.halves.take(
            self._first_half[passage_indices, None] + [0, 1], axis=0
        )
        return both_halves.reshape(-1, 2 * STRIDE).T.copy()

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-by-feature count matrix by ``matrix``, which has one row per feature."""
        sums = np.empty((len(self.halves), matrix.shape[1]), matrix.dtype)
        # Process rows in small blocks that fit in the CPU cache.
        for start in range(0, len(sums), 64):
            matrix.take(self.halves[start : start + 64].T, axis=0).sum(
                0, out=sums[start : start + 64]
            )
        return sums[self._first_half] + sums[self._first_half + 1]

    def add_transposed(self, total: np.ndarray, matrix: np.ndarray) -> None:
        """Multiply the transposed count matrix by ``matrix`` (one row per passage) and add the result to ``total``."""
        half_sums = np.zeros((len(self.halves), matrix.shape[1]), matrix.dtype)
        half_sums[self._first_half] = matrix
        half_sums[self._first_half + 1] += matrix
        positions = np.flatnonzero(self.halves)
        features, sums = ragged.sum_by_key(
            self.halves.ravel()[positions], positions // STRIDE, half_sums
        )
        total[features] += sums


def hash_to_features(term_hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to a feature index, starting at 1."""
    return (term_hashes % np.uint64(FEATURES - 1)).astype(np.uint16) + 1


@dataclass(frozen=True)
class LatentSpace:
    """Inverse document frequencies and the IDF-weighted right singular vectors, both indexed by feature."""

    idf: np.ndarray
    projection: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalized embedding per passage, so that dot products are cosine similarities."""
        vectors = passages.times(self.projection)
        return (
            vectors
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
                :, None
            ]
        )


def _count_features(total: np.ndarray, texts: list[bytes]) -> None:
    total += np.bincount(Passages(texts).halves.ravel(), minlength=FEATURES)


def _generate_probes(n_columns: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (FEATURES, n_columns), np.float32
    )


@dataclass(frozen=True)
class _Sketcher:
    """Multiplies the random probes by ``A'A``. Each task regenerates the probes from the seed to avoid sending them."""

    idf: np.ndarray
    columns: int
    seed: int

    @cached_property
    def _weighted_probes(self) -> np.ndarray:
        return self.idf * _generate_probes(self.columns, self.seed)

    def _add(self, total: np.ndarray, texts: list[bytes]) -> None:
        passages = Passages(texts)
        passages.add_transposed(total, passages.times(self._weighted_probes))

    def mean_over(self, texts: DataFrame, n_passages: float) -> np.ndarray:
        """Compute the sketch of ``texts``, divided by the approximate passage count."""
        n_tasks = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            int(n_passages / _PASSAGES_PER_TASK),
        )
        total = sum_over_texts(
            texts.coalesce(n_tasks), self._add, (FEATURES, self.columns), np.float32
        )
        return self.idf * total / np.float32(max(n_passages, 1))


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the whitening matrix for a Gram matrix, ordered by descending eigenvalue and dropping negligible ones."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])


def singular_vectors(probes: np.ndarray, sketch: np.ndarray, rank: int) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors of ``A`` as columns, given ``sketch = A'A probes``."""
    factor = sketch @ _compute_whitening_matrix(probes.T.astype(np.float64) @ sketch)
    return factor @ _compute_whitening_matrix(factor.T @ factor)[:, :rank]


def fit_space(
    corpora: Sequence[DataFrame], rank: int = 128, seed: int = 0
) -> LatentSpace:
    """Fit a latent space on all passages in the ``text`` column of the given corpora.

    Corpora are weighted equally in the SVD, so that a small one is represented as well as a large one.
    """
    counts = [
        sum_over_texts(texts, _count_features, (FEATURES,), np.float64)
        for texts in corpora
    ]
    n_halves = [count.sum() / STRIDE for count in counts]
    idf = np.log1p(sum(n_halves) / (1 + sum(counts))).astype(np.float32)[:, None]
    idf[0] = 0
    sketcher = _Sketcher(idf, rank + _OVERSAMPLING, seed)
    vectors = singular_vectors(
        _generate_probes(sketcher.columns, seed),
        sum(map(sketcher.mean_over, corpora, n_halves)),
        rank,
    )
    return LatentSpace(idf.ravel(), idf * vectors.astype(np.float32))
