"""Ragged arrays in NumPy: flat values plus ``offsets``, where list i is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(counts) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts, counts) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    offsets = np.flatnonzero(is_boundary)
    return offsets[:-1], offsets[1:] - offsets[:-1]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(indices, codes)`` where ``values[indices]`` is unique and ``values[indices][codes] == values``."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[codes] = np.arange(len(codes))
    return indices, codes


def sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` for each list in the flattened ``row_indices``, given the list lengths ``counts``.

    This is a sparse-dense matrix product. Lists of equal length are summed in one vectorized step.
    """
    starts = counts_to_offsets(counts)[:-1]
    order = np.argsort(counts)
    sums = np.empty((len(counts), matrix.shape[1]), matrix.dtype)
    for run_start, run_length in zip(*find_runs(counts[order])):
        group = order[run_start : run_start + run_length]
        sums[group] = matrix.take(
            row_indices[np.arange(counts[group[0]])[:, None] + starts[group]], axis=0
        ).sum(0)
    return sums


def sum_by_key(
    keys: np.ndarray, row_indices: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``matrix[row_indices]`` by ``keys`` and return the distinct keys with the sum of each group."""
    order = np.argsort(keys, kind="stable")
    starts, counts = find_runs(keys[order])
    return keys[order[starts]], sum_rows(matrix, row_indices[order], counts)


def to_list_array(counts, values) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
