"""Executor-side array helpers, including conversion between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype, copy=False)
        .reshape(-1, width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def scatter_add_rows(
    target: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add each row ``updates[i]`` to ``target[indices[i]]`` in place. Duplicate indices accumulate."""
    width = target.shape[1]
    np.add.at(
        target.reshape(-1),
        (indices[:, None] * width + np.arange(width)).ravel(),
        updates.ravel(),
    )


def group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return one array of indices into ``keys`` per distinct key."""
    sorted_indices = np.argsort(keys, kind="stable")
    return (
        np.split(sorted_indices, np.flatnonzero(np.diff(keys[sorted_indices])) + 1)
        if len(keys)
        else []
    )
