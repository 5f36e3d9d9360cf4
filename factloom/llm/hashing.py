"""Vectorized 64-bit hash functions. Hashes depend only on content, so they are deterministic across executors."""

import numpy as np

# SplitMix64 generator constants.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    mixed = values.astype(np.uint64, copy=False) + _STEP
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of values. ``first`` must already be hashed."""
    return mix(first * _STEP + second.astype(np.uint64, copy=False))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each span of the byte array ``data``, which must have seven bytes of padding after the last span."""
    lengths = ends - starts
    word_counts = (lengths + 7) >> 3
    word_offsets = np.cumsum(word_counts) - word_counts
    byte_offsets = 8 * np.arange(word_counts.sum()) + np.repeat(
        starts - 8 * word_offsets, word_counts
    )
    remaining = np.repeat(ends, word_counts) - byte_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    salts = mix(np.arange(lengths.max(initial=0) + 1) + (seed << 32))
    values = (
        uint64_view[byte_offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    ) ^ salts.take(remaining)
    prefix_sums = np.cumulative_sum(mix(values), include_initial=True)
    return np.diff(prefix_sums[word_offsets + word_counts], prepend=np.uint64(0))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of length ``size``, indexed by start position."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes
