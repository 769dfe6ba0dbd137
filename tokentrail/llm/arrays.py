"""NumPy helpers for hashing and ragged arrays: flat arrays split into runs by ``offsets``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# SplitMix64 finaliser multipliers and increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def count_in_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each run's sorted distinct values, their counts, and the new offsets."""
    values = values.copy()
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    first_indices = run_starts(values, run_indices(offsets))
    counts = np.diff(first_indices, append=len(values)).astype(np.int32)
    return values[first_indices], counts, np.searchsorted(first_indices, offsets)


def concat_runs(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ragged arrays run by run: output run i holds run i of every part, in order."""
    offsets = sum(part_offsets for _, part_offsets in parts)
    result = np.empty(offsets[-1], parts[0][0].dtype)
    write_offsets = offsets[:-1].copy()
    for values, part_offsets in parts:
        sizes = np.diff(part_offsets)
        result[
            np.arange(len(values)) + np.repeat(write_offsets - part_offsets[:-1], sizes)
        ] = values
        write_offsets += sizes
    return result, offsets


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the keys and return the match indices in ``queries`` and ``sorted_keys``."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    key_indices = np.minimum(
        np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1
    )
    match_indices = np.flatnonzero(sorted_keys[key_indices] == queries)
    return match_indices, key_indices[match_indices]


def factorize(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode values, returning the dictionary (in order of appearance) and indices."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def round_for_exact_sum(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-32 so sums up to a million are exact and order-independent."""
    return np.rint(values * 2.0**32) / 2.0**32


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
