"""Split texts at boundaries that no token can span, and cache the result for each segment.

Nearly all segments in a corpus are duplicates. Deduplication and cache lookups are vectorized, so
the tokenizer loop runs only on the few segments that a worker has not seen yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokentrail.llm import arrays

# Scanning the cache has a fixed cost per slice, so tokenizers use large slices to amortize it.
SLICE_BYTES = 1 << 21
MAX_CACHE_BYTES = 32 << 20


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256x256 table."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def build_adjacency_table(strings: Iterable[str]) -> np.ndarray:
    """Build a 256x256 boolean table of the byte pairs that are adjacent in any of the strings."""
    table = np.zeros((256, 256), bool)
    for pair in {
        pair for raw in map(str.encode, strings) for pair in zip(raw, raw[1:])
    }:
        table[pair] = True
    return table


def split_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split byte runs at the pairs flagged in ``split_mask``; return segments and run offsets."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def to_strings(segments: pa.Array) -> list[str]:
    """Convert segments to Python strings, several times faster than ``to_pylist``."""
    return segments.to_numpy(zero_copy_only=False).tolist()


class SegmentCache:
    """A memory-bounded cache of per-segment results."""

    def __init__(
        self, result_type: pa.DataType, max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._segments = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)
        self._max_bytes = max_bytes

    def lookup(
        self, segments: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each segment's result, calling ``compute`` only on the distinct cache misses."""
        distinct, codes = arrays.factorize(segments)
        matches = pc.index_in(self._segments, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))

        new_segments = distinct.take(misses)
        new_results = compute(new_segments.cast(pa.large_string()))
        self._segments = pa.concat_arrays([self._segments, new_segments])
        self._results = pa.concat_arrays([self._results, new_results])
        results = self._results.take(cache_indices).take(codes)
        while self._segments.nbytes + self._results.nbytes > self._max_bytes:
            # Evict the newer half, since frequent segments tend to be cached early.
            half = len(self._segments) // 2
            self._segments, self._results = self._segments[:half], self._results[:half]
        return results
