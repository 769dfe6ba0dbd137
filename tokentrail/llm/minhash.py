"""Compute shingle sets and their MinHash sketches for tensored LSH banding.

Standard banding needs independent hash functions for every hash table. Here each document gets
two small collections of half-keys, and every pair of a left and a right half-key forms the key of
one table (Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor
Search", 2017). As a result, ``m * m`` tables need only as many minhashes as ``m`` standard ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokentrail.llm import arrays
from tokentrail.llm.words import TokenizedTexts, hash_ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding settings for near-duplicate detection.

    Two texts match when the Jaccard similarity of their shingle sets is at least ``percent``.
    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no bucket;
    more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    @property
    def halves_per_side(self) -> int:
        """The number of half-keys per side. A pair is missed if either side has no shared half-key."""
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, and the per-text offsets.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words produces one
    shingle; a text with no words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    sizes = np.diff(words.offsets)
    padding = np.where(sizes > 0, np.maximum(shingle_words - sizes, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles = hash_ngrams(
        hashes, arrays.sizes_to_offsets(sizes + padding), range(shingle_words)
    )
    distinct, _, offsets = arrays.count_in_runs(*shingles)
    return distinct, offsets


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an order-independent 16-byte digest of each shingle set."""
    sums = [
        arrays.run_sums(x, offsets, np.uint64)
        for x in (shingles, arrays.mix64(shingles))
    ]
    return arrays.from_bytes(
        np.column_stack(sums).tobytes(), 16 * np.arange(len(offsets))
    )


def half_keys(
    shingles: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> pa.ListArray:
    """Return each set's half-keys: even values for the left side, odd values for the right."""
    n_halves = 2 * config.halves_per_side
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32)
    seeds = arrays.mix64(np.arange(n_halves * config.hashes_per_half)).reshape(
        n_halves, -1
    )
    keys = np.empty((len(starts), n_halves), np.uint64)
    permuted = np.empty_like(values)
    for half_idx, multipliers in enumerate(seeds.astype(np.uint32) | 1):
        key = np.full(len(starts), seeds[half_idx, 0])
        for multiplier in multipliers:
            np.multiply(values, multiplier, out=permuted)
            key = arrays.mix64(key + np.minimum.reduceat(permuted, starts))
        keys[:, half_idx] = (key << 1) | (half_idx % 2)
    return arrays.to_lists(
        keys.view(np.int64).ravel(), arrays.sizes_to_offsets(n_halves * is_nonempty)
    )
