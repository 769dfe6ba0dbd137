"""Word tokenization for batches of texts, and hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokentrail.llm import arrays

# The mask at index n keeps the first n of eight bytes.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` delimit the words of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, text_offsets = arrays.to_bytes(padded)
        boundaries = np.flatnonzero(np.diff(~is_space(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. The integer codes are valid only within this batch."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = arrays.from_bytes(self.data, boundaries)
        return arrays.factorize(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )[1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def load_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        lengths = self.ends - self.starts
        hashes = arrays.mix64(load_chunks(self.starts, self.ends))
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_offsets = arrays.sizes_to_offsets((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[arrays.run_indices(tail_offsets)]
        byte_offsets = 8 * arrays.positions_in_runs(tail_offsets) + 8
        chunks = load_chunks(
            self.starts[word_idx] + byte_offsets, self.ends[word_idx]
        ) ^ arrays.mix64(byte_offsets)
        hashes[long_word_idx] += arrays.run_sums(
            arrays.mix64(chunks), tail_offsets, np.uint64
        )
        return arrays.mix64(hashes + lengths.view(np.uint64))


def is_space(codes: np.ndarray) -> np.ndarray:
    """Flag the bytes or code points that are whitespace (space, or tab through carriage return)."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, positions: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram that lies within one run; return the hashes and their offsets.

    ``positions`` are relative to the n-gram's start: ``(0, 1)`` gives bigrams, and ``(0, 2)``
    skips one item.
    """
    max_position = positions[-1]
    count = max(len(hashes) - max_position, 0)
    ngrams = np.full(
        count, sum(1 << position for position in positions) % 2**64, np.uint64
    )
    for position in positions:
        ngrams *= arrays.GOLDEN_RATIO
        ngrams += hashes[position : position + count]
    within_run = np.ones(len(hashes), bool)
    for distance in range(1, max_position + 1):
        within_run[offsets[offsets >= distance] - distance] = False
    sizes = np.maximum(np.diff(offsets) - max_position, 0)
    return arrays.mix64(ngrams[within_run[:count]]), arrays.sizes_to_offsets(sizes)
