"""Count SentencePiece BPE tokens without materializing them.

Each segment starts as a linked list of characters, with a heap of the adjacent pairs that the
vocabulary can merge. The lowest-ranked pair is merged until none remain. The token count is the
number of initial symbols minus the number of merges, so no token id lookup is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tokentrail.llm import arrays, segments, tasks

# SentencePiece's whitespace marker. In input text it is equivalent to a space.
_SPACE_MARK = "▁"


class PieceCounter:
    """A token counter that matches SentencePiece BPE with byte fallback and no normalization."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._ranks = dict(ranks)
        self._alphabet = frozenset(piece for piece in ranks if len(piece) == 1)
        can_split = ~segments.build_adjacency_table(ranks)
        can_split[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
        self._apart = can_split.ravel()
        self._cache = segments.SegmentCache(pa.int32())

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        """Load a ``.model`` file, raising ``ValueError`` if the model type is unsupported."""
        model = SentencePieceProcessor(model_file=path)
        ranks = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        probes = [
            "  Two  spaces,\ta ﬁne Ａ and \U0010fffd ",
            "".join(list(ranks)[::97]),
        ]
        if cls(ranks).count(pa.array(probes)).tolist() != [
            len(model.encode(p)) for p in probes
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return cls(ranks)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = arrays.to_bytes(prefixed)
        text_segments, offsets = segments.split_segments(
            data, offsets, self._apart[segments.byte_pairs(data)]
        )
        return arrays.run_sums(
            self._cache.lookup(text_segments, self._count_each).to_numpy(), offsets
        )

    def _count_each(self, text_segments: pa.Array) -> pa.Array:
        words = segments.to_strings(text_segments)
        counts = [
            self._initial_symbols(word) - count_merges(word, self._ranks)
            for word in words
        ]
        return pa.array(counts, pa.int32())

    def _initial_symbols(self, word: str) -> int:
        """Count one symbol per character, or one per byte for out-of-vocabulary characters."""
        if self._alphabet.issuperset(word):
            return len(word)
        return sum(1 if char in self._alphabet else len(char.encode()) for char in word)


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges in ``word``, applying the lowest rank first and the leftmost on ties.

    Symbols are identified by start index. ``next_start`` and ``prev_start`` form a doubly linked
    list of live symbols. A heap entry is stale once its span no longer covers exactly two of them.
    """
    size = len(word)
    tombstone = size + 1
    next_start = [*range(1, size + 1), tombstone, tombstone]
    prev_start = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, tombstone, start
        n_merges += 1
        if start and (pair := word[prev_start[start] : end]) in ranks:
            heappush(heap, (ranks[pair], prev_start[start], end))
        if end < size and (pair := word[start : next_start[end]]) in ranks:
            heappush(heap, (ranks[pair], start, next_start[end]))
    return n_merges


def count_tokens(
    documents: DataFrame, counter: PieceCounter, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, computed on the full ``text``.

    BOS and EOS tokens are not counted, and special-token strings are treated as ordinary text.
    Null is treated as empty and has no tokens. Duplicate rows are preserved, and existing columns
    with these names are replaced.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": broadcast_counter.value.count(texts),
        }

    schema = "n_bytes long, n_tokens long"
    with_counts = tasks.with_computed_columns(
        documents, tasks.sanitize_text(), count_batch, schema, segments.SLICE_BYTES
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
