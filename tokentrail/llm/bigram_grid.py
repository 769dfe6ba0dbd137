"""Partition the bigrams of a corpus into blocks of bounded size.

The blocks form a square grid. A bigram's context determines the row and its word the column, so
each word appears in few blocks. A frequent word would skew its row or column, so its bigrams are
distributed by bigram hash instead. Bigrams are serialized in batches, thousands per shuffle row.

Words are identified by 64-bit hashes. Every text ends with ``END_TOKEN``, which is also the
context of its first token.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from tokentrail.llm import arrays, tasks
from tokentrail.llm.packed import pack, unpack
from tokentrail.llm.words import TokenizedTexts
from tokentrail.sources.scratch import create_literal_df

END_TOKEN = 0

# Limits on the rows collected to the driver for skew handling. They do not affect results.
MAX_SPREAD_WORDS = 1 << 16
MAX_SKEWED_BLOCKS = 1 << 16

_SPREAD_WORDS_PER_ROW = 16

# A buffered token takes 16 bytes. Each part's array overhead is counted as extra tokens.
_BUFFERED_TOKENS = 6_500_000
_PART_OVERHEAD_TOKENS = 50


class TokenBatch(NamedTuple):
    """Per-token arrays (``context`` and ``word``), followed by per-document arrays.

    A document has ``sizes`` consecutive tokens and is identified by its ``key`` and ``digest``.
    """

    context: np.ndarray
    word: np.ndarray
    sizes: np.ndarray
    key: np.ndarray
    digest: np.ndarray
    learn: np.ndarray

    def divided(self, targets: np.ndarray) -> Iterator[tuple[int, TokenBatch]]:
        """Split into one ``(target, batch)`` pair per distinct target, preserving token order."""
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max())), kind="stable"
        )
        targets = targets[order]
        doc_indices = arrays.run_indices(arrays.sizes_to_offsets(self.sizes))[order]
        target_starts = arrays.run_starts(targets)
        run_starts = arrays.run_starts(targets, doc_indices)
        per_token = self.context[order], self.word[order]
        per_run = np.diff(run_starts, append=len(order)), *(
            column[doc_indices[run_starts]] for column in self[3:]
        )
        parts = zip(
            *(np.split(column, target_starts[1:]) for column in per_token),
            *(
                np.split(column, np.searchsorted(run_starts, target_starts[1:]))
                for column in per_run
            ),
        )
        return zip(targets[target_starts].tolist(), map(TokenBatch._make, parts))

    def packed(self) -> bytes:
        """Serialize all tokens in order, dictionary-encoding the contexts and words."""
        return pack(
            *_factorize_by_frequency(self.context),
            *_factorize_by_frequency(self.word),
            *self[2:],
        )

    @classmethod
    def unpacked(cls, message: bytes) -> TokenBatch:
        """Deserialize the output of :meth:`packed`."""
        contexts, context_idx, words, word_idx, *doc_columns = unpack(message)
        return cls(contexts[context_idx], words[word_idx], *doc_columns)

    def counted(self) -> bytes:
        """Serialize the counts of the training bigrams, plus the words of all other bigrams."""
        (contexts, context_idx), (words, word_idx) = map(
            _factorize_by_frequency, (self.context, self.word)
        )
        is_training = np.repeat(self.learn > 0, self.sizes)
        keys, counts = np.unique(
            (context_idx * len(words) + word_idx)[is_training], return_counts=True
        )
        return BigramCounts.of(contexts, words, keys, counts).packed()


class BigramCounts(NamedTuple):
    """Sorted distinct bigrams, as indices into ``contexts`` and ``words``.

    ``customers`` holds the count of each bigram.
    """

    contexts: np.ndarray
    words: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        words: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> BigramCounts:
        """Build an instance from bigrams encoded as in :meth:`keys`."""
        context_idx = (keys // len(words)).astype(np.int32)
        word_idx = (keys % len(words)).astype(np.int32)
        return cls(contexts, words, context_idx, word_idx, counts)

    def keys(self) -> np.ndarray:
        """Encode each bigram as a single integer key."""
        return self.context * np.int64(len(self.words)) + self.word

    def packed(self) -> bytes:
        """Serialize the bigram counts to one binary value."""
        return pack(*self._replace(context=np.diff(self.context, prepend=np.int32(0))))

    @classmethod
    def unpacked(cls, message: bytes) -> BigramCounts:
        """Deserialize the output of :meth:`packed`."""
        contexts, words, context_deltas, word_idx, counts = unpack(message)
        return cls(
            contexts,
            words,
            context_deltas.cumsum(dtype=np.int32),
            word_idx.astype(np.int32),
            counts,
        )

    @classmethod
    def merged(cls, messages: pa.ChunkedArray) -> BigramCounts:
        """Sum serialized partial counts. The result's ``contexts`` and ``words`` are sorted."""
        contexts, words = (
            arrays.sorted_distinct(np.concatenate(vocabularies))
            for vocabularies in zip(
                *(unpack(message.as_py())[:2] for message in messages)
            )
        )
        keys, repeated = [], []
        for part in (cls.unpacked(message.as_py()) for message in messages):
            context_idx = np.searchsorted(contexts, part.contexts)[part.context]
            keys.append(
                context_idx * len(words) + np.searchsorted(words, part.words)[part.word]
            )
            repeated.append(
                (keys[-1][part.customers > 1], part.customers[part.customers > 1])
            )
        # Most counts are 1, so sort only the keys and add the larger counts afterwards.
        keys = np.concatenate(keys)
        keys.sort()
        run_starts = arrays.run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        for repeated_keys, repeated_counts in repeated:
            counts[np.searchsorted(keys, repeated_keys)] += repeated_counts - 1
        return cls.of(contexts, words, keys, counts)


class RepeatedBigrams(NamedTuple):
    """The bigrams of a block that occur at least twice, the only ones a sweep can resample.

    These are stored in ``pairs``. Singleton bigrams are only counted per context and per word.
    """

    pairs: BigramCounts
    context_singles: np.ndarray
    word_singles: np.ndarray

    @staticmethod
    def split(bigrams: BigramCounts) -> tuple[bytes, bytes]:
        """Serialize a block as two binary values: its repeated bigrams and its singletons."""
        is_singleton = bigrams.customers == 1
        keys = bigrams.keys()
        repeated = pack(
            bigrams.contexts,
            bigrams.words,
            np.diff(keys[~is_singleton], prepend=0),
            bigrams.customers[~is_singleton],
            np.bincount(bigrams.context[is_singleton], minlength=len(bigrams.contexts)),
            np.bincount(bigrams.word[is_singleton], minlength=len(bigrams.words)),
        )
        return repeated, pack(np.diff(keys[is_singleton], prepend=0))

    @classmethod
    def unpacked(cls, message: bytes) -> RepeatedBigrams:
        """Deserialize the first value returned by :meth:`split`."""
        contexts, words, key_deltas, counts, *singleton_counts = unpack(message)
        return cls(
            BigramCounts.of(contexts, words, key_deltas.cumsum(), counts),
            *singleton_counts,
        )

    def with_singles(self, message: bytes) -> BigramCounts:
        """Rebuild the full block, given the second value returned by :meth:`split`."""
        singleton_keys = unpack(message)[0].cumsum()
        repeated_keys = self.pairs.keys()
        insert_at = np.searchsorted(singleton_keys, repeated_keys)
        counts = np.insert(
            np.ones_like(singleton_keys), insert_at, self.pairs.customers
        )
        return BigramCounts.of(
            *self.pairs[:2], np.insert(singleton_keys, insert_at, repeated_keys), counts
        )


@dataclass(frozen=True)
class BlockGrid:
    """A square grid of blocks, fitted to a corpus of ``key``, ``digest``, ``learn`` and ``text``.

    ``crowded`` lists the skewed blocks and ``replicas`` their replica counts. A skewed block's
    tokens are partitioned by document across its replicas, whose ids follow the last block id.
    """

    side: int
    spread_words: np.ndarray
    max_fan_out: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    replicas: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def of(
        cls, texts_df: DataFrame, tokens_per_block: int, max_fan_out: int
    ) -> BlockGrid:
        """Build a grid by counting the tokens and finding the frequent words in one scan."""

        def count_frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for tokens in _tokenize(batches):
                words, counts = np.unique(tokens.word, return_counts=True)
                is_frequent = (counts > len(tokens.word) // 4096 + 1) & (
                    words != END_TOKEN
                )
                # The end token is always treated as frequent, so its row can hold the total count.
                yield {
                    "word": np.append(words[is_frequent], END_TOKEN),
                    "tokens": np.append(counts[is_frequent], len(tokens.word)),
                }

        by_word = tasks.map_batches(
            texts_df, count_frequent_words, "word long, tokens long"
        ).groupBy("word")
        totals_df = by_word.agg(F.sum("tokens").alias("tokens")).orderBy(
            desc("tokens"), "word"
        )
        words, counts = (
            c.to_numpy() for c in totals_df.limit(MAX_SPREAD_WORDS).toArrow()
        )
        side = max(1, math.ceil(math.sqrt(counts.max(initial=0) / tokens_per_block)))
        return cls(side, words[: _SPREAD_WORDS_PER_ROW * side].copy(), max_fan_out)

    def shard_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's vocabulary shard. A grid row or column spans ``side`` shards."""
        return (((words >> 32) + 2**31) * self.side**2) >> 32

    def count_pairs(self, texts_df: DataFrame) -> DataFrame:
        """Return each ``block`` with its ``tokens`` count and ``repeated`` and ``single`` bigrams."""

        def merge_counts(messages: pa.Table) -> Iterator[dict]:
            repeated, singletons = RepeatedBigrams.split(
                BigramCounts.merged(messages["message"])
            )
            yield {
                "block": [messages["block"][0].as_py()],
                "tokens": [pc.sum(messages["tokens"]).as_py()],
                "repeated": [repeated],
                "single": [singletons],
            }

        blocks = self.by_block(self.deal(texts_df, TokenBatch.counted))
        schema = "block int, tokens long, repeated binary, single binary"
        return tasks.map_groups(blocks, merge_counts, schema)

    def by_block(self, df: DataFrame, block_col: str = "block") -> GroupedData:
        """Group rows by block. Blocks are few and large, so they go to partitions round-robin."""
        max_partitions = 8 * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = self.side**2 + int(self.replicas.sum())
        return df.repartitionById(min(num_blocks, max_partitions), block_col).groupBy(
            block_col
        )

    def deal(
        self, texts_df: DataFrame, encode: Callable[[TokenBatch], bytes]
    ) -> DataFrame:
        """Partition tokens into rows of ``block``, ``tokens`` and a ``message`` from ``encode``.

        With more than ``max_fan_out`` blocks, a task's per-block messages would be too small to
        be efficient. Tokens are then shuffled in two stages: by grid row, then by block.
        """
        schema = "block int, tokens long, message binary"

        def route(
            stream: Iterable[TokenBatch], serialize: Callable, blocks_per_target: int
        ) -> Iterator[dict]:
            partitioned = (
                batch.divided(self._blocks_of(batch) // blocks_per_target)
                for batch in stream
            )
            for block, tokens in _buffer_tokens(partitioned):
                yield {
                    "block": [block],
                    "tokens": [len(tokens.word)],
                    "message": [serialize(tokens)],
                }

        if self.side**2 <= self.max_fan_out:
            return tasks.map_batches(
                texts_df, lambda batches: route(_tokenize(batches), encode, 1), schema
            )
        grid_rows_df = tasks.map_batches(
            texts_df,
            lambda batches: route(_tokenize(batches), TokenBatch.packed, self.side),
            schema,
        )
        shuffled_df = grid_rows_df.hint("rebalance", "block").sortWithinPartitions(
            "block"
        )
        return tasks.map_batches(
            shuffled_df,
            lambda batches: route(_deserialize_tokens(batches), encode, 1),
            schema,
        )

    def with_replicas(self, blocks_df: DataFrame, tokens_per_block: int) -> BlockGrid:
        """Return a copy with replicas for the counted blocks skewed by a frequent bigram."""
        skewed_df = blocks_df.where(col("tokens") > 2 * tokens_per_block).select(
            "block", "tokens"
        )
        largest_df = skewed_df.orderBy(desc("tokens"), "block").limit(MAX_SKEWED_BLOCKS)
        skewed_blocks, token_counts = (
            column.to_numpy() for column in largest_df.toArrow().sort_by("block")
        )
        return replace(
            self, crowded=skewed_blocks, replicas=token_counts // tokens_per_block
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Copy each row for every ``replica`` of its block. Non-skewed blocks use their own id."""
        replica_ranges = np.column_stack(
            [self.crowded, self._first_replicas(), self.replicas]
        ).tolist()
        replicas_df = create_literal_df(
            df.sparkSession, replica_ranges, "block int, first int, count int"
        )
        replica_id = expr(
            "explode(coalesce(sequence(first, first + count - 1), array(block)))"
        )
        joined_df = df.join(broadcast(replicas_df), "block", "left")
        return joined_df.select(*df.columns, replica_id.alias("replica"))

    def _first_replicas(self) -> np.ndarray:
        return self.side**2 + arrays.sizes_to_offsets(self.replicas)[:-1]

    def _blocks_of(self, tokens: TokenBatch) -> np.ndarray:
        bigram_hashes = arrays.mix64(
            arrays.mix64(tokens.context) + tokens.word.view(np.uint64)
        ).view(np.int64)
        blocks = np.zeros(len(bigram_hashes), np.int64)
        for words, hashes in (
            (tokens.context, bigram_hashes),
            (tokens.word, bigram_hashes << 32),
        ):
            is_frequent = pc.is_in(pa.array(words), pa.array(self.spread_words))
            partition_keys = np.where(
                is_frequent.to_numpy(zero_copy_only=False), hashes, words
            )
            blocks = blocks * self.side + self.shard_of(partition_keys) // self.side
        token_idx, skewed_idx = arrays.find(self.crowded, blocks)
        salts = np.repeat(tokens.key ^ tokens.digest, tokens.sizes)[token_idx]
        blocks[token_idx] = (
            self._first_replicas()[skewed_idx] + salts % self.replicas[skewed_idx]
        )
        return blocks


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
    for batch in tasks.iter_text_slices(batches):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END_TOKEN)
        doc_columns = (batch[name].to_numpy() for name in ("key", "digest", "learn"))
        yield TokenBatch(
            np.roll(tokens, 1), tokens, np.diff(words.offsets) + 1, *doc_columns
        )


def _deserialize_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
    return (
        TokenBatch.unpacked(message.as_py())
        for batch in batches
        for message in batch["message"]
    )


def _buffer_tokens(
    stream: Iterable[Iterable[tuple[int, TokenBatch]]],
) -> Iterator[tuple[int, TokenBatch]]:
    """Buffer partitioned batches by target until there are enough tokens for large messages."""
    buffers, buffered_size = defaultdict(list), 0

    def flush() -> Iterator[tuple[int, TokenBatch]]:
        while buffers:
            target, parts = buffers.popitem()
            yield target, TokenBatch(*map(np.concatenate, zip(*parts)))

    for partitioned in stream:
        for target, part in partitioned:
            buffers[target].append(part)
            buffered_size += (
                len(part.word) + 2 * len(part.sizes) + _PART_OVERHEAD_TOKENS
            )
        if buffered_size >= _BUFFERED_TOKENS:
            yield from flush()
            buffered_size = 0
    yield from flush()


def _factorize_by_frequency(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's code. Frequent values get the smallest codes."""
    distinct, codes = arrays.factorize(values)
    order = np.argsort(
        ~np.minimum(np.bincount(codes), 255).astype(np.uint8), kind="stable"
    )
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct.to_numpy()[order], ranks[codes]
