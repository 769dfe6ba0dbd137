"""Compute perplexity under a hierarchical Pitman-Yor bigram model trained on the corpus itself.

See Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). The code
uses Chinese restaurant process terminology: each context word has a restaurant, whose customers
are the tokens that follow it. Each table contributes one customer to a parent restaurant shared
by all contexts, whose base distribution is uniform over the vocabulary plus one unknown word.

Bigram counts are partitioned into the blocks of a :class:`~tokentrail.llm.bigram_grid.BlockGrid`,
without pruning. A Gibbs sweep has two steps. First, each block resamples its bigrams' table
counts, given two weights per word. Then each vocabulary shard aggregates the table counts and
resamples the parent tables and the weights. Only four totals per sweep are collected to the
driver. A token's probability is its mean predictive probability over the last few samples.

Most bigrams are singletons (they occur once) and so always have exactly one table. The sweeps
skip them, and they are read again only for scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tokentrail.llm import arrays, tasks
from tokentrail.llm.bigram_grid import (
    END_TOKEN,
    BlockGrid,
    BigramCounts,
    RepeatedBigrams,
    TokenBatch,
)
from tokentrail.llm.packed import pack, unpack
from tokentrail.llm.seating import PitmanYor
from tokentrail.operators.joins import join_summary
from tokentrail.sources.scratch import ScratchWorkspace, materialize

# Topics of the messages sent to a block: contexts, words, repeated bigrams or singleton bigrams.
_CONTEXTS, _WORDS, _PAIRS, _SINGLES = range(4)

_MESSAGE_SCHEMA = "block int, sweep long, topic long, shard long, message binary"
_PARTIAL_SUMS_SCHEMA = "key long, digest long, copies long, n_tokens long, n_known long, base double, log double"

# Fixed-point unit for the model's log probabilities: integer multiples pack well and sum exactly.
_LOG_UNIT = -(2.0**-32)


@dataclass(frozen=True)
class LanguageModel:
    """Model hyperparameters, Gibbs sampling settings and partitioning settings.

    A task holds the bigrams of about ``block_tokens`` tokens at a time. With more than
    ``max_fan_out`` blocks, tokens are routed to their blocks in two shuffles.
    """

    contexts: PitmanYor = PitmanYor(discount=0.85, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    block_tokens: int = 4_000_000
    max_fan_out: int = 1024


class _CorpusTotals(NamedTuple):
    """Training token count, vocabulary size, and the parent's customer and table counts."""

    tokens: int = 0
    vocabulary: int = 0
    customers: int = 0
    tables: int = 0


class _WordState(NamedTuple):
    """Corpus-wide statistics for a block's contexts or words after one sweep.

    ``weight`` is a context's new-table rate, or a word's unnormalized probability in the parent.
    """

    customers: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray
    weight: np.ndarray


def score_documents(
    documents: DataFrame, is_training: Column, model: LanguageModel = LanguageModel()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (log10 probability under a
    unigram model with add-0.5 smoothing), ``score`` (log10 probability under the bigram model)
    and ``perplexity``.

    Null text is treated as empty and has only the end token. Duplicate rows are each counted and
    scored, and ids may be null or duplicated. Without training data, every token maps to the
    unknown word and has probability 1. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key"),
        xxhash64("text").alias("digest"),
        is_training.eqNullSafe(True).cast("long").alias("learn"),
        tasks.sanitize_text().alias("text"),
    )
    grid = BlockGrid.of(texts, model.block_tokens, model.max_fan_out)
    with ScratchWorkspace() as workspace:
        bigram_counts = workspace.materialize(grid.count_pairs(texts))
        blocks = _to_messages(bigram_counts, _PAIRS, "repeated")
        states, totals = [], []
        for sweep in range(1 + model.burn_in + model.samples):
            block_messages = (
                blocks.union(states[-1].select(blocks.columns)) if states else blocks
            )
            states.append(
                workspace.materialize(
                    _GibbsSweep(model, grid, sweep, *totals[-1:]).run(block_messages)
                )
            )
            sums = states[-1].agg(*map(F.sum, _CorpusTotals._fields)).first()
            totals.append(_CorpusTotals(*(value or 0 for value in sums)))
            if len(states) > model.samples + 1:
                workspace.release(states.pop(0))
        blocks = blocks.union(_to_messages(bigram_counts, _SINGLES, "single"))
        for state in states:
            blocks = blocks.union(state.select(blocks.columns))

        grid = grid.with_replicas(bigram_counts, model.block_tokens)
        tokens = grid.by_block(grid.deal(texts, TokenBatch.packed))
        packed_sums = tasks.map_cogroups(
            tokens.cogroup(grid.by_block(grid.replicate(blocks), "replica")),
            lambda token_messages, block_messages: _pack_partial_sums(
                _score_block(token_messages, block_messages, model, grid, totals), grid
            ),
            "target int, message binary",
        )
        shuffled_sums = packed_sums.hint("rebalance", "target").sortWithinPartitions(
            "target"
        )
        partial_sums = tasks.map_batches(
            shuffled_sums, _merge_partial_sums, _PARTIAL_SUMS_SCHEMA
        )
        return materialize(
            _aggregate_document_scores(texts, partial_sums, totals[-1].tokens)
        )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep, given the previous totals in ``before``. Sweep 0 only initializes the state.

    Random draws are seeded by sweep and by block or shard, so task retries are deterministic.
    """

    model: LanguageModel
    grid: BlockGrid
    number: int
    before: _CorpusTotals = _CorpusTotals()

    def run(self, block_messages: DataFrame) -> DataFrame:
        """Compute the next word states and totals from the blocks' bigrams and previous states."""
        partial_counts = tasks.map_groups(
            self.grid.by_block(block_messages), self._report, _MESSAGE_SCHEMA
        )
        schema = ", ".join(
            [_MESSAGE_SCHEMA, *(f"{name} long" for name in _CorpusTotals._fields)]
        )
        return tasks.map_groups(
            partial_counts.groupBy("topic", "shard"), self._answer, schema
        )

    def seat(self, bigrams: BigramCounts, block_messages: pa.Table) -> np.ndarray:
        """Sample the table count of each bigram in a block."""
        if not self.number:
            return np.rint(bigrams.customers**self.model.contexts.discount).astype(
                np.int64
            )
        context_state, word_state = _merge_word_states(block_messages, self.number - 1)
        parent_probs = word_state.weight / (
            self.model.parent.strength + self.before.customers
        )
        is_repeated = bigrams.customers > 1
        tables = np.ones_like(bigrams.customers)
        rates = (
            context_state.weight[bigrams.context[is_repeated]]
            * parent_probs[bigrams.word[is_repeated]]
        )
        rng = self._rng(_PAIRS, block_messages["block"][0].as_py())
        tables[is_repeated] = self.model.contexts.draw_tables(
            bigrams.customers[is_repeated], rates, rng
        )
        return tables

    def _report(self, block_messages: pa.Table) -> Iterator[dict]:
        """Resample a block's table counts and emit per-word partial counts to each shard."""
        bigrams, context_singletons, word_singletons = RepeatedBigrams.unpacked(
            _get_message(block_messages, _PAIRS)
        )
        tables = self.seat(bigrams, block_messages)
        inputs_by_topic = {
            _CONTEXTS: (bigrams.contexts, bigrams.context, context_singletons),
            _WORDS: (bigrams.words, bigrams.word, word_singletons),
        }
        for topic, (words, word_idx, singletons) in inputs_by_topic.items():
            sums = (
                np.bincount(word_idx, bigrams.customers, len(words)) + singletons,
                np.bincount(word_idx, tables, len(words)) + singletons,
                np.bincount(word_idx, minlength=len(words)) > 0,
            )
            shards = self.grid.shard_of(words)
            starts = arrays.run_starts(shards)
            parts = zip(*(np.split(column, starts[1:]) for column in (words, *sums)))
            yield {
                "block": np.full(len(starts), block_messages["block"][0].as_py()),
                "sweep": np.full(len(starts), self.number),
                "topic": np.full(len(starts), topic),
                "shard": shards[starts],
                "message": [pack(*part) for part in parts],
            }

    def _answer(self, partial_counts: pa.Table) -> Iterator[dict]:
        """Aggregate a shard's partial counts and emit updated word states to each source block."""
        topic = partial_counts["topic"][0].as_py()
        shard = partial_counts["shard"][0].as_py()
        parts = [unpack(message.as_py()) for message in partial_counts["message"]]
        words, customers, tables, has_repeated_bigram = map(np.concatenate, zip(*parts))
        _, word_idx = np.unique(words, return_inverse=True)
        customers, tables = (
            np.bincount(word_idx, x).astype(np.int64) for x in (customers, tables)
        )
        rng = self._rng(topic, shard)
        totals = np.zeros((len(_CorpusTotals()), len(parts)), np.int64)
        if topic == _CONTEXTS:
            parent_tables = np.zeros_like(tables)
            weight = self.model.contexts.draw_opening_rate(tables, rng)
        else:
            parent_tables, weight = self._seat_parent(tables, rng)
            vocabulary_size = np.count_nonzero(customers)
            totals[:, 0] = (
                customers.sum(),
                vocabulary_size,
                tables.sum(),
                parent_tables.sum(),
            )
        # Singleton bigrams always have one table, so weights are sent only for repeated bigrams.
        weight = (
            np.where(has_repeated_bigram, weight[word_idx], 0)
            .astype(np.float32)
            .view(np.uint32)
        )
        state = (customers[word_idx], tables[word_idx], parent_tables[word_idx], weight)
        ends = np.cumsum([len(part[0]) for part in parts])[:-1]
        state_messages = [
            pack(*part) for part in zip(*(np.split(column, ends) for column in state))
        ]
        routing_columns = {
            name: partial_counts[name].to_numpy()
            for name in partial_counts.column_names[:-1]
        }
        yield routing_columns | {"message": state_messages} | dict(
            zip(_CorpusTotals._fields, totals)
        )

    def _seat_parent(
        self, customers: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample each word's table count in the parent, then its unnormalized probability."""
        parent = self.model.parent
        rate = self.model.parent.discount
        if self.number:
            new_table_rate = parent.draw_opening_rate(self.before.tables, self._rng())
            rate = new_table_rate / (self.before.vocabulary + 1)
        tables = parent.draw_tables(customers, np.full(len(customers), rate), rng)
        return tables, rng.gamma(customers - parent.discount * tables + rate)

    def _rng(self, *seed_keys: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.model.seed, self.number, len(seed_keys), *seed_keys]
        )


def _to_messages(bigram_counts: DataFrame, topic: int, column: str) -> DataFrame:
    return bigram_counts.selectExpr(
        "block",
        "0L AS sweep",
        f"{topic}L AS topic",
        "0L AS shard",
        f"{column} AS message",
    )


def _get_message(block_messages: pa.Table, topic: int) -> bytes:
    return block_messages["message"][
        pc.index(block_messages["topic"], topic).as_py()
    ].as_py()


def _merge_word_states(block_messages: pa.Table, sweep: int) -> Iterator[_WordState]:
    """Yield a block's context state, then its word state, merged from the per-shard messages."""
    for topic in (_CONTEXTS, _WORDS):
        state_messages = block_messages.filter(
            (pc.field("sweep") == sweep) & (pc.field("topic") == topic)
        )
        parts = [
            unpack(message.as_py())
            for message in state_messages.sort_by("shard")["message"]
        ]
        *counts, weight = map(np.concatenate, zip(*parts))
        yield _WordState(*counts, weight.astype(np.uint32).view(np.float32))


def _score_block(
    token_messages: pa.Table,
    block_messages: pa.Table,
    model: LanguageModel,
    grid: BlockGrid,
    totals: Sequence[_CorpusTotals],
) -> Iterator[list[np.ndarray]]:
    """Score one block's tokens and yield per-document sums as ``_PARTIAL_SUMS_SCHEMA`` columns.

    The post-burn-in samples are regenerated from their seeds, which is cheaper than storing them.
    """
    bigrams = RepeatedBigrams.unpacked(
        _get_message(block_messages, _PAIRS)
    ).with_singles(_get_message(block_messages, _SINGLES))
    discounted_probs = np.zeros(len(bigrams.customers))
    backoffs = []
    for sweep in range(model.burn_in + 1, len(totals)):
        tables = _GibbsSweep(model, grid, sweep, totals[sweep - 1]).seat(
            bigrams, block_messages
        )
        (context_state, word_state), total = (
            _merge_word_states(block_messages, sweep),
            totals[sweep],
        )
        discounted_probs += model.contexts.own_share(
            bigrams.customers, tables, context_state.customers[bigrams.context]
        )
        uniform_term = model.parent.parent_share(total.customers, total.tables) / (
            total.vocabulary + 1
        )
        discounted_term = model.parent.own_share(
            word_state.tables, word_state.parent_tables, total.customers
        )
        backoff_weights = model.contexts.parent_share(
            context_state.customers, context_state.tables
        )
        backoffs.append((backoff_weights, discounted_term + uniform_term))
    unigram_probs = (word_state.customers + 0.5) / (
        total.tokens + 0.5 * (total.vocabulary + 1)
    )
    unigram_log_probs = np.log10(unigram_probs)
    bigram_keys = bigrams.keys()

    for message in token_messages["message"]:
        batch_contexts, context_idx, batch_words, word_idx, sizes, keys, digests, _ = (
            unpack(message.as_py())
        )
        context_idx = np.searchsorted(bigrams.contexts, batch_contexts)[context_idx]
        word_idx = np.searchsorted(bigrams.words, batch_words)[word_idx]
        probs = sum(
            backoff_weights[context_idx] * parent_probs[word_idx]
            for backoff_weights, parent_probs in backoffs
        )
        matched, bigram_idx = arrays.find(
            bigram_keys, context_idx * len(bigrams.words) + word_idx
        )
        probs[matched] += discounted_probs[bigram_idx]
        offsets = arrays.sizes_to_offsets(sizes)
        log_probs = np.log10(probs / model.samples)
        yield [
            keys,
            digests,
            arrays.run_sums(bigrams.words[word_idx] == END_TOKEN, offsets),
            sizes,
            arrays.run_sums(word_state.customers[word_idx] > 0, offsets),
            arrays.run_sums(unigram_log_probs[word_idx], offsets, float).view(np.int64),
            arrays.run_sums(np.rint(log_probs / _LOG_UNIT).astype(np.int64), offsets),
        ]


def _pack_partial_sums(
    partial_sums: Iterable[list[np.ndarray]], grid: BlockGrid
) -> Iterator[dict]:
    """Pack a block's partial sums by shuffle key, to colocate each document's sums from all blocks."""
    if not (partial_sums := list(partial_sums)):
        return
    sums = np.concatenate(partial_sums, axis=1)
    targets = (sums[0] ^ sums[1]) % min(grid.side**2, grid.max_fan_out)
    order = np.argsort(targets, kind="stable")
    for indices in np.split(order, arrays.run_starts(targets[order])[1:]):
        yield {"target": targets[indices[:1]], "message": [pack(*sums[:, indices])]}


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Merge each batch of packed partial sums into one row per document."""
    for batch in batches:
        sums = np.concatenate(
            [unpack(message.as_py()) for message in batch["message"]], axis=1
        )
        sums = sums[:, np.lexsort(sums[:2])]
        starts = arrays.run_starts(*sums[:2])
        columns = [
            *sums[:2, starts],
            *np.add.reduceat(sums[2:5], starts, axis=1),
            np.add.reduceat(sums[5].view(float), starts),
            np.add.reduceat(sums[6] * _LOG_UNIT, starts),
        ]
        yield dict(zip(_PARTIAL_SUMS_SCHEMA.split()[::2], columns, strict=True))


def _aggregate_document_scores(
    texts: DataFrame, partial_sums: DataFrame, train_tokens: int
) -> DataFrame:
    """Aggregate partial sums into scores for each input row.

    Rows with the same id and text were summed together, so sums are divided by the number of
    copies, which equals the number of end tokens.
    """

    def average_per_copy(name: str) -> Column:
        return F.sum(name) / F.sum("copies")

    scores = partial_sums.groupBy("key", "digest").agg(
        average_per_copy("n_tokens").cast("long").alias("n_tokens"),
        average_per_copy("n_known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        average_per_copy("base").alias("base_score"),
        average_per_copy("log").alias("score"),
        F.pow(10, -F.sum("log") / F.sum("n_tokens")).alias("perplexity"),
    )
    document_keys = texts.select("doc_id", "key", "digest")
    return join_summary(document_keys, scores, ["key", "digest"]).drop("key", "digest")
