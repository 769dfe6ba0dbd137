import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, words_of
from tokentrail.llm import queries
from tokentrail.llm.bigram_grid import BigramCounts, RepeatedBigrams
from tokentrail.llm.language_model import LanguageModel, score_documents
from tokentrail.llm.seating import PitmanYor, log_stirling

SHORT_CHAIN = LanguageModel(burn_in=0, samples=2)
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text):
    return [*words_of(text, lower=True), None]


def expected_base_rows(rows, is_train):
    counts = Counter(
        token for doc_id, text in rows if is_train(doc_id) for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        log_probs = (
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, math.fsum(
            log_probs
        )


@pytest.mark.parametrize("customers", [2, 40, 129, 700])
@pytest.mark.parametrize("rate", [0.01, 1, 8, 300])
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    tables = np.arange(customers + 1)
    log_weights = log_stirling(700, 0.7)[
        customers, : customers + 1
    ] + tables * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    rng = np.random.default_rng(0)
    samples = PitmanYor(0.7, 1).draw_tables(
        np.full(80_000, customers), np.full(80_000, rate), rng
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (tables - mean) ** 2), rel=0.15
    )


def test_gibbs_sampler_converges_to_exact_posterior_on_small_input():
    process = PitmanYor(0.5, 1.5)
    dishes = [0, 1, 0, 0, 1, 0]
    parent_probs = np.array([0.3, 0.1])

    def enumerate_seatings(tables, remaining, weight):
        if not remaining:
            yield [sum(dish == d for d, _ in tables) for dish in (0, 1)], weight
            return
        dish, *rest = remaining
        new_table_weight = (
            process.strength + process.discount * len(tables)
        ) * parent_probs[dish]
        yield from enumerate_seatings(
            [*tables, (dish, 1)], rest, weight * new_table_weight
        )
        for n, (table_dish, size) in enumerate(tables):
            if table_dish == dish:
                updated = [*tables[:n], (dish, size + 1), *tables[n + 1 :]]
                yield from enumerate_seatings(
                    updated, rest, weight * (size - process.discount)
                )

    counts, weights = zip(*enumerate_seatings([], dishes, 1.0))
    rng, tables = np.random.default_rng(0), np.ones((20_000, 2))
    for _ in range(10):
        rates = (
            process.draw_opening_rate(tables.sum(axis=1), rng)[:, None] * parent_probs
        )
        tables = process.draw_tables(
            np.tile([4, 2], 20_000), rates.ravel(), rng
        ).reshape(-1, 2)
    assert tables.mean(axis=0) == pytest.approx(
        np.average(counts, 0, weights), abs=0.02
    )


@pytest.mark.parametrize("counts", [[], [1, 1, 1], [2, 3], [5, 1, 1, 2**40, 2, 1]])
def test_block_round_trips_after_splitting_out_singleton_bigrams(counts):
    keys = 2 * np.arange(len(counts))
    counts = np.array(counts, np.int64)
    bigrams = BigramCounts.of(
        np.array([-9, 0, 4]), np.array([-7, 0, 3, 8]), keys, counts
    )
    repeated, singletons = RepeatedBigrams.split(bigrams)
    block = RepeatedBigrams.unpacked(repeated)
    assert block.pairs.customers.tolist() == counts[counts > 1].tolist()
    assert (
        block.context_singles.sum() == block.word_singles.sum() == (counts == 1).sum()
    )
    assert all(map(np.array_equal, block.with_singles(singletons), bigrams))


def test_base_scores_are_exact_for_edge_case_rows_in_skewed_blocks(corpus):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 120_000),
        *(generate_text(rng, 20) + " spam" * 600 for _ in range(100)),
    ]
    rows = [(n or None, text) for n, text in enumerate(texts)]
    rows += rows[:12] + [(5, "another text under a used id")]
    docs = corpus([text for _, text in rows], [doc_id for doc_id, _ in rows])
    is_train = col("doc_id") % 3 > 0
    multi_block_model = replace(SHORT_CHAIN, block_tokens=12_000)
    scores_df = score_documents(docs, is_train, multi_block_model)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS), expected_base_rows(rows, lambda i: i and i % 3)
    )

    two_hop_df = score_documents(
        docs.repartition(3), is_train, replace(multi_block_model, max_fan_out=4)
    )
    assert_same_rows(two_hop_df, collect_rows(scores_df))


def test_handles_block_skewed_by_one_document_with_empty_replicas(corpus):
    rows = [(0, "spam " * 5000)]
    model = replace(SHORT_CHAIN, block_tokens=1000)
    scores_df = score_documents(corpus([text for _, text in rows]), lit(True), model)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS), expected_base_rows(rows, lambda _: True)
    )


def test_scores_match_closed_form_when_seating_is_deterministic(corpus):
    model = replace(SHORT_CHAIN, contexts=PitmanYor(0.5, 1), parent=PitmanYor(0.25, 2))
    scores_df = score_documents(corpus(["a b", "b", "c"]), col("doc_id") == 0, model)
    p_unknown = (2 + 0.25 * 3) / (2 + 3) / 4
    p_known = 0.75 / (2 + 3) + p_unknown
    p_seen = 0.25 + 0.75 * p_known
    p_unseen = 0.75 * p_known
    probs_and_sizes = [
        (p_seen**3, 3),
        (p_unseen * p_seen, 2),
        (0.75 * p_unknown * p_known, 2),
    ]
    expected = [
        (n, math.log10(p), p ** (-1 / size))
        for n, (p, size) in enumerate(probs_and_sizes)
    ]
    assert_same_rows(scores_df["doc_id", "score", "perplexity"], expected)


def test_text_probabilities_sum_to_one(corpus):
    train_texts = ["", "a", "b", "a b", "", "a"] * 200
    eval_texts = [
        " ".join(words) for size in range(7) for words in product("ab?", repeat=size)
    ]
    model = replace(SHORT_CHAIN, block_tokens=3000)
    scores_df = score_documents(
        corpus(train_texts + eval_texts), col("doc_id") < len(train_texts), model
    )
    total_df = scores_df.where(col("doc_id") >= len(train_texts)).agg(
        F.sum(F.pow(10, "score"))
    )
    assert total_df.first()[0] == pytest.approx(1, abs=1e-4)


def test_handles_empty_training_set_and_empty_corpus(corpus):
    scores_df = score_documents(corpus(["a b"]), lit(False), SHORT_CHAIN)
    assert collect_rows(scores_df) == [(0, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(corpus([]), lit(True), SHORT_CHAIN).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_dir, sample_texts
):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    scores_df = queries.language_model_scores(spark, small_dir)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS),
        expected_base_rows(list(sample_texts.items()), is_train),
    )
    held_out = collect_rows(
        scores_df.where("held_out"), "doc_id", "score", "base_score"
    )
    assert {row[0] for row in held_out} == {
        doc_id for doc_id in sample_texts if not is_train(doc_id)
    }
    assert np.mean([score > base_score for _, score, base_score in held_out]) > 0.9
