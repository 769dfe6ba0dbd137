import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, words_of
from tokentrail.llm import arrays, queries
from tokentrail.llm.labelled import in_fold
from tokentrail.llm.quality import fit_quality, score_quality, platt_scaling

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def distinct_words(count):
    return " ".join(f"u{n}" for n in range(count))


@pytest.fixture(scope="module")
def untrained(corpus, make):
    return fit_quality(corpus([]), make.frame("doc_id long, quality int", []))


def test_counts_and_rules_match_brute_force(corpus, untrained):
    boundary_texts = [distinct_words(49), distinct_words(50)]
    boundary_texts += [distinct_words(30) + " x" * 30, distinct_words(30) + " x" * 31]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(random.Random(1), 200_000),
    ]
    ids = [n % 7 or None for n in range(len(texts))]
    expected = [
        (i, *counts, not counts[-1]) for i, counts in zip(ids, map(brute_force, texts))
    ]
    scored_df = score_quality(corpus(texts, ids), untrained)
    assert_same_rows(scored_df.select("doc_id", *COUNT_COLUMNS, "kept"), expected)


@pytest.mark.parametrize("texts", [[], [None], ["", "a"]])
def test_handles_corpus_without_trigrams(corpus, untrained, texts):
    scored_df = score_quality(corpus(texts), untrained)
    assert collect_rows(scored_df, "probability", "tier") == [(0.5, "rejected")] * len(
        texts
    )


def test_holdout_predictions_match_labels(spark, small_dir):
    documents_df = queries.read_documents(spark, small_dir)
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    is_holdout = in_fold(0) | in_fold(1)
    scored_df = score_quality(
        documents_df, fit_quality(documents_df, labels_df.where(~is_holdout))
    )
    holdout_df = scored_df.where("NOT base_failed").join(
        labels_df.where(is_holdout), "doc_id"
    )
    predicted, probabilities, actual = np.array(
        collect_rows(holdout_df, "kept", "probability", "quality"), float
    ).T
    assert 0 < actual.mean() < 1
    assert (predicted == actual).mean() >= 0.99
    assert ((probabilities - actual) ** 2).mean() < 0.02


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(20_000) < arrays.sigmoid(0.3 * margins - 1)
    assert platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.3, -1), abs=0.05
    )


def test_query_counts_match_reference_sql(spark, tiny_dir):
    scored_df = queries.quality_scores(spark, tiny_dir)
    assert_matches_sql(
        scored_df.select("doc_id", *COUNT_COLUMNS), tiny_dir, queries.QUALITY_COUNTS_SQL
    )
    assert scored_df.where("kept AND base_failed").isEmpty()
