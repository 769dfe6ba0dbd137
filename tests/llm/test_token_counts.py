import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tokentrail.llm import queries
from tokentrail.llm.token_counts import PieceCounter, count_merges, count_tokens


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.load(queries.vocabulary_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def expected():
    tokenizer = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_VOCABULARY)
    )

    def compute_expected_counts(text):
        n_tokens = len(tokenizer.encode(text or ""))
        return len((text or "").encode()), n_tokens, n_tokens > 4096

    return compute_expected_counts


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"ab": 2, "bc": 1, "cd": 3}) == 1
    assert count_merges("abcd", {"ab": 1, "bc": 2, "cd": 3, "abcd": 0}) == 3
    assert count_merges("aaab", {"aa": 1, "ab": 2}) == 2
    assert count_merges("", {}) == count_merges("a", {}) == 0


@given(st.lists(st.text() | st.text("the ing▁\n\r.,'1é日🙂"), min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, expected, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        expected(text)[1] for text in texts
    ]


def test_handles_edge_case_long_and_duplicate_rows(corpus, counter, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 60_000),
        "ab" * 50_000,
    ]
    ids = [n % 5 or None for n in range(len(texts))]
    counts_df = count_tokens(corpus(texts, ids), counter)
    rows = collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert_same_rows(rows, [(i, *expected(text)) for i, text in zip(ids, texts)])
    assert count_tokens(corpus([]), counter).collect() == []


def test_token_limit_is_inclusive(corpus, counter):
    counts_df = count_tokens(corpus(["a b", "a b c"]), counter, limit=2)
    assert collect_rows(counts_df, "n_tokens", "over_limit") == [(2, False), (3, True)]


def test_query_matches_sentencepiece(spark, small_dir, sample_texts, expected):
    expected_rows = [(doc_id, *expected(text)) for doc_id, text in sample_texts.items()]
    assert_same_rows(queries.token_counts(spark, small_dir), expected_rows)
