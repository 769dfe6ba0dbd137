import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tokentrail.llm import arrays, queries
from tokentrail.llm.bpe_trie import TrieEncoder, build_trie
from tokentrail.llm.byte_bpe import ByteBpe, decode_ids, encode_texts

FRAGMENTS = [
    *"ast'.,|<1é\t\r\x85\xa0 -=",
    " ",
    "  ",
    "\n",
    "\n\n",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.vocabulary_path(queries.BYTE_VOCABULARY))


def test_trie_has_nodes_only_for_shared_prefixes():
    subtree = {"e": {"": "te", "a": "tea", "n": "tents"}}
    assert build_trie(["tea", "tents", "te", "inn"]) == {"t": subtree, "i": "inn"}


def test_longer_word_can_change_prefix_encoding():
    encoder = TrieEncoder({"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, ["bc", "ab"])
    expected = {"ab": (4,), "abc": (0, 3), "abcab": (0, 3, 4)}
    assert encoder.encode(expected) == expected


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=500)
def test_encode_matches_reference_tokenizer(vocabulary, library_ids, texts):
    encoded = arrays.to_lists(*vocabulary.encode(pa.array(texts)))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(encoded) == texts


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
@settings(deadline=None)
def test_decode_matches_reference_tokenizer(vocabulary, library, token_ids):
    decoded = vocabulary.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded == [library.decode(token_ids, skip_special_tokens=False)]


def test_edge_case_long_and_duplicate_rows_round_trip(corpus, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 60_000),
        "ab" * 50_000,
    ]
    doc_ids = [n % 5 or None for n in range(len(texts))]
    result_df = decode_ids(encode_texts(corpus(texts, doc_ids), vocabulary), vocabulary)
    expected = [
        (doc_id, library_ids(text), text or "") for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(result_df["doc_id", "ids", "decoded"], expected)
    assert decode_ids(encode_texts(corpus([]), vocabulary), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(make, vocabulary):
    df = make.frame("ids array<int>", [(None,), ([None, -1, 64, 10**9],)])
    assert collect_rows(decode_ids(df, vocabulary), "decoded") == [("",), ("a",)]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(queries.vocabulary_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, small_dir, sample_texts, library_ids):
    def compute_count_and_digests(text):
        ids = library_ids(text)
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
