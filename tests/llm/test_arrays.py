import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, words_of
from tokentrail.llm import arrays, tasks
from tokentrail.llm.packed import pack, unpack
from tokentrail.llm.segments import SegmentCache
from tokentrail.llm.words import TokenizedTexts, hash_ngrams

TEXTS = st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6)


def same_equivalence_classes(left, right):
    return len(set(zip(left, right, strict=True))) == len(set(left)) == len(set(right))


@given(TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS]))
@settings(deadline=None)
def test_codes_and_hashes_match_iff_words_match(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert np.diff(tokenized.offsets).tolist() == list(map(len, expected))
    assert same_equivalence_classes(tokenized.codes().tolist(), sum(expected, []))
    assert same_equivalence_classes(tokenized.hashes().tolist(), sum(expected, []))


@given(TEXTS, st.sampled_from([(0,), (0, 1), (0, 3), (0, 1, 2)]))
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries(texts, positions):
    tokenized = TokenizedTexts.of(pa.array(texts))
    hashes, offsets = hash_ngrams(tokenized.hashes(), tokenized.offsets, positions)
    expected = [list(zip(*(words_of(text)[i:] for i in positions))) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert same_equivalence_classes(hashes.tolist(), sum(expected, []))


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), max_size=4
    )
)
@settings(deadline=None)
def test_packed_integers_round_trip(columns):
    packed = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(packed)] == columns


def test_run_sums_handles_empty_runs_at_any_position():
    sums = arrays.run_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 3, 0]


def test_slices_cover_each_value_once_without_splitting_it():
    texts = pa.array(["a" * size for size in (0, 5, 100, 3, 3, 0, 9, 40)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in tasks.iter_slices(texts, 10)
    ]
    assert len(batches) > 3 and sum(batches, []) == texts.to_pylist()
    assert not list(tasks.iter_slices(texts[:0]))


def test_cache_computes_each_segment_once_and_handles_overflow():
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(map(len, segments.to_pylist()), pa.int32())

    cache = SegmentCache(pa.int32(), max_bytes=200)
    for words in (
        ["a", "bb", "a"],
        ["bb", "c"],
        ["z" * n for n in range(1, 40)],
        ["zzz", "a"],
    ):
        results = cache.lookup(pa.array(words, pa.large_binary()), compute_lengths)
        assert results.to_pylist() == list(map(len, words))
    assert cache_misses[:4] == ["a", "bb", "c", "z"] and cache_misses.count("a") == 1
