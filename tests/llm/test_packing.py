import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tokentrail.llm import queries
from tokentrail.llm.pack_plan import exact_patterns, fit_repeats, plan_packing
from tokentrail.llm.packing import assemble_sequences, chunk_documents, assign_sequences


def expected_pieces(token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield index, start, end - start, np.array(token_ids[start:end], "<u4").tobytes()


def validate_sequence_sizes(packed_df, capacity):
    """Assert that sequences have no gaps or overlaps and fit the capacity; return their sizes."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id] <= capacity - length
        sizes[sequence_id] += length
    return list(sizes.values())


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
@settings(deadline=None)
def test_plan_has_exactly_one_slot_per_chunk(histogram):
    slot_counts = Counter()
    for runs, repeats in plan_packing(histogram, 40):
        assert repeats > 0 and 0 < sum(length * count for length, count in runs) <= 40
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts == histogram


def test_fit_satisfies_least_squares_optimality_conditions():
    counts = np.append(0, np.random.default_rng(0).integers(1, 500, 24))
    patterns = exact_patterns(counts)
    triples = {
        (a, b, 24 - a - b)
        for a in range(25)
        for b in range(a + 1)
        if 0 <= 24 - a - b <= b
    }
    assert sorted(map(tuple, patterns.tolist())) == sorted(triples)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=25)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, counts)
    neg_gradient = packing_matrix @ (
        (counts[1:] - repeats @ packing_matrix) / counts[1:]
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and neg_gradient[repeats > 0].min() > -0.01
    )


def test_plan_finds_perfect_packing_that_best_fit_misses():
    assert (
        sum(pattern.repeats for pattern in plan_packing({40: 600, 30: 1200}, 100))
        == 600
    )


def test_realistic_histogram_needs_minimal_padding():
    sizes = np.random.default_rng(0).lognormal(6.5, 1.1, 300_000).astype(int) % 2048 + 1
    plan = plan_packing(Counter(sizes.tolist()), 2048)
    assert sum(pattern.repeats for pattern in plan) <= 1.001 * sizes.sum() / 2048


def test_packs_edge_case_long_and_duplicate_docs_losslessly(
    corpus, vocabulary, library_ids, tiny_slices
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(random.Random(1), 20_000),
        *["hot copy"] * 300,
    ]
    doc_ids = [n % 20 or None for n in range(len(texts))]
    packed_df = assign_sequences(
        chunk_documents(corpus(texts, doc_ids), vocabulary, 0, 64), 64
    )
    expected = [
        (doc_id, *chunk)
        for doc_id, text in zip(doc_ids, texts)
        for chunk in expected_pieces([*library_ids(text), 0], 64)
    ]
    assert_same_rows(packed_df["doc_id", "piece", "start", "length", "ids"], expected)
    validate_sequence_sizes(packed_df, 64)

    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


def test_preserves_columns_and_leaves_invalid_length_chunks_unassigned(make):
    rows = [(None, "a", "x"), (0, "b", "x"), (9, "c", "x"), (8, "d", "x")]
    packed_df = assign_sequences(
        make.frame("length long, rank string, offset string", rows), 8
    )
    unassigned = [(length, rank, None, None) for length, rank, _ in rows[:3]]
    assert_same_rows(packed_df, [*unassigned, (8, "d", 0, 0)])


def test_empty_corpus_produces_no_chunks(corpus):
    assert queries.build_packing_manifest(corpus([])).collect() == []


def test_query_is_exact_and_near_optimal(spark, small_dir, sample_texts, library_ids):
    packed_df = queries.packed_pieces(spark, small_dir)
    expected = [
        (doc_id, *metadata, zlib.crc32(token_bytes))
        for doc_id, text in sample_texts.items()
        for *metadata, token_bytes in expected_pieces([*library_ids(text), 0], 2048)
    ]
    assert_same_rows(
        packed_df["doc_id", "piece", "start", "length", "ids_crc32"], expected
    )
    sizes = validate_sequence_sizes(packed_df, 2048)
    assert len(sizes) <= math.ceil(1.005 * sum(sizes) / 2048)
