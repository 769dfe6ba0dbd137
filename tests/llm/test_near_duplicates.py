import random
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, words_of
from tokentrail.llm import minhash, near_duplicates, queries
from tokentrail.llm.minhash import SimilarityConfig
from tokentrail.llm.near_duplicates import drop_near_duplicates, find_near_duplicates

STRICT = SimilarityConfig(shingle_words=3, percent=85)
_word_counter = count()


def make_unique_words(n_words):
    return [f"u{next(_word_counter)}" for _ in range(n_words)]


def mutate_words(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(3)] = make_unique_words(rng.randrange(3))
    return words


def brute_force(texts, similarity):
    size, shingles = similarity.shingle_words, {}
    for doc_id, text in texts.items():
        words = words_of(text, lower=True)
        starts = range(max(1, len(words) - size + 1) if words else 0)
        shingles[doc_id] = {" ".join(words[start : start + size]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        if (
            x
            and y
            and 100 * min(len(x), len(y)) >= similarity.percent * max(len(x), len(y))
        ):
            overlap = len(x & y)
            if 100 * overlap >= similarity.percent * (len(x) + len(y) - overlap):
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    return [
        (i, len(shingles[i]), min(clusters[i]), i == min(clusters[i])) for i in shingles
    ]


@pytest.fixture(scope="module")
def hard_texts():
    """Build borderline duplicates (original omitted), a long edit chain and shared boilerplate."""
    rng = random.Random(1)
    original = make_unique_words(120)
    boilerplate = make_unique_words(100)
    chain = [make_unique_words(100)]
    for _ in range(40):
        chain.append(mutate_words(rng, chain[-1], 1))
    variants = [mutate_words(rng, original, rng.randrange(1, 6)) for _ in range(250)]
    with_boilerplate = [
        boilerplate + make_unique_words(rng.randrange(3, 40)) for _ in range(150)
    ]
    long_text = generate_text(rng, 150_000)
    texts = [
        " ".join(words)
        for words in chain + variants + with_boilerplate + [variants[0]] * 50
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "École",
        "école",
        long_text,
        f"{long_text} end",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [STRICT, SimilarityConfig()])
def test_clusters_match_brute_force(corpus, hard_texts, similarity):
    expected = brute_force(dict(enumerate(hard_texts)), similarity)
    assert_same_rows(find_near_duplicates(corpus(hard_texts), similarity), expected)


def test_same_clusters_with_more_passes_and_no_broadcast(
    corpus, hard_texts, monkeypatch, setting
):
    monkeypatch.setattr(near_duplicates, "_FIRST_SEEKERS", 1)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = brute_force(dict(enumerate(hard_texts)), STRICT)
    assert_same_rows(find_near_duplicates(corpus(hard_texts), STRICT), expected)


def test_similarity_threshold_is_inclusive(corpus):
    first = make_unique_words(102)
    second = make_unique_words(102)
    texts = [" ".join(words) for words in (first, first[:87], second, second[:86])]
    clusters_df = find_near_duplicates(corpus(texts), STRICT)
    assert_same_rows(
        clusters_df["n_shingles", "component_id"],
        [(100, 0), (85, 0), (100, 2), (84, 3)],
    )


def test_half_key_collision_rate_matches_theory():
    pairs = [
        (words, words[:87]) for words in (make_unique_words(102) for _ in range(1000))
    ]
    texts = pa.array([" ".join(words) for pair in pairs for words in pair])
    keys = np.array(
        minhash.half_keys(*minhash.shingle_sets(texts, 3), STRICT).to_pylist()
    )
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    prob = 0.85**4
    assert collisions.mean() == pytest.approx(keys.shape[1] * prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        keys.shape[1] * prob * (1 - prob), rel=0.15
    )
    assert 2 * (1 - prob) ** STRICT.halves_per_side <= STRICT.miss_rate


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(corpus):
    rows = [(5, "a"), (3, "A"), (3, "A"), (7, "c"), (7, "b"), (9, "c")]
    rows += [(None, "a"), (1, None), (2, "")]
    docs = corpus([text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, "A"), (7, "b"), (None, "a"), (1, None), (2, "")]
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)


def test_handles_empty_corpus(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []


def test_query_matches_brute_force(spark, small_dir, sample_texts):
    clusters_df = queries.near_duplicate_groups(spark, small_dir)
    assert_same_rows(clusters_df, brute_force(sample_texts, STRICT))
