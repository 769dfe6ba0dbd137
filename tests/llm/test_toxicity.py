import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tokentrail.llm import queries
from tokentrail.llm.labelled import labelled_sample
from tokentrail.llm.toxicity import LEARNER, fit_toxicity, score_toxicity

SHARDED_LEARNER = replace(LEARNER, shard_rows=300)


def make_example(rng):
    """Generate a (text, label) pair.

    Toxic examples contain an insulting unigram, bigram or skip-gram. Non-toxic examples
    contain words from the bigram or skip-gram, alone or in reverse order.
    """
    is_toxic = rng.random() < 0.3
    insults = ["Nitwit!", "get lost", f"you w{rng.randrange(10**6)} clod"]
    harmless = ["lost get", "clod you", "you", "get", "lost", "clod"]
    phrase = rng.choice(insults if is_toxic else harmless)
    return (
        f"{generate_text(rng, rng.randrange(40))} {phrase} {generate_text(rng, rng.randrange(40))}",
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def training(corpus, make):
    rng = random.Random(1)
    texts, labels = zip(*(make_example(rng) for _ in range(900)))
    return corpus(texts), make.frame("doc_id long, toxic int", enumerate(labels))


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, learner=SHARDED_LEARNER)


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(corpus, model):
    rng = random.Random(2)
    texts, labels = zip(*(make_example(rng) for _ in range(400)))
    predicted = dict(
        collect_rows(score_toxicity(corpus(texts), model), "doc_id", "predicted")
    )
    assert sum(predicted[n] == label for n, label in enumerate(labels)) >= 396
    assert 3 <= len(model.features) <= 100


def test_model_is_independent_of_partitioning(training, model, setting):
    setting("spark.sql.shuffle.partitions", 3)
    retrained_model = fit_toxicity(
        *(df.repartition(5) for df in training), learner=SHARDED_LEARNER
    )
    assert all(map(np.array_equal, retrained_model, model))


def test_detects_insult_at_end_of_long_text(corpus, model):
    long_text = " ".join(f"unseen{n}" for n in range(150_000))
    scored_df = score_toxicity(corpus([long_text, f"{long_text} “NITWIT”"]), model)
    assert_same_rows(scored_df["doc_id", "predicted"], [(0, 0), (1, 1)])


def test_scores_all_edge_case_and_duplicate_rows(corpus, model):
    documents_df = corpus(
        EDGE_CASE_TEXTS * 2, [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    )
    scored_df = score_toxicity(documents_df, model)
    scores = collect_rows(scored_df, "text", "score")
    assert len(scores) == 2 * len(set(scores)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 < score < 0.5 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert sorted(scored_df.columns) == sorted(documents_df.columns)


def test_empty_training_set_predicts_non_toxic(corpus, training):
    model = fit_toxicity(corpus([]), training[1])
    assert collect_rows(score_toxicity(corpus(["nitwit"]), model), "predicted") == [
        (0,)
    ]
    assert score_toxicity(corpus([]), model).collect() == []


def test_sample_is_bounded_and_handles_conflicting_and_invalid_labels(corpus, make):
    documents_df = corpus(["b", "a", None, "c", "d", "e"], [1, 1, 2, 3, 4, None])
    labels = [(1, 1), (1, 0), (2, 0), (2, None), (3, 7), (None, 1), (99, 1)]
    labels = make.frame("doc_id long, toxic int", labels)
    assert_same_rows(
        labelled_sample(documents_df, labels, "toxic", 2), [(1, 0.5, "a"), (2, 0.0, "")]
    )
    assert labelled_sample(documents_df, labels, "toxic", 1).count() == 1


def test_query_does_not_leak_holdout_labels(spark, tiny_dir, tmp_path):
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    flip_holdout_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_documents(spark, tiny_dir).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_rows(queries.toxicity_scores(spark, tiny_dir))
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), rows)
    for doc_id, is_holdout, score, predicted in rows:
        assert is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert predicted == (score >= 0.5)
