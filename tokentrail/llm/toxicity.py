"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary, so a toxic term has the same weight regardless of text length. Hashes keep
all 64 bits to avoid false positives from hash collisions in long, non-toxic texts. FTRL-proximal
produces sparse weights, and scoring is a single scan without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tokentrail.llm import arrays, ftrl, tasks
from tokentrail.llm.labelled import labelled_sample
from tokentrail.llm.words import TokenizedTexts, hash_ngrams
from tokentrail.sources.scratch import staged

# Word positions of unigrams, bigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

LEARNER = ftrl.FtrlConfig(alpha=4.0, l1=0.6, prior_margin=-2.0)

# Non-ASCII punctuation, symbols and emoji. Like ASCII punctuation, they are word delimiters.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

_PREFILTER_MASK = (1 << 20) - 1


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    learner: ftrl.FtrlConfig = LEARNER,
) -> ftrl.SparseWeights:
    """Fit a model for ``labels.toxic`` on the full text of at most ``max_rows`` labelled documents.

    If there are no valid labels, the model gives every text the same low score.
    """
    with staged(labelled_sample(documents, labels, "toxic", max_rows)) as sample:
        return ftrl.fit(
            sample, _extract_features, lambda counts, _: np.ones(len(counts)), learner
        )


def score_toxicity(
    documents: DataFrame, model: ftrl.SparseWeights, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to every row.

    The full ``text`` is the only input; null is treated as empty and gets the intercept's score.
    Duplicate rows are preserved, and existing columns with these two names are overwritten.
    """
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[model.features & _PREFILTER_MASK] = True
    broadcast_model = documents.sparkSession.sparkContext.broadcast((model, prefilter))
    scored = tasks.with_computed_columns(
        documents,
        tasks.sanitize_text(),
        lambda texts: {"score": _score_texts(texts, *broadcast_model.value)},
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    )
    data, offsets = arrays.to_bytes(normalized)
    words = TokenizedTexts.of(
        arrays.from_bytes(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )
    hashes = words.hashes()
    ngrams, offsets = arrays.concat_runs(
        [hash_ngrams(hashes, words.offsets, positions) for positions in NGRAM_OFFSETS]
    )
    return ngrams.view(np.int64), offsets


def _score_texts(
    texts: pa.Array, model: ftrl.SparseWeights, prefilter: np.ndarray
) -> np.ndarray:
    """Score each text, using ``prefilter`` to skip the lookup for most features not in the model."""
    features, offsets = _extract_features(texts)
    candidate_idx = np.flatnonzero(prefilter[features & _PREFILTER_MASK])
    matched, weight_idx = arrays.find(model.features, features[candidate_idx])
    weight_idx, _, offsets = arrays.count_in_runs(
        weight_idx, np.searchsorted(candidate_idx[matched], offsets)
    )
    return arrays.sigmoid(
        model.intercept + arrays.run_sums(model.weights[weight_idx], offsets, float)
    )
