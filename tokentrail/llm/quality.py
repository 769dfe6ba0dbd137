"""Score document quality with exact text statistics, two hard rules and a calibrated classifier.

The rules reject texts that are too short or too repetitive. The rest are classified by a
logistic regression on the relative frequencies of hashed word and character n-grams. Its
margins are calibrated to probabilities on held-out labelled rows (Platt scaling), so fixed
thresholds remain valid after retraining.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tokentrail.llm import arrays, ftrl, tasks
from tokentrail.llm.labelled import in_fold, labelled_sample
from tokentrail.llm.words import TokenizedTexts, hash_ngrams, is_space
from tokentrail.sources.scratch import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

KEEP_THRESHOLD = 0.5
HIGH_THRESHOLD = 0.9

WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 3)
BUCKET_BITS = 20
CALIBRATION_FOLD = 4
LEARNER = ftrl.FtrlConfig(alpha=1.0, l1=0.05, epochs=2, shard_rows=1500)

# Scales the relative frequencies of informative n-grams to about 1.
_FREQUENCY_SCALE = 30.0

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, plus a calibration slope and offset."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text is of good quality."""
        weight_sums, totals = np.zeros((2, len(texts)))
        for buckets, offsets in _hash_ngrams(texts):
            weight_sums += arrays.run_sums(self.weights[buckets], offsets, float)
            totals += np.diff(offsets)
        return (
            self.slope
            * (self.intercept + _scaled_term_frequencies(weight_sums, totals))
            + self.offset
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    config: ftrl.FtrlConfig = LEARNER,
) -> QualityModel:
    """Train a ``labels.quality`` classifier on the full text of up to ``max_rows`` documents.

    Only labelled documents that pass the hard rules are used, since the others are rejected
    regardless of their score. One fifth is held out for calibration. Without usable labels,
    every predicted probability is 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", max_rows)
    with_stats = tasks.with_computed_columns(
        sample, col("text"), _compute_text_stats, _COUNTS_SCHEMA
    )
    with staged(with_stats.where(~_fails_rules()).select(sample.columns)) as examples:
        is_calibration = in_fold(CALIBRATION_FOLD)
        fitted = ftrl.fit(
            examples.where(~is_calibration),
            _extract_features,
            _scaled_term_frequencies,
            config,
        )
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[fitted.features] = fitted.weights
        uncalibrated_model = QualityModel(weights, fitted.intercept)
        scored = tasks.with_computed_columns(
            examples.where(is_calibration),
            col("text"),
            lambda texts: {"margin": uncalibrated_model.log_odds(texts)},
            "margin double",
        )
        calibration_set = (
            scored.select("doc_id", "margin", "label").toArrow().sort_by("doc_id")
        )
    platt_params = platt_scaling(
        calibration_set["margin"].to_numpy(), calibration_set["label"].to_numpy()
    )
    return QualityModel(weights, fitted.intercept, *platt_params)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add text statistics, ``probability``, ``base_failed``, ``kept`` and ``tier`` to every row.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in trigrams that occur more than once). ``tier`` is high, medium or rejected.

    Texts are not truncated. Null is treated as empty: all counts are 0 and the rules fail.
    Duplicate rows are preserved, and existing columns with these names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return _compute_text_stats(texts) | {
            "probability": arrays.sigmoid(broadcast_model.value.log_odds(texts))
        }

    schema = f"{_COUNTS_SCHEMA}, probability double"
    is_accepted = ~_fails_rules() & (col("probability") >= KEEP_THRESHOLD)
    tier = when(~is_accepted, "rejected").when(
        col("probability") >= HIGH_THRESHOLD, "high"
    )
    return tasks.with_computed_columns(
        documents, tasks.sanitize_text(), score_batch, schema
    ).withColumns(
        {
            "base_failed": _fails_rules(),
            "kept": is_accepted,
            "tier": tier.otherwise("medium"),
        }
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to calibrated log-odds.

    Labels are smoothed with one pseudo-count per class. Weak L2 regularization towards the
    identity mapping keeps the fit well defined with few or no rows.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            (params - identity) ** 2
        ).sum() / 2

    params = identity
    for _ in range(50):
        probs = arrays.sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + params - identity
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        params = min(
            (params - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
    return float(params[0]), float(params[1])


def _fails_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = arrays.to_bytes(texts)
    words = TokenizedTexts.of(texts)
    is_char_start = (data & 0xC0) != 0x80
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": arrays.run_sums(is_char_start & ~is_space(data), offsets),
        "n_symbols": arrays.run_sums(is_symbol, offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    _, line_codes = arrays.factorize(lines.flatten().filter(has_word))
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return np.diff(offsets) - np.diff(arrays.count_in_runs(line_codes, offsets)[2])


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    codes = words.codes()
    text_indices = arrays.run_indices(words.offsets)
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    window_codes = text_indices[starts]
    for position in range(REPEAT_WINDOW):
        _, window_codes = arrays.factorize(
            window_codes * len(codes) + codes[starts + position]
        )
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return arrays.run_sums(is_repeated, words.offsets)


def _hash_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each occurrence's hash bucket and the per-text offsets, for each n-gram type."""
    words = TokenizedTexts.of(texts)
    concatenated = arrays.to_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    ngram_specs = [
        (words.hashes(), words.offsets, WORD_GRAMS),
        (
            code_points,
            arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
            CHARACTER_GRAMS,
        ),
    ]
    ngrams = [
        hash_ngrams(items, offsets, range(n))
        for items, offsets, sizes in ngram_specs
        for n in sizes
    ]
    return [
        ((hashes >> (64 - BUCKET_BITS)).view(np.int64), offsets)
        for hashes, offsets in ngrams
    ]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.concat_runs(_hash_ngrams(texts))


def _scaled_term_frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return _FREQUENCY_SCALE * counts / np.maximum(totals, 1)
