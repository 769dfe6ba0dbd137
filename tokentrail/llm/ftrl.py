"""Logistic regression on hashed text features, trained by FTRL-proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Every coordinate has
its own learning rate, and the L1 penalty keeps most weights at exactly zero.

The sample is partitioned into shards, whose features are extracted once. In each epoch all shards
train in parallel from the same state, and Spark averages their updates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tokentrail.llm import arrays, tasks
from tokentrail.llm.packed import pack, unpack
from tokentrail.sources.scratch import staged

# The id of the bias feature, which is present in every text.
_BIAS = np.iinfo(np.int64).min

# Maps texts to their 64-bit features (including duplicates) and per-text offsets.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Maps a feature's count in a text and that text's total feature count to the feature value.
Weighting = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL training.

    A coordinate's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` is
    the penalty per pass over the whole sample. ``max_features`` bounds the state, which is
    collected and broadcast: only the coordinates with the largest ``abs(z)`` are kept.
    ``prior_margin`` is the log-odds predicted by an untrained model.
    """

    alpha: float
    l1: float
    beta: float = 1.0
    prior_margin: float = 0.0
    epochs: int = 4
    passes_per_epoch: int = 8
    shard_rows: int = 2500
    batch_rows: int = 32
    max_features: int = 1 << 17

    def weights(self, z: np.ndarray, n: np.ndarray, passes: float) -> np.ndarray:
        """Compute weights from the accumulators ``z`` and ``n`` after ``passes`` full passes."""
        excess = np.maximum(np.abs(z) - self.l1 * passes, 0)
        return -np.sign(z) * excess * self.alpha / (self.beta + np.sqrt(n))


class SparseWeights(NamedTuple):
    """A sparse linear model: an intercept, and sorted features with their non-zero weights."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


class _State(NamedTuple):
    features: np.ndarray
    z: np.ndarray
    n: np.ndarray


class _Batch(NamedTuple):
    """A mini-batch of texts as a sparse COO matrix, whose columns map to shard ``coordinates``."""

    coordinates: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def fit(
    sample_df: DataFrame,
    extractor: FeatureExtractor,
    weighting: Weighting,
    config: FtrlConfig,
) -> SparseWeights:
    """Fit a model predicting ``label`` (0 to 1) from ``text``, independent of input partitioning."""
    tasks.prepare_session(sample_df.sparkSession)
    num_shards = max(1, math.ceil(sample_df.count() / config.shard_rows))
    assigned_df = sample_df.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    by_shard = assigned_df.repartitionById(num_shards, "shard").groupBy("shard")
    state = _State(np.empty(0, np.int64), np.empty(0), np.empty(0))
    with staged(
        by_shard.applyInArrow(
            lambda table: _build_shard(table, extractor), "shard binary"
        )
    ) as shards_df:
        for epoch in range(config.epochs):
            state = _run_epoch(shards_df, num_shards, state, epoch, weighting, config)
    weights = config.weights(
        state.z, state.n, config.epochs * config.passes_per_epoch / num_shards
    )
    is_bias = state.features == _BIAS
    is_active = (weights != 0) & ~is_bias
    intercept = config.prior_margin + float(weights[is_bias].sum())
    return SparseWeights(intercept, state.features[is_active], weights[is_active])


def _build_shard(table: pa.Table, extractor: FeatureExtractor) -> pa.Table:
    """Serialize a shard's feature counts, dropping features that occur in only one of its texts."""
    table = table.take(np.argsort(arrays.mix64(table["doc_id"].to_numpy())))
    texts = table["text"].combine_chunks()
    chunks, totals = [], []
    for text_slice in tasks.iter_slices(texts):
        chunk_features, offsets = extractor(texts[text_slice])
        chunks.append(arrays.count_in_runs(chunk_features, offsets))
        totals.append(np.diff(offsets))
    all_features = np.concatenate([chunk_features for chunk_features, _, _ in chunks])
    all_features.sort()
    features = arrays.sorted_distinct(
        all_features[1:][all_features[1:] == all_features[:-1]]
    )
    del all_features
    for i, (chunk_features, counts, offsets) in enumerate(chunks):
        matched_idx, coordinates = arrays.find(features, chunk_features)
        sizes = np.diff(np.searchsorted(matched_idx, offsets))
        chunks[i] = coordinates.astype(np.int32), counts[matched_idx], sizes
    columns = [np.concatenate(column) for column in (*zip(*chunks), totals)]
    return pa.table(
        {"shard": [pack(features, *columns, table["label"].to_numpy().view(np.int64))]}
    )


def _build_batches(
    shard: bytes, weighting: Weighting, batch_size: int
) -> tuple[np.ndarray, list[_Batch]]:
    features, coordinates, counts, sizes, totals, labels = unpack(shard)
    offsets = arrays.sizes_to_offsets(sizes)
    batches = []
    for start in range(0, len(sizes), batch_size):
        bounds = offsets[start : start + batch_size + 1]
        rows = arrays.run_indices(bounds)
        entries = slice(bounds[0], bounds[-1])
        num_texts = len(bounds) - 1
        batch_coordinates, columns = arrays.factorize(
            np.append(coordinates[entries], [len(features)] * num_texts)
        )
        values = np.append(
            weighting(counts[entries], totals[start + rows]), np.ones(num_texts)
        )
        batch = _Batch(
            batch_coordinates.to_numpy(),
            np.append(rows, np.arange(num_texts)).astype(np.int32),
            columns.astype(np.int32),
            values.astype(np.float32),
            labels[start : start + batch_size].view(np.float64),
        )
        batches.append(batch)
    return np.append(features, _BIAS), batches


def _apply_ftrl_update(
    batch: _Batch, z: np.ndarray, n: np.ndarray, passes: float, config: FtrlConfig
) -> None:
    """Apply one FTRL-proximal step, updating ``z`` and ``n`` in place."""
    old_z = z[batch.coordinates]
    old_n = n[batch.coordinates]
    weights = config.weights(old_z, old_n, passes)
    margins = np.bincount(batch.rows, weights[batch.columns] * batch.values)
    errors = arrays.sigmoid(margins + config.prior_margin) - batch.labels
    gradient = np.bincount(batch.columns, errors[batch.rows] * batch.values)
    new_n = old_n + gradient**2
    sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha
    z[batch.coordinates], n[batch.coordinates] = (
        old_z + gradient - sigma * weights,
        new_n,
    )


def _run_epoch(
    shards_df: DataFrame,
    num_shards: int,
    state: _State,
    epoch: int,
    weighting: Weighting,
    config: FtrlConfig,
) -> _State:
    def train_shards(record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in (
            value.as_py()
            for record_batch in record_batches
            for value in record_batch["shard"]
        ):
            features, batches = _build_batches(shard, weighting, config.batch_rows)
            initial = np.zeros((2, len(features)))
            feature_idx, state_idx = arrays.find(state.features, features)
            initial[:, feature_idx] = state.z[state_idx], state.n[state_idx]
            accumulators = initial.copy()
            epoch_batches = batches * config.passes_per_epoch
            for step, batch in enumerate(epoch_batches, epoch * len(epoch_batches) + 1):
                _apply_ftrl_update(
                    batch, *accumulators, step / len(batches) / num_shards, config
                )
            dz, dn = arrays.round_for_exact_sum((accumulators - initial) / num_shards)
            yield {
                "feature": features,
                "z": initial[0],
                "n": initial[1],
                "dz": dz,
                "dn": dn,
            }

    averaged_df = (
        tasks.map_batches(
            shards_df,
            train_shards,
            "feature long, z double, n double, dz double, dn double",
        )
        .groupBy("feature")
        .agg(
            (F.max("z") + F.sum("dz")).alias("z"), (F.max("n") + F.sum("dn")).alias("n")
        )
    )
    top_features_df = averaged_df.orderBy(F.abs("z").desc(), "feature").limit(
        config.max_features
    )
    return _State(
        *(column.to_numpy() for column in top_features_df.toArrow().sort_by("feature"))
    )
