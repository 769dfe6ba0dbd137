"""Exact top-k search by integer inner product, without sorting or shuffling the scores.

Queries and candidates are hash-partitioned into blocks. Each task scores one pair of blocks and
emits only a histogram per query. The merged histograms identify the bin that contains the k-th
highest score, and each later pass subdivides that bin until it is one value wide. A final pass
keeps the scores above that value and breaks ties at it by ascending id.

Only the row count and maximum norm of each table are collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tokentrail.llm import tasks
from tokentrail.sources.scratch import ScratchWorkspace, materialize

# Below this squared norm, the difference of any two scores fits into 64 bits.
MAX_SQUARED_NORM = 2.0**60

_SCORES_PER_BATCH = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2**53

# Reduces (query batch, score matrix, ascending candidate ids) to a tuple of integer columns.
_ScoreReducer = Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if
    the norm is too large for its scores to fit into 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & (_squared_norm(scaled) < MAX_SQUARED_NORM)
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    bin_bits: int = 10,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantize`. A candidate with the query's
    id is excluded, ties are broken by ascending id, and a query with fewer than ``k`` candidates
    returns them all. Duplicate candidates are ranked separately. Queries are deduplicated by id,
    keeping the smallest vector. Shorter vectors are zero-padded. Each histogram has
    ``2 ** bin_bits`` bins.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tasks.prepare_session(queries.sparkSession)
    # Cap duplicates at k, since no query can return more copies of one row.
    copy_index = explode(sequence(lit(1), least("count", lit(k))))
    candidate_counts = candidates.groupBy("vec_id", "vector").count()
    unique_queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )
    with ScratchWorkspace() as workspace:
        candidates = workspace.materialize(
            candidate_counts.select("vec_id", "vector", copy_index.alias("copy"))
        )
        grid = _BlockGrid.of(
            workspace.materialize(unique_queries), candidates, block_rows
        )
        ranges = grid.queries.select(
            "query_id",
            lit(-grid.bound).cast("long").alias("low"),
            lit(k).alias("needed"),
        )
        num_passes = math.ceil((2 * grid.bound).bit_length() / bin_bits)
        for shift in reversed(range(0, num_passes * bin_bits, bin_bits)):
            ranges = workspace.materialize(
                _narrow_score_ranges(grid, ranges, shift, 1 << bin_bits)
            )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = grid.scan(
            ranges, _select_top_candidates, "query_id", "vec_id", "score"
        ).select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return materialize(ranked.where(col("rank") <= k))


@dataclass(frozen=True)
class _BlockGrid:
    """The query and candidate tables, their block counts, and a ``bound`` on absolute scores."""

    queries: DataFrame
    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    bound: int

    @classmethod
    def of(
        cls, queries: DataFrame, candidates: DataFrame, block_rows: int
    ) -> _BlockGrid:
        block_counts, bound = [], 1.0
        for df in (queries, candidates):
            row_count, squared_norm = df.agg(
                count("*"), F.max(_squared_norm(df.vector))
            ).first()
            block_counts.append(max(1, math.ceil(row_count / block_rows)))
            bound *= math.sqrt(squared_norm or 0)
        return cls(queries, candidates, *block_counts, math.ceil(bound * 1.001) + 1)

    def scan(
        self, ranges: DataFrame, reducer: _ScoreReducer, *output_names: str
    ) -> DataFrame:
        """Score every query block against every candidate block and apply ``reducer``."""
        bound = self.bound

        def score_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            results = [
                reducer(*batch)
                for batch in _iter_score_batches(queries, candidates, bound)
            ]
            columns = zip(*results, [np.empty(0, np.int64)] * len(output_names))
            return pa.table(
                [np.concatenate(column) for column in columns], names=output_names
            )

        def hash_to_block(num_blocks: int, *keys: str) -> Column:
            return pmod(F.hash(*keys), lit(num_blocks))

        def explode_block_ids(num_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(num_blocks - 1)))

        queries = self.queries.join(ranges, "query_id").select(
            "*",
            hash_to_block(self.query_blocks, "query_id").alias("row"),
            explode_block_ids(self.candidate_blocks).alias("column"),
        )
        candidates = self.candidates.select(
            "vec_id",
            "vector",
            explode_block_ids(self.query_blocks).alias("row"),
            hash_to_block(self.candidate_blocks, "vec_id", "vector", "copy").alias(
                "column"
            ),
        )
        block_pairs = queries.groupBy("row", "column").cogroup(
            candidates.groupBy("row", "column")
        )
        return block_pairs.applyInArrow(
            score_block_pair, ", ".join(f"{name} long" for name in output_names)
        )


def _narrow_score_ranges(
    grid: _BlockGrid, ranges: DataFrame, shift: int, num_bins: int
) -> DataFrame:
    """Narrow each query's score range to the bin that contains its k-th highest score.

    Returns the bin's lower bound (``low``) and the number of rows still ``needed`` from it.
    """

    def build_histograms(
        queries: pa.Table, scores: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        low = queries["low"].to_numpy()
        needed = queries["needed"].to_numpy()
        # Underflow and overflow bins collect the scores outside the query's range.
        bin_ids = np.clip((scores - low[:, None]) >> shift, -1, num_bins) + 1
        bin_ids += (num_bins + 2) * np.arange(len(low))[:, None]
        counts = np.bincount(bin_ids.ravel(), minlength=(num_bins + 2) * len(low))
        counts = counts.reshape(len(low), -1)[:, 1:-1]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        # Bins below this block's local k-th score cannot contain the global k-th score.
        query_idx, bin_idx = np.nonzero((counts > 0) & (count_above < needed[:, None]))
        ids = queries["query_id"].to_numpy()
        return (
            ids[query_idx],
            needed[query_idx],
            low[query_idx] + (bin_idx << shift),
            counts[query_idx, bin_idx],
        )

    counts = grid.scan(ranges, build_histograms, "query_id", "needed", "low", "rows")
    totals = counts.groupBy("query_id", "needed", "low").agg(
        F.sum("rows").alias("rows")
    )
    bin_window = Window.partitionBy("query_id").orderBy(desc("low"))
    count_above = F.sum("rows").over(bin_window) - col("rows")
    top_bins = totals.withColumn("needed", col("needed") - count_above).where(
        "needed > 0"
    )
    return top_bins.groupBy("query_id").agg(
        *[F.min(name).alias(name) for name in ("low", "needed")]
    )


def _select_top_candidates(
    queries: pa.Table, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the candidates above the k-th score, plus the first ``needed`` that tie with it."""
    kth_score = queries["low"].to_numpy()[:, None]
    needed = queries["needed"].to_numpy()[:, None]
    is_tied = scores == kth_score
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | (is_tied & (is_tied.cumsum(axis=1) <= needed))
    )
    return (
        queries["query_id"].to_numpy()[query_idx],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, bound: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield (query batch, score matrix, candidate ids). Self-matches score below every range."""
    if not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    dtype = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
    candidate_matrix = _to_matrix(candidates["vector"], dtype)
    batch_size = math.ceil(_SCORES_PER_BATCH / max(len(ids), 1024))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_matrix = _to_matrix(batch["vector"], dtype)
        width = min(query_matrix.shape[1], candidate_matrix.shape[1])
        scores = (query_matrix[:, :width] @ candidate_matrix[:, :width].T).astype(
            np.int64
        )
        scores[batch["query_id"].to_numpy()[:, None] == ids] = -bound - 1
        yield batch, scores, ids


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
