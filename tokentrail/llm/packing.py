"""Pack documents into fixed-capacity training sequences with few splits and little padding.

:func:`chunk_documents` splits documents into chunks, :func:`assign_sequences` assigns each chunk
a sequence and offset, and :func:`assemble_sequences` concatenates their tokens. Only the length
histogram is collected and only the packing plan is broadcast; the capacity bounds both in size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tokentrail.llm import arrays, segments, tasks
from tokentrail.llm.byte_bpe import ByteBpe
from tokentrail.llm.pack_plan import PackingPattern, plan_packing
from tokentrail.operators.ordered import with_row_number
from tokentrail.sources.scratch import materialize, create_literal_df

SEQUENCE_CAPACITY = 2048


def chunk_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length``,
    the checksum ``ids_crc32`` and, if ``with_ids`` is set, the ``ids`` (little-endian uint32).

    The first chunk holds the remainder, so all later chunks are full. Null or empty text yields
    one chunk containing only the EOS token. Each row is treated as a separate document, even if
    its id is null or duplicated. Other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in tasks.iter_text_slices(batches, segments.SLICE_BYTES):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            chunk_offsets = arrays.sizes_to_offsets(-(-sizes // capacity))
            doc_index = arrays.run_indices(chunk_offsets)
            chunk_index = arrays.positions_in_runs(chunk_offsets)
            end = (sizes[doc_index] - 1) % capacity + 1 + chunk_index * capacity
            start = np.maximum(end - capacity, 0)
            chunk_bytes = arrays.from_bytes(
                ids.view(np.uint8), 4 * arrays.sizes_to_offsets(end - start)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index,
                "start": start,
                "length": end - start,
                "ids_crc32": list(map(zlib.crc32, chunk_bytes.to_pylist())),
                "ids": chunk_bytes,
            }

    texts = documents.select("doc_id", tasks.sanitize_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return tasks.map_batches(
        texts, chunk_batches, f"{schema}, ids binary" if with_ids else schema
    )


def assign_sequences(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Bin-pack chunks contiguously into sequences, adding ``sequence_id`` and ``offset``.

    Only ``length`` is used. Other columns are passed through, so drop unneeded ones first.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get their own
    slot. A chunk whose length is null or outside 1 to ``capacity`` gets null in both columns.
    """
    chunks = chunks.drop("sequence_id", "offset")
    materialized = materialize(chunks.select("length", struct("*").alias("piece")))
    # Rank equal-length chunks by storage order so ranks are deterministic across task retries.
    materialized = materialized.select(
        "*",
        xxhash64("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("position"),
    )
    histogram = (
        materialized.where(col("length").between(1, capacity)).groupBy("length").count()
    )
    slots = _build_slots(
        materialized.sparkSession, plan_packing(dict(histogram.collect()), capacity)
    )

    slot_index = col("rank") - col("first_rank")
    join_condition = (col("length") == col("slot_length")) & slot_index.between(
        0, col("pieces") - 1
    )
    ranked = with_row_number(materialized, ["length"], ["file", "position"], "rank")
    return ranked.join(broadcast(slots), join_condition, "left").select(
        "piece.*",
        (col("first_sequence") + floor(slot_index / col("each"))).alias("sequence_id"),
        (col("first_offset") + slot_index % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_chunks.alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_slots(spark: SparkSession, plan: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup from length and rank range to sequence and offset, one row per pattern run."""
    rows, next_rank, sequence_id = [], {}, 0
    for runs, repeats in plan:
        offset = 0
        for length, per_sequence in runs:
            rank = next_rank.get(length, 1)
            rows.append(
                (
                    length,
                    rank,
                    per_sequence * repeats,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] = rank + per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    columns = (
        "slot_length",
        "first_rank",
        "pieces",
        "each",
        "first_sequence",
        "first_offset",
    )
    return create_literal_df(spark, rows, ", ".join(f"{name} long" for name in columns))
