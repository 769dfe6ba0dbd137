"""Event filters and deduplication helpers shared by several reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    first,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tokentrail.functions.columns import ColumnOrName
from tokentrail.functions.text import canonical_name
from tokentrail.sources.scratch import materialize

# Columns and attribute map keys that may hold the model name, in priority order.
MODEL_COLUMNS = ("model", "attr_model", "model_name", "attr_model_name", "model.name")
MODEL_KEYS = ("model", "model.name", "model_name")

# Maximum number of 64-bit words in an id bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 2**20

# Bits set per id, all in one word. Using several keeps the false positive rate low.
_BITS_PER_ID = 4


def filter_not_null(events: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column. The predicate is pushed down to the file scan."""
    return events.where(" AND ".join(f"{name} IS NOT NULL" for name in names))


def is_event_type(*event_names: str) -> Column:
    """Return a predicate that checks whether ``event_name`` is one of ``event_names``."""
    return col("event_name").isin(*event_names)


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_email``. The empty string counts as a valid user."""
    return filter_not_null(events, "user_email")


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``id`` and the given columns, keeping one row per event.

    Rows with the same id are exact duplicates, so ``distinct`` is sufficient. Only the selected
    columns are shuffled, and each task deduplicates its own partition before the shuffle.
    """
    return events.select("id", *columns).distinct()


def deduplicate_full_rows(events: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_events`, but for full rows, whose map columns cannot be compared.

    A first pass records duplicate ids in a bitmap. Rows whose id is not in the bitmap are unique
    and skip the shuffle. The rest are grouped by the id itself, so hash collisions never merge
    distinct events. The input is read three times and must be the same on every read.
    """
    unique_rows, candidates = split_by_bitmap(
        events, materialize(build_duplicate_id_bitmap(events))
    )
    deduplicated = candidates.groupBy("id").agg(first(struct("*")).alias("row"))
    return unique_rows.union(deduplicated.select("row.*"))


def build_id_bitmap(df: DataFrame) -> DataFrame:
    """Build a bounded-size bitmap (a blocked Bloom filter) of every ``id`` in ``df``."""
    return _build_bitmap(df.select(xxhash64("id").alias("digest")))


def build_duplicate_id_bitmap(df: DataFrame) -> DataFrame:
    """Like :func:`build_id_bitmap`, but for duplicate ids. Only hashes are shuffled."""
    hash_counts = df.groupBy(xxhash64("id").alias("digest")).count()
    return _build_bitmap(hash_counts.where(col("count") > 1))


def split_by_bitmap(df: DataFrame, bitmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by id into (definitely not in the bitmap, possibly in it), without a shuffle."""
    word_index, mask = _get_word_index_and_mask(xxhash64("id"))
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.where(condition).drop(*bitmap.columns)
        for condition in (~is_match, is_match)
    )


def with_model_norm(events: DataFrame) -> DataFrame:
    """Add the canonical model name as ``model_norm``, dropping rows that have no model."""
    return filter_not_null(
        events.withColumn("model_norm", resolve_model_name(events)), "model_norm"
    )


def resolve_model_name(events: DataFrame) -> Column:
    """Return the canonical model name from the first column or attribute with one, else null."""
    candidates: list[ColumnOrName] = [
        name for name in MODEL_COLUMNS if name in events.columns
    ]
    if "raw_attributes" in events.columns:
        # The attribute map distinguishes model.name from model_name, which flatten to one column.
        insert_at = int("model" in events.columns)
        candidates[insert_at:insert_at] = [
            col("raw_attributes")[key] for key in MODEL_KEYS
        ]
    return canonical_name(*candidates) if candidates else lit(None).cast("string")


def _build_bitmap(digests: DataFrame) -> DataFrame:
    word_index, mask = _get_word_index_and_mask(col("digest"))
    return digests.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def _get_word_index_and_mask(digest: Column) -> tuple[Column, Column]:
    offsets = [
        pmod(shiftright(digest, 6 * n), 64).cast("int") for n in range(_BITS_PER_ID)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    ]
    word_index = pmod(shiftright(digest, 6 * _BITS_PER_ID), _BITMAP_WORDS)
    return word_index, reduce(lambda left, right: left.bitwiseOR(right), masks)
