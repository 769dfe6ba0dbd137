"""The forecast's two features, ``prompt_length`` and ``model_code``, and its training rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when, xxhash64

from tokentrail.functions.numbers import lenient_long, zero_if_null
from tokentrail.operators.ordered import with_row_number
from tokentrail.operators.selections import filter_not_null
from tokentrail.sources.scratch import materialize, create_literal_df, staged

FEATURES = ("prompt_length", "model_code")
LABEL = "total_tokens"
NO_MODEL_CODE = -1
CODES_SCHEMA = "model string, model_code bigint"

# Up to this many model names are numbered in memory; more are numbered as a table.
MAX_LISTED_MODELS = 10_000

_SPLIT_BUCKETS = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature ``rows``, the ``codes`` of their models, and the column that names a row."""

    rows: DataFrame
    codes: DataFrame
    key: str

    def where(self, condition: Column) -> TrainingSet:
        """Some of the rows, under the same codes."""
        return TrainingSet(self.rows.where(condition), self.codes, self.key)


def build_training_set(
    events: DataFrame, key: str = "id", limit: int | None = None
) -> TrainingSet:
    """Every labelled row with its features, or only the first ``limit`` by ``key``.

    Rows of every kind are used. In the stored event table only prompts have a length and only
    requests have tokens, so the live feed, where both share a row, trains a far better model.
    """
    rows = filter_not_null(with_prompt_length(events), LABEL).select(
        key, "prompt_length", "model", LABEL
    )
    if limit is not None:
        rows = rows.orderBy(key).limit(limit)
    codes = build_model_codes(rows)
    features = featurize(rows, codes).select(
        key, "prompt_length", "model", "model_code", LABEL
    )
    return TrainingSet(features, codes, key)


def build_model_codes(rows: DataFrame) -> DataFrame:
    """Each distinct ``model``, exactly as spelt, with its position from 0 in code point order."""
    names = filter_not_null(rows, "model").select("model").distinct()
    listed = sorted(row.model for row in names.limit(MAX_LISTED_MODELS + 1).collect())
    if len(listed) <= MAX_LISTED_MODELS:
        pairs = [(name, code) for code, name in enumerate(listed)]
        return create_literal_df(rows.sparkSession, pairs, CODES_SCHEMA)
    with staged(names) as copy:
        numbered = with_row_number(copy, [], ["model"], "position")
        return materialize(
            numbered.select("model", (col("position") - 1).alias("model_code"))
        )


def featurize(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill in ``prompt_length`` (unusable is 0) and add ``model_code`` (no model is -1).

    A model that has no code gets null.
    """
    length = col("prompt_length")
    whole_length = coalesce(
        lenient_long(length), lenient_long(length.try_cast("double"))
    )
    code = when(col("model").isNull(), NO_MODEL_CODE).otherwise(col("model_code"))
    return rows.join(codes, "model", "left").withColumns(
        {"prompt_length": zero_if_null(whole_length), "model_code": code}
    )


def with_prompt_length(rows: DataFrame, text: str = "prompt") -> DataFrame:
    """Add ``prompt_length``, the code points in ``text``, unless the rows have that column."""
    if "prompt_length" in rows.columns:
        return rows
    return rows.withColumn("prompt_length", zero_if_null(F.length(text)).cast("bigint"))


def is_test_row(key: str, test_share: float = 0.2, seed: int = 42) -> Column:
    """Whether a row is held out. Only its key and the seed decide, so copies stay together."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must be from 0 to 1, not {test_share}")
    bucket = pmod(xxhash64(lit(seed), key), lit(_SPLIT_BUCKETS))
    return bucket < test_share * _SPLIT_BUCKETS


def train_test_split(
    events: DataFrame, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """One row per event id: its number of ``copies``, and its ``split``, train or test."""
    side = when(is_test_row("id", test_share, seed), "test").otherwise("train")
    return (
        events.groupBy("id").agg(count("*").alias("copies")).withColumn("split", side)
    )
