"""Pipeline that turns a raw corpus into packed training sequences.

The stages drop toxic documents, drop low-quality documents, remove near-duplicates, and pack the
remaining documents into sequences of 2,048 tokens. Each stage is materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor does not recompute earlier stages.

The filters preserve all input columns, regardless of their names. Both classifiers are trained
on the ``documents`` and ``labels`` tables in ``sf_dir``. Null or empty text passes the toxicity
filter but fails the quality rules, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tokentrail.llm import queries
from tokentrail.llm.near_duplicates import drop_near_duplicates
from tokentrail.llm.quality import score_quality
from tokentrail.llm.toxicity import score_toxicity
from tokentrail.sources.scratch import ScratchWorkspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.5."""
    scored_df = score_toxicity(
        _wrap_row_in_struct(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.where("predicted = 0").select("document.*")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and the quality classifier."""
    scored_df = score_quality(
        _wrap_row_in_struct(docs), queries.train_quality_model(spark, sf_dir)
    )
    return scored_df.where("kept").select("document.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence ID and an offset within that sequence."""
    return queries.build_packing_manifest(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = queries.read_documents(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    with ScratchWorkspace() as workspace:
        previous_outputs = []
        for _, stage in filters:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(last_stage(spark, docs, sf_dir))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so scorers cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
