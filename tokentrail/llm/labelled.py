"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from tokentrail.llm.tasks import sanitize_text

FOLDS = 5


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``FOLDS``, is ``fold``. Never null."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, full ``text`` and ``label`` by id hash.

    Labels other than 0 and 1 are ignored, and multiple labels for one id are averaged. If an id
    has multiple texts, the first in sort order is used.
    """
    mean_labels = (
        labels.where(col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_column).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min(sanitize_text()).alias("text"))
