"""Merge-on-read tables with one current row per key.

Parquet does not support in-place updates, and rewriting a large table for every small batch
is too expensive. An upsert instead appends only the changed rows with a version number, and
reads deduplicate to the highest version per key. Writing a version is idempotent, so an
interrupted job can safely be rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, max_by, struct, when
from pyspark.sql.types import LongType, StructType

from tokentrail.functions.aggregates import sum_or_zero
from tokentrail.sources import files
from tokentrail.sources.tables import (
    TableLayout,
    append_rows,
    read_table,
    replace_table,
)

VERSION_COLUMN = "row_version"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` whose rows are identified by ``keys``. Null is a valid key value.

    Filters on key columns are pushed down ahead of deduplication, so only the relevant row
    groups are read.
    """

    path: str
    keys: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._history(spark)).drop(VERSION_COLUMN)

    def read_with_status(self, spark: SparkSession, version: int) -> DataFrame:
        """Return latest rows marked ``kept``, ``updated`` or ``inserted`` from ``version`` onward.

        Compaction discards history, so ``version`` must be newer than the last compaction.
        """
        status = (
            when(F.max(VERSION_COLUMN) < version, "kept")
            .when(F.min(VERSION_COLUMN) < version, "updated")
            .otherwise("inserted")
        )
        return self._newest(self._history(spark), status=status).drop(VERSION_COLUMN)

    def upsert(self, df: DataFrame, version: int) -> int:
        """Insert or update rows by key and return the number of rows written."""
        versioned_df = df.withColumn(VERSION_COLUMN, lit(version).cast("bigint"))
        return append_rows(versioned_df, self.path, self._layout)

    def add(self, increments_df: DataFrame, version: int) -> int:
        """Add increments (one row per key) to the stored totals and return the changed row count.

        A version is applied in full or rejected before any write. Retrying a complete or partial
        version never double-counts. A new version is rejected if a later one already exists, or
        if the previous one was interrupted and has not been retried.
        """
        spark = increments_df.sparkSession
        history_df = self._history(spark, increments_df.schema)
        latest_version = history_df.agg(F.max(VERSION_COLUMN)).first()[0]
        if latest_version not in (None, version):
            if files.exists(spark, self._receipt(version)):
                return 0
            if version < latest_version:
                raise ValueError(
                    f"{self.path} is at version {latest_version}; number {version} is too low"
                )
            if not files.exists(spark, self._receipt(latest_version)):
                raise ValueError(
                    f"version {latest_version} of {self.path} is unfinished; repeat it first"
                )

        measure_columns = [
            name for name in increments_df.columns if name not in self.keys
        ]
        combined_df = self._newest(history_df).unionByName(
            increments_df, allowMissingColumns=True
        )
        needs_update = bool_or(col(VERSION_COLUMN).isNull()) & (
            count_if(col(VERSION_COLUMN) >= version) == 0
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *[sum_or_zero(name).alias(name) for name in measure_columns],
            needs_update.alias("_due"),
        )
        changed_count = self.upsert(totals_df.where("_due").drop("_due"), version)
        files.read_or_create_text(spark, self._receipt(version), "")
        return changed_count

    def compact(self, spark: SparkSession) -> int:
        """Rewrite the table with only the latest row per key to keep reads fast."""
        return replace_table(
            self._newest(self._history(spark)), self.path, self._layout
        )

    @property
    def _layout(self) -> TableLayout:
        return TableLayout(sort_by=self.keys)

    def _receipt(self, version: int) -> str:
        return f"{self.path}/_added/{version}"

    def _history(
        self, spark: SparkSession, if_missing: StructType | None = None
    ) -> DataFrame:
        if if_missing is not None:
            if_missing = StructType(list(if_missing)).add(VERSION_COLUMN, LongType())
        return read_table(spark, self.path, if_missing)

    def _newest(self, history_df: DataFrame, **extra_aggs: Column) -> DataFrame:
        value_struct = struct(
            *[name for name in history_df.columns if name not in self.keys]
        )
        latest_df = history_df.groupBy(*self.keys).agg(
            max_by(value_struct, VERSION_COLUMN).alias("_row"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        )
        return latest_df.select(*self.keys, "_row.*", *extra_aggs)
