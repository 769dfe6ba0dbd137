"""Materialization of intermediate results to storage shared by all executors.

Results are written under ``spark.checkpoint.dir``, so they survive executor loss. Each one
gets its own randomly named directory.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokentrail.session import defaults
from tokentrail.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session without one gets a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tokentrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back.

    This truncates its lineage, gives Spark size statistics and enables column pruning in
    downstream steps.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


class ScratchWorkspace:
    """Context manager that tracks materialized DataFrames and deletes their files on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._folders)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but register the result for cleanup by this workspace."""
        scratch_dir = new_scratch_path(rows.sparkSession, "staged")
        try:
            materialized_df = _materialize_to_parquet(rows, scratch_dir)
        except BaseException:
            _delete_dir(rows.sparkSession, scratch_dir)
            raise
        self._folders[materialized_df] = scratch_dir
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing the given workspace DataFrames, which must not be read again."""
        for df in dfs:
            _delete_dir(df.sparkSession, self._folders.pop(df))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits."""
    with ScratchWorkspace() as workspace:
        yield workspace.materialize(rows)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python values, with size statistics and no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _materialize_to_parquet(rows: DataFrame, scratch_dir: str) -> DataFrame:
    with defaults(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def _delete_dir(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
