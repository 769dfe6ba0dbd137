"""Read, overwrite and append to Parquet tables.

Each table stores its schema and layout in its generation metadata. Readers therefore never
merge file footers, even after schema evolution, and an empty table retains its schema.

Streaming and batch jobs can append to a table concurrently. Each stream has its own subdirectory,
where Spark's file sink commits its micro-batches. Readers see the union of batch and stream data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import posixpath
import re
import secrets
import time
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from tokentrail.functions.columns import quoted
from tokentrail.sources import files, generations
from tokentrail.sources.align import align_to_schema, grow_schema, union_aligned

# The value Spark uses in the directory name when a partition column is null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Rows where this column is non-null are committed by the stream but excluded from the table.
REJECTED_COLUMN = "_rejected"

_STREAM_DIR_TEMPLATE = "stream-{}"
_DELIVERED_AT_COLUMN = "_delivered_at"
_SECTION_COLUMN = "section"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns and the sort columns within each partition."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.partition_by, *self.sort_by)


def read_table(
    spark: SparkSession, path: str, if_missing: StructType | None = None
) -> DataFrame:
    """Read a table written by this module, including streamed rows, or any plain Parquet path.

    If the table does not exist and ``if_missing`` is given, return an empty DataFrame with that
    schema. Otherwise a missing table is an error. All other read errors propagate.
    """
    generation = generations.get_current_generation(spark, path)
    if generation is None:
        is_missing = if_missing is not None and not table_exists(spark, path)
        return (
            _create_empty_df(spark, if_missing)
            if is_missing
            else spark.read.parquet(path)
        )
    is_current = col(_DELIVERED_AT_COLUMN) > generation.description.get(
        "replaced_at", 0
    )
    streamed_dfs = [
        _read_table_part(spark, part).where(is_current).drop(_DELIVERED_AT_COLUMN)
        for part in streams(spark, path)
    ]
    batch_df = _read_table_part(spark, generation)
    return (
        union_aligned(batch_df, *streamed_dfs, evolve=True)
        if streamed_dfs
        else batch_df
    )


def streams(spark: SparkSession, path: str) -> Iterator[generations.Generation]:
    """Yield the sink directory and schema metadata of each stream attached to a table."""
    for stream_dir in files.find(spark, path, _STREAM_DIR_TEMPLATE.format("*")):
        if part := generations.find_latest_published(
            spark, path, posixpath.basename(stream_dir)
        ):
            yield part


def attach_stream(
    stream_df: DataFrame, path: str, stream_name: str, layout: TableLayout
) -> tuple[DataFrame, str]:
    """Register a stream with a table and return the DataFrame to write and its sink directory.

    A missing table is created with ``layout``. Rejected rows get a null delivery timestamp and
    ``REJECTED_COLUMN`` is omitted from the stored schema, so both are hidden from table readers.
    """
    spark = stream_df.sparkSession
    dir_name = _STREAM_DIR_TEMPLATE.format(stream_name)
    if generations.get_current_generation(spark, path) is None:
        _create_table(spark, path, stream_df.drop(REJECTED_COLUMN).schema, layout)
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    delivered_at = unix_millis(current_timestamp())
    if hidden_fields := [
        field for field in stream_df.schema if field.name == REJECTED_COLUMN
    ]:
        delivered_at = when(col(REJECTED_COLUMN).isNull(), delivered_at)
    timestamped_df = stream_df.withColumn(_DELIVERED_AT_COLUMN, delivered_at)
    existing_part = generations.find_latest_published(spark, path, dir_name)
    visible_schema = timestamped_df.drop(REJECTED_COLUMN).schema
    schema = (
        grow_schema(get_stored_schema(existing_part), visible_schema)
        if existing_part
        else visible_schema
    )
    if existing_part is None or len(schema) > len(get_stored_schema(existing_part)):
        generations.publish_generation(
            spark, f"{path}/{dir_name}", _build_table_metadata(schema, layout)
        )
    return (
        align_to_schema(timestamped_df, StructType([*schema, *hidden_fields])),
        f"{path}/{dir_name}",
    )


def read_delivered_stream(
    reader: DataStreamReader, stream_dir: str, schema: StructType
) -> DataFrame:
    """Read the accepted rows in a stream's sink directory as a streaming DataFrame."""
    sink_schema = StructType([*schema, StructField(_DELIVERED_AT_COLUMN, LongType())])
    df = reader.schema(sink_schema).parquet(stream_dir)
    return df.where(col(_DELIVERED_AT_COLUMN).isNotNull()).drop(_DELIVERED_AT_COLUMN)


def read_rejected_stream(
    stream_df: DataFrame, path: str, stream_name: str
) -> DataFrame:
    """Read an attached stream's committed ``REJECTED_COLUMN`` records as a streaming DataFrame.

    Rejected rows must have a null partition value, because only that partition is scanned.
    """
    reader = stream_df.sparkSession.readStream.schema(
        stream_df.select(REJECTED_COLUMN).schema
    )
    df = reader.parquet(
        f"{path}/{_STREAM_DIR_TEMPLATE.format(stream_name)}", recursiveFileLookup=True
    )
    in_null_partition = col("_metadata.file_path").contains(
        f"={_NULL_PARTITION_VALUE}/"
    )
    return df.where(in_null_partition & col(REJECTED_COLUMN).isNotNull()).select(
        f"{REJECTED_COLUMN}.*"
    )


def get_stored_schema(part: generations.Generation) -> StructType:
    """Return the schema stored in the metadata of a table generation or stream."""
    return StructType.fromJson(part.description["schema"])


def list_files_by_date(
    df: DataFrame, date_column: str
) -> dict[dt.date | None, list[str]]:
    """Group input files by date partition, skipping files not partitioned by ``date_column``."""
    files_by_date = defaultdict(list)
    for file in sorted(df.inputFiles()) if date_column in df.columns else []:
        if partition_match := re.search(f"/{date_column}=([^/]+)/[^/]+$", file):
            is_null = partition_match[1] == _NULL_PARTITION_VALUE
            files_by_date[
                None if is_null else dt.date.fromisoformat(partition_match[1])
            ].append(file)
    return dict(files_by_date)


def prune_to_files(df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Scan only the given files from :func:`list_files_by_date`. The table must have no streams."""
    # Spark's path prefixes vary, so compare only the partition directory and file name.
    path_suffix = substring_index(df.metadataColumn("_metadata")["file_path"], "/", -2)
    return df.where(
        path_suffix.isin(["/".join(path.split("/")[-2:]) for path in paths])
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at the path. An incomplete first write does not count."""
    if generations.list_generation_dirs(spark, path):
        return generations.get_current_generation(spark, path) is not None
    return files.has_content(spark, path)


def replace_table(
    df: DataFrame,
    path: str,
    layout: TableLayout = TableLayout(),
    clustered: bool = False,
) -> int:
    """Overwrite the table with ``df`` and return the number of rows written.

    Previously streamed rows are also replaced; later micro-batches are still appended.
    Set ``clustered`` to skip rebalancing if ``df`` is already partitioned for writing.
    """
    metadata = _build_table_metadata(df.schema, layout)
    metadata["replaced_at"] = time.time_ns() // 1_000_000
    with generations.replacing(df.sparkSession, path, metadata) as generation_dir:
        return _write_rows(
            df if clustered else _rebalance_for_write(df, layout),
            generation_dir,
            layout,
        )


def replace_sections(
    df: DataFrame,
    path: str,
    section: Column,
    keep: Collection[str] = (),
    **extra_metadata: object,
) -> None:
    """Overwrite all table sections (partitions), leaving the files of those in ``keep`` untouched.

    ``section`` evaluates to a plain partition value for each row, such as a date. The change is
    atomic for readers. ``extra_metadata`` is merged into the table metadata.
    """
    spark = df.sparkSession
    metadata = _build_table_metadata(df.schema, TableLayout()) | extra_metadata
    partitioned_df = df.withColumn(_SECTION_COLUMN, section)
    partitioned_df = partitioned_df.repartition(
        spark.sparkContext.defaultParallelism, _SECTION_COLUMN
    )

    def write_revision(generation_dir: str) -> dict[str, str]:
        revision = f"revision-{secrets.token_hex(8)}"
        _write_rows(
            partitioned_df,
            f"{generation_dir}/{revision}",
            TableLayout(partition_by=(_SECTION_COLUMN,)),
        )
        dir_names = map(
            posixpath.basename,
            files.find(spark, generation_dir, f"{revision}/{_SECTION_COLUMN}=*"),
        )
        return {
            name.removeprefix(f"{_SECTION_COLUMN}="): f"{revision}/{name}"
            for name in dir_names
        }

    if keep:
        generation = generations.get_current_generation(spark, path)
        retained_sections = {
            name: subdir
            for name, subdir in generation.description["sections"].items()
            if name in keep
        }
        metadata["sections"] = retained_sections | write_revision(generation.folder)
        generations.publish_generation(spark, generation.folder, metadata)
    else:
        with generations.replacing(spark, path, metadata) as generation_dir:
            metadata["sections"] = write_revision(generation_dir)


def append_rows(
    df: DataFrame,
    path: str,
    layout: TableLayout = TableLayout(),
    evolve: bool = False,
    load_name: str | None = None,
) -> int:
    """Append ``df`` to a table without rewriting existing data and return the appended row count.

    Columns are matched by name. Missing columns are filled with null; extra columns are dropped,
    or added to the table schema if ``evolve`` is set. A missing table is created with ``layout``;
    an existing table keeps its stored layout.

    ``load_name`` is an idempotency key: a retry with the same name completes an interrupted
    load and is otherwise a no-op.
    """
    spark = df.sparkSession
    generation = generations.get_current_generation(spark, path) or _create_table(
        spark, path, df.schema, layout
    )
    schema = get_stored_schema(generation)
    layout = TableLayout(**generation.description["layout"])
    if evolve and (evolved_schema := grow_schema(schema, df.schema)) != schema:
        schema = evolved_schema
        metadata = generation.description | _build_table_metadata(schema, layout)
        generations.publish_generation(spark, generation.folder, metadata)
    df = _rebalance_for_write(align_to_schema(df, schema), layout)
    if load_name is None:
        return _write_rows(df, generation.folder, layout)
    return _write_idempotent(df, generation.folder, layout, load_name)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return align_to_schema(spark.range(0).drop("id").limit(0), schema)


def _read_table_part(spark: SparkSession, part: generations.Generation) -> DataFrame:
    schema = get_stored_schema(part)
    sections = part.description.get("sections")
    subdirs = [""] if sections is None else sections.values()
    data_dirs = [posixpath.join(part.folder, subdir) for subdir in subdirs]
    df = (
        spark.read.schema(schema).parquet(*data_dirs)
        if data_dirs
        else _create_empty_df(spark, schema)
    )
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def _build_table_metadata(schema: StructType, layout: TableLayout) -> dict:
    return {"schema": schema.toNullable().jsonValue(), "layout": asdict(layout)}


def _create_table(
    spark: SparkSession, path: str, schema: StructType, layout: TableLayout
) -> generations.Generation:
    if table_exists(spark, path):
        raise ValueError(
            f"cannot append to {path}: its schema and layout are not recorded"
        )
    metadata = _build_table_metadata(schema, layout)
    with generations.replacing(spark, path, metadata) as generation_dir:
        return generations.Generation(generation_dir, metadata)


def _rebalance_for_write(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Rebalance by partition columns to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", *layout.partition_by) if layout.partition_by else df


def _write_idempotent(
    df: DataFrame, output_dir: str, layout: TableLayout, load_name: str
) -> int:
    """Write to a hidden staging directory, commit it, then move the files to ``output_dir``."""
    spark = df.sparkSession
    staging_root = (
        f"{output_dir}/_load-{hashlib.sha256(load_name.encode()).hexdigest()}"
    )
    if generations.get_current_generation(spark, staging_root) is None:
        load_metadata = {"load_name": load_name}
        with generations.replacing(spark, staging_root, load_metadata) as staging_dir:
            load_metadata["rows"] = _write_rows(df, staging_dir, layout)
    staged_generation = generations.get_current_generation(spark, staging_root)
    pending_files = files.find(
        spark, staged_generation.folder, "*/" * len(layout.partition_by) + "part-*"
    )
    for file in pending_files:
        files.move(
            spark, file, output_dir + file.removeprefix(staged_generation.folder)
        )
    return staged_generation.description["rows"] if pending_files else 0


def _write_rows(df: DataFrame, output_dir: str, layout: TableLayout) -> int:
    observation = Observation()
    df = df.observe(observation, count("*").alias("rows"))
    if layout.order:
        df = df.sortWithinPartitions(*layout.order)
    # Hadoop commits all pending task output under the job's attempt ID, which defaults to 0 for
    # every job. A unique ID stops this job from committing files left behind by a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*layout.partition_by).parquet(output_dir)
    row_count = observation.get["rows"]
    logger.info("wrote %d rows to %s", row_count, output_dir)
    return row_count
