"""Run NumPy code on DataFrame columns in Arrow slices of bounded size."""

from __future__ import annotations

import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tokentrail
from tokentrail.functions.columns import ColumnOrName

# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 19

# Executors hold several off-heap copies of each batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Convert null text to an empty string and replace malformed UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each slice of ``input_col``.

    Only ``input_col`` is sent to the Python workers. Existing columns with the same names are
    replaced, and all others are preserved.
    """
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield pa.record_batch(
                    compute(batch[row_slice]), schema=arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator so predicate pushdown cannot duplicate it into later filters.
    computed = inline(array(arrow_udf(process_batches, schema)(input_col)))
    return df.drop(*schema.names).select("*", computed)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings matching ``schema_ddl``."""
    prepare_session(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in compute(batches):
            yield pa.record_batch(values, schema=schema)

    return df.mapInArrow(process_batches, schema_ddl)


def map_groups(
    groups: GroupedData,
    compute: Callable[[pa.Table], Iterable[Mapping]],
    schema_ddl: str,
) -> DataFrame:
    """Like :func:`map_batches`, but for whole groups. The caller must bound the group size."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return groups.applyInArrow(
        lambda group: _to_arrow_table(compute(group), schema), schema_ddl
    )


def map_cogroups(
    groups: PandasCogroupedOps,
    compute: Callable[[pa.Table, pa.Table], Iterable[Mapping]],
    schema_ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two cogrouped DataFrames."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return groups.applyInArrow(
        lambda left, right: _to_arrow_table(compute(left, right), schema), schema_ddl
    )


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Partition texts or lists into slices of about ``size`` bytes or items, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    n_slices = max(1, round(lengths.sum() / size))
    slice_ids = (lengths.cumsum() - lengths) * n_slices // max(1, lengths.sum())
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], size)
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors once per context and configure small Arrow batches.

    Spark reads the batch size at execution time, so the setting is not restored afterwards.
    A value already set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(tokentrail.__file__).parent
    if sc in _prepared_contexts or not package_dir.is_dir():
        return
    staging_dir = Path(SparkFiles.getRootDirectory(), "outgoing")
    staging_dir.mkdir(exist_ok=True)
    with zipfile.ZipFile(
        staging_dir / f"{package_dir.name}-sources.zip", "w"
    ) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    # addPyFile also adds the archive to the driver's sys.path, where it would shadow the sources.
    original_sys_path = list(sys.path)
    sc.addPyFile(archive.filename)
    sys.path[:] = original_sys_path
    _prepared_contexts.add(sc)


def _to_arrow_table(batches: Iterable[Mapping], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [pa.record_batch(batch, schema=schema) for batch in batches], schema
    )
