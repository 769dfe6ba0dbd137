"""SparkSession creation and default configuration for these jobs.

The library also works with an existing session; these settings do not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local files are cheap to open and list, so even small inputs can be split across all cores.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # The default manager spawns several processes per checkpoint file on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Streaming tables accept arbitrarily late data, so store their state on disk, not on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` local cores, or on the ``spark-submit`` master."""
    conf = dict(DEFAULT_SETTINGS)
    if local_cores is not None:
        conf |= LOCAL_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= settings or {}
    return SparkSession.builder.appName("tokentrail").config(map=conf).getOrCreate()


def streaming_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply streaming settings via :func:`defaults`. Queries started in the block retain them."""
    conf = dict(STREAMING_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        conf["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return defaults(spark, conf)


@contextmanager
def defaults(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``wanted`` that are not already set on the session."""
    missing_conf = {
        key: value for key, value in wanted.items() if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
