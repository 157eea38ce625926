"""Spark tuning defaults. They only affect performance, and session settings take precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default 4 MB file open cost limits a task to 32 files, even at a few kilobytes each.
MANY_SMALL_FILES = {"spark.sql.files.openCostInBytes": "32k"}

# Keeps read partitions no larger than the ones that were written, regardless of compression ratio.
ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}

# Without this, a cached aggregate is written as one file per shuffle partition, however small.
FEW_OUTPUT_FILES = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Spark's default Parquet timestamp type (INT96) has no statistics for predicate pushdown.
TIMESTAMP_PUSHDOWN = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Uses sort-based aggregation when the input is already sorted by the grouping keys.
AGGREGATE_SORTED_INPUT = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

# Reuses generated code across loop iterations, so the JVM only optimizes it once.
CODEGEN_CACHE_REUSE = {"spark.sql.codegen.useIdInClassName": "false"}

# Deletes shuffle files after each loop iteration instead of waiting for garbage collection.
# Must be set while the DataFrame is built.
SHUFFLE_FILE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Running totals never expire, so their state is stored off-heap and checkpointed incrementally.
LARGE_STREAM_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that avoid launching one listing task per new file in watched folders."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
