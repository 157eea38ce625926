"""Partition sizing for stages that explode compressed text into one row per word.

The exploded rows are about 20 times larger than their Parquet source. Spark sizes partitions by
the source bytes, so these stages use smaller partitions and scale their count with the input.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.settings import default_settings, shuffle_partitions
from linetally.sources.scratch import saved

# Target partition size, in on-disk bytes.
PORTION_SETTING = "spark.linetally.portionBytes"
_DEFAULT_PORTION_BYTES = 8 * 1024 * 1024

# Ratio of a row's size in a shuffle to its size in Parquet.
_SHUFFLE_GROWTH = 2

# A task processing whole files holds up to three copies of their words: counted, merged and sorted.
_WHOLE_FILE_TASKS_PER_PORTION = 4

# A file is long if its text exceeds this fraction of the target partition size. Every line, even
# an empty one, counts for at least the overhead of its row in a shuffle.
_LONG_FILE_SHARE = 1 / 16
_LEAST_BYTES_PER_LINE = 24

# Number of hash buckets used to track long files, which keeps the list small for any corpus. A
# hash collision makes a short file be treated as long, which does not affect the result.
_FILE_HASHES = 2**18


def repartition_by_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key to the target size, unless the data fits in one partition per core."""
    num_partitions = _estimate_partition_count(df)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(num_partitions, *keys)


def aggregate_per_file(
    lines: DataFrame, text: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``agg_fn(lines)``, which must aggregate ``text`` independently per ``file_id``.

    Short files repeat few words, so shuffling their text is cheaper than shuffling word counts.
    They are repartitioned by file, so grouping and ranking by file need no further shuffle. Long
    files would cause skew, so a first pass identifies them and they keep their partitioning. That
    pass is not worthwhile for inputs that fit in one partition per core, and is skipped for them.
    """
    spark = lines.sparkSession
    num_partitions = _estimate_partition_count(lines, _WHOLE_FILE_TASKS_PER_PORTION)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return agg_fn(lines)
    file_hash = F.pmod(F.xxhash64("file_id"), F.lit(_FILE_HASHES))
    long_file_hashes = saved(
        lines.groupBy("file_id")
        .agg(
            F.sum(F.greatest(F.octet_length(text), F.lit(_LEAST_BYTES_PER_LINE))).alias(
                "bytes"
            )
        )
        .filter(F.col("bytes") > _LONG_FILE_SHARE * _target_partition_bytes(spark))
        .select(file_hash.alias("_long_file"))
        .distinct()
    )
    is_long = file_hash == F.col("_long_file")
    long_file_lines = lines.join(F.broadcast(long_file_hashes), is_long, "semi")
    short_file_lines = (
        lines.join(F.broadcast(long_file_hashes), is_long, "anti")
        .select("file_id", text)
        .repartition(num_partitions, "file_id")
    )
    return agg_fn(short_file_lines).unionByName(agg_fn(long_file_lines))


def scoped_task_sizing(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that configures small partitions, scaling their count to ``df``."""
    spark = df.sparkSession
    target_bytes = _target_partition_bytes(df.sparkSession)
    num_partitions = max(
        shuffle_partitions(spark), _SHUFFLE_GROWTH * _estimate_partition_count(df)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            _SHUFFLE_GROWTH * target_bytes
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return default_settings(spark, settings)


def _target_partition_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PORTION_SETTING, str(_DEFAULT_PORTION_BYTES)))


def _estimate_partition_count(df: DataFrame, split_factor: int = 1) -> int:
    """Estimate the partition count from known source sizes and ``split_factor``. Reads no data."""
    if df.isStreaming:
        return 0
    spark = df.sparkSession
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return -(
        -split_factor
        * sum(size for size in sizes if size < unknown_size)
        // _target_partition_bytes(spark)
    )
