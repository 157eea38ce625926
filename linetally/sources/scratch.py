"""Checkpointing and caching of intermediate results that tolerate executor loss.

Results that cannot be recomputed are written to the shared ``spark.checkpoint.dir`` directory.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from linetally.sources.filesystem import FileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may only be left unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linetally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and return the checkpointed copy."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def saved(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet to cut read I/O for data that scales with input.

    The output directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "saved")
    rows.write.parquet(path)
    FileSystem(spark, path).remove_on_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost blocks are recomputed."""
    if level == StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def write_if_absent(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> None:
    """Write a Parquet table unless it already exists. A failed write leaves no partial table."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        staging_path = f"{path}.draft-{uuid.uuid4().hex}"
        compute().write.parquet(staging_path)
        fs.publish(staging_path, path)
