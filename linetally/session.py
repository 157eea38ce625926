"""SparkSession setup for local mode. On a cluster, provide your own session."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

# Most local jobs are short, so Spark's fixed per-task and per-plan overhead dominates.
_SHORT_JOB_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def local_session(
    checkpoint_dir: str, cores: int = 8, memory: str = "4g"
) -> SparkSession:
    """Get or create a local session that stores intermediate results under ``checkpoint_dir``."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("linetally")
        .config(map=_SHORT_JOB_SETTINGS)
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.driver.memory", memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to local workers' ``PYTHONPATH`` so it need not be installed.

    This is a no-op on a cluster: install the library there, or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    library_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and library_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])
