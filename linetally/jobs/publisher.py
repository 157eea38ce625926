"""Publish text files to a topic, one record per line, as input for the streaming job."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.scaling.concurrency import run_concurrently
from linetally.scaling.joins import lookup_join
from linetally.scaling.ordering import with_row_numbers
from linetally.settings import MANY_SMALL_FILES, default_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.tables import read_parquet
from linetally.sources.text_files import TextFiles
from linetally.sources.topics import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    FolderBroker,
    validate_topic,
)

_RECEIPT_SCHEMA = "topic string, path string, records bigint, value_bytes bigint"
_RECEIPTS_PATH = "_ledger/receipts"


def publish_files(
    files: TextFiles,
    broker: FolderBroker,
    topic: str = DEFAULT_TOPIC,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish files with no receipt yet and return all ``(path, records, value_bytes)`` receipts.

    Every line becomes a record without a key, untrimmed and unfiltered. Records are assigned to
    partitions round-robin, so even a single large file does not cause skew.

    A run's receipts are stored inside its segment, in a path that consumers ignore. One atomic
    rename commits both, so a failure cannot leave records without a receipt and cause duplicates
    on retry.
    """
    validate_topic(topic)
    if num_partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {num_partitions}")

    published = read_receipts(broker, topic).select("path")
    pending = files.paths().join(published, "path", "anti")
    if not pending.isEmpty():
        with default_settings(files.spark, MANY_SMALL_FILES):
            lines = with_row_numbers(
                lookup_join(files.lines(), published, ["path"], "anti"), "turn"
            )
        staging_dir = broker.new_draft()
        run_concurrently(
            files.spark,
            lambda: broker.as_records(lines, topic, num_partitions).write.parquet(
                f"{staging_dir}/records"
            ),
            lambda: _build_receipts(pending, lines, topic).write.parquet(
                f"{staging_dir}/{_RECEIPTS_PATH}"
            ),
        )
        broker.add_segment(staging_dir, uuid.uuid4().hex)
    return read_receipts(broker, topic)


def read_receipts(broker: FolderBroker, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Return ``(path, records, value_bytes)`` for every file published to the topic."""
    receipt_dirs = FileSystem(broker.spark, broker.path).glob(
        f"{broker.path}/segment-*/{_RECEIPTS_PATH}"
    )
    receipts = read_parquet(broker.spark, _RECEIPT_SCHEMA, receipt_dirs)
    return receipts.filter(F.col("topic") == topic).drop("topic")


def _build_receipts(paths: DataFrame, lines: DataFrame, topic: str) -> DataFrame:
    return (
        lines.unionByName(paths, allowMissingColumns=True)
        .groupBy(F.lit(topic).alias("topic"), "path")
        .agg(
            F.count("turn").alias("records"),
            F.zeroifnull(F.sum(F.octet_length("line"))).alias("value_bytes"),
        )
    )
