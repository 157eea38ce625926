"""Topics of text lines, backed by Kafka or a directory of Parquet files.

Both brokers yield records in ``RECORD_SCHEMA``, so every streaming job runs on either.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import utf8_text
from linetally.scaling.joins import fits_broadcast
from linetally.scaling.ordering import with_row_numbers
from linetally.sources.filesystem import FileSystem
from linetally.sources.scratch import write_if_absent
from linetally.sources.tables import RECORD_SCHEMA

DEFAULT_TOPIC = "word-count-topic"
DEFAULT_PARTITIONS = 8
PARTITION_KEY = ["topic", "msg_partition"]
RECORD_COLUMNS = [column.split()[0] for column in RECORD_SCHEMA.split(",")]


class Broker(Protocol):
    """Interface for publishing and subscribing to topics."""

    spark: SparkSession

    def send(
        self, lines: DataFrame, topic: str, idempotency_key: str | None = None
    ) -> None:
        """Send each ``line`` as a record with a null key. Retries reuse ``idempotency_key``."""

    def subscribe(self, topic: str) -> DataFrame:
        """Stream the topic's records from the earliest offset."""

    def subscribe_at_end(self, topic: str, checkpoint: str) -> DataFrame:
        """Stream the records that arrive after the query first starts with this checkpoint."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed through to Spark's connector; ``maxOffsetsPerTrigger`` limits batch size.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, topic: str) -> DataFrame:
        return self._stream(topic, "earliest")

    def subscribe_at_end(self, topic: str, checkpoint: str) -> DataFrame:
        # The Kafka source already saves its starting offsets in the query's checkpoint.
        return self._stream(topic, "latest")

    def send(
        self, lines: DataFrame, topic: str, idempotency_key: str | None = None
    ) -> None:
        """Send lines at least once. The Kafka sink does not deduplicate retried sends or tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": topic,
            **self.options,
        }
        values = lines.select(F.col("line").cast("binary").alias("value"))
        values.write.save(format="kafka", mode="append", **options)

    def _stream(self, topic: str, starting_offsets: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            # Without this, each Kafka partition is read by a single task regardless of volume.
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            **self.options,
        }
        return from_kafka(self.spark.readStream.load(format="kafka", **options))


class FolderBroker:
    """Broker that stores topics as Parquet segments in a directory, each added atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)
        self._scanned: dict[str, tuple[set[str], int]] = {}

    def send(
        self, lines: DataFrame, topic: str, idempotency_key: str | None = None
    ) -> None:
        """Write the lines as one segment, unless one already exists for ``idempotency_key``."""
        idempotency_key = idempotency_key or uuid.uuid4().hex
        if not self._files.exists(self._segment_path(idempotency_key)):
            staging_path = self.new_draft()
            self.as_records(with_row_numbers(lines, "turn"), topic).write.parquet(
                staging_path
            )
            self.add_segment(staging_path, idempotency_key)

    def as_records(
        self, lines: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS
    ) -> DataFrame:
        """Convert lines to the topic's next records, partitioned round-robin by 1-based ``turn``."""
        return lines.select(
            (F.expr(f"(turn - 1) DIV {partitions}") + self._free_offset(topic)).alias(
                "msg_offset"
            ),
            F.lit(topic).alias("topic"),
            F.expr(f"int((turn - 1) % {partitions})").alias("msg_partition"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("line").cast("binary").alias("msg_value"),
            F.date_trunc("millisecond", F.current_timestamp()).alias("msg_ts"),
            F.lit(0).alias("ts_type"),
        )

    def new_draft(self) -> str:
        """Return a unique staging path for a segment, hidden from readers."""
        return f"{self.path}/_drafts/{uuid.uuid4().hex}"

    def add_segment(self, staging_path: str, name: str) -> None:
        """Atomically publish a staged directory of records as a segment."""
        self._files.publish(staging_path, self._segment_path(name))

    def records(self) -> DataFrame:
        """Read the current records of all topics."""
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def end_offsets(self, topic: str) -> DataFrame:
        """Return each partition's next offset as ``(msg_partition, end_offset)``."""
        return (
            self.records()
            .filter(F.col("topic") == topic)
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("end_offset"))
        )

    def subscribe_all(self) -> DataFrame:
        """Stream the records of all topics."""
        reader = self.spark.readStream.schema(RECORD_SCHEMA)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def subscribe(self, topic: str) -> DataFrame:
        return self.subscribe_all().filter(F.col("topic") == topic)

    def subscribe_at_end(self, topic: str, checkpoint: str) -> DataFrame:
        path = f"{checkpoint}/start_offsets"
        write_if_absent(self.spark, path, lambda: self.end_offsets(topic))
        start_offsets = self.spark.read.schema(
            "msg_partition int, end_offset bigint"
        ).parquet(path)
        if fits_broadcast(start_offsets):
            start_offsets = F.broadcast(start_offsets)
        return (
            self.subscribe(topic)
            .join(start_offsets, "msg_partition", "left")
            .filter("end_offset IS NULL OR msg_offset >= end_offset")
            .drop("end_offset")
        )

    def _segment_path(self, name: str) -> str:
        return f"{self.path}/segment-{name}"

    def _free_offset(self, topic: str) -> int:
        """Return the topic-wide next offset. Segments are immutable, so each is scanned once."""
        scanned_paths, offset = self._scanned.get(topic, (set(), 0))
        if new := set(self._files.glob(f"{self.path}/[^_.]*")) - scanned_paths:
            df = self.spark.read.schema(RECORD_SCHEMA).parquet(
                *new, recursiveFileLookup=True
            )
            end_offset = (
                df.filter(F.col("topic") == topic)
                .agg(F.max("msg_offset") + 1)
                .first()[0]
            )
            offset = max(offset, end_offset or 0)
            self._scanned[topic] = (scanned_paths | new, offset)
        return offset


def validate_topic(topic: str) -> None:
    """Raise ``ValueError`` for a missing or empty topic name."""
    if not topic or not topic.strip():
        raise ValueError("the topic must not be empty")


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source rows to ``RECORD_SCHEMA``. ``msg_ts`` is null if there is no timestamp."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.when(F.col("timestampType") >= 0, F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Replace the binary key and value with the decoded ``sender`` and ``line`` strings.

    Each value is treated as one line, even if it contains line breaks.
    """
    return records.withColumns(
        {"sender": utf8_text(F.col("msg_key")), "line": utf8_text(F.col("msg_value"))}
    ).drop("msg_key", "msg_value")


def parse_records(records: DataFrame) -> DataFrame:
    """Decode records with a non-null value and convert their timestamps to epoch milliseconds."""
    return decode_records(records.filter(F.col("msg_value").isNotNull())).select(
        "sender",
        "line",
        "topic",
        "msg_partition",
        "msg_offset",
        F.unix_millis("msg_ts").alias("ts_millis"),
        "ts_type",
    )
