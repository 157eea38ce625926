"""Streaming job that watches a directory and publishes the lines of each new file to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linetally.sources.keyed_table import WriteId
from linetally.sources.text_files import watch_folder
from linetally.sources.topics import DEFAULT_TOPIC, Broker, validate_topic
from linetally.streaming.micro_batches import StreamOptions, for_each_batch


def start_file_feed(
    input_path: str,
    broker: Broker,
    options: StreamOptions,
    topic: str = DEFAULT_TOPIC,
    pattern: str = "*",
) -> StreamingQuery:
    """Start and return a query that sends each line, unmodified, as a record with a null key.

    The checkpoint tracks which files have been sent, so a restart skips them. After a crash, Kafka
    may receive the last batch twice; ``FolderBroker`` deduplicates it.
    """
    validate_topic(topic)

    def send_batch(lines: DataFrame, write_id: WriteId) -> None:
        broker.send(lines, topic, f"{write_id.writer}-{write_id.number}")

    lines = watch_folder(broker.spark, input_path, pattern).select("line")
    return for_each_batch(lines, options, send_batch)
