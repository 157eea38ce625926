"""Queries that run the streaming job on the archived topic and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.jobs.batch import BatchArguments, run_batch
from linetally.jobs.publisher import publish_files
from linetally.operators.counting import with_previous_count
from linetally.plans import sql
from linetally.plans.inputs import (
    create_empty_store,
    create_store_with_history,
    create_topic_replay,
    stage_deliveries,
    stage_inbox,
)
from linetally.settings import MANY_SMALL_FILES, default_settings, file_listing_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.scratch import new_scratch_path
from linetally.sources.tables import load_text
from linetally.sources.text_files import TextFiles
from linetally.sources.topics import FolderBroker, decode_records
from linetally.streaming.file_feed import start_file_feed
from linetally.streaming.micro_batches import StreamOptions
from linetally.streaming.replay import BACKLOG, Replay, split_with_backlog
from linetally.streaming.text_job import start_text_job

ATTACH_TIME = "2025-03-06 00:00:00+00:00"

STREAM_TEXT_JOB_SQL = f"SELECT * FROM {sql.select_store_tables(sql.TOPIC_LINES)}"


def stream_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty store; return the three tables."""
    store = create_empty_store(spark)
    replay = create_topic_replay(spark, data_dir)
    replay.feed(lambda: start_text_job(replay.broker, store, replay.options))
    return store.contents()


STREAM_JOB_OVER_STORED_TABLES_SQL = f"""
    SELECT section, item,
        coalesce(new.amount + CASE section WHEN 'word_count' THEN old.amount END,
            new.amount, old.amount) AS amount
    FROM {sql.STORED_TABLES_UNION} old
    FULL JOIN {sql.select_store_tables(sql.TOPIC_LINES)} new USING (section, item)
"""


def stream_job_over_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the stored history, overwriting sizes and incrementing counts."""
    store = create_store_with_history(spark, data_dir)
    replay = create_topic_replay(spark, data_dir)
    replay.feed(lambda: start_text_job(replay.broker, store, replay.options))
    return store.contents()


_LINES_AFTER_ATTACHING = f"""(
    SELECT line FROM {sql.TOPIC_LINES}
    QUALIFY msg_offset >= min(msg_offset) FILTER (msg_ts >= TIMESTAMPTZ '{ATTACH_TIME}')
        OVER (PARTITION BY msg_partition)
)"""
STREAM_JOB_FROM_LATEST_SQL = f"""
    SELECT word, {sql.utf16_length("word")} AS size, count FROM {sql.select_word_counts(_LINES_AFTER_ATTACHING)}
"""


def stream_job_from_latest(
    spark: SparkSession, data_dir: str, start_time: str = ATTACH_TIME
) -> DataFrame:
    """Start the job from the topic's latest offsets as of ``start_time``, skipping the backlog."""
    records = load_text(spark, data_dir, "topic_records")
    records = split_with_backlog(
        records, F.lit(start_time).cast("timestamp"), instalments=2
    )
    store = create_empty_store(spark)
    replay = Replay(records, new_scratch_path(spark, "replay"))

    def start_query() -> StreamingQuery:
        return start_text_job(replay.broker, store, replay.options, skip_backlog=True)

    replay.release(BACKLOG)
    start_query().awaitTermination()
    replay.feed(start_query)
    return store.words()


BACKFILL_THEN_STREAM_SQL = f"""
    SELECT word, {sql.utf16_length("word")} AS size, coalesce(files.count, 0) AS backfill_count,
        coalesce(files.count, 0) + coalesce(stream.count, 0) AS count
    FROM {sql.select_word_counts(sql.INBOX_LINES)} files
    FULL JOIN {sql.select_word_counts(sql.TOPIC_LINES)} stream USING (word)
"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from the inbox with the batch job, then stream the topic into it."""
    store = create_empty_store(spark)
    replay = create_topic_replay(spark, data_dir)
    run_batch(spark, BatchArguments(stage_inbox(spark, data_dir), pattern="*"), store)
    backfill_counts = store.word_counts.read()
    replay.feed(lambda: start_text_job(replay.broker, store, replay.options))
    return with_previous_count(store.words(), backfill_counts, "backfill_count")


PUBLISH_THEN_STREAM_SQL = f"SELECT * FROM {sql.select_store_tables(sql.INBOX_LINES)}"


def publish_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each delivery to a topic consumed by the streaming job; return the three tables.

    The result matches a single batch run over all files, so either job can populate a store.
    """
    store = create_empty_store(spark)
    broker = FolderBroker(spark, new_scratch_path(spark, "topics"))
    options = StreamOptions(new_scratch_path(spark, "checkpoint"), until_caught_up=True)
    for delivery_dir in stage_deliveries(spark, data_dir).values():
        publish_files(TextFiles(spark, delivery_dir), broker)
        start_text_job(broker, store, options).awaitTermination()
    return store.contents()


STREAM_FILES_TO_BROKER_SQL = f"""
    SELECT 'word-count-topic' AS topic, line, count(*) AS records
    FROM {sql.INBOX_LINES} GROUP BY line
"""


def stream_files_to_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries from a watched directory to a topic, then count its records by line."""
    broker = FolderBroker(spark, new_scratch_path(spark, "topics"))
    watch_dir = new_scratch_path(spark, "watched")
    options = StreamOptions(new_scratch_path(spark, "checkpoint"), until_caught_up=True)
    staged_dirs = stage_deliveries(spark, data_dir)
    with default_settings(spark, MANY_SMALL_FILES | file_listing_settings(spark)):
        for index, delivery_dir in enumerate(staged_dirs.values()):
            FileSystem(spark, watch_dir).publish(
                delivery_dir, f"{watch_dir}/delivery-{index}"
            )
            start_file_feed(watch_dir, broker, options).awaitTermination()
    lines = decode_records(broker.records())
    return lines.groupBy("topic", "line").agg(F.count("*").alias("records"))
