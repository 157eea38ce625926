"""Run the streaming report jobs on the archived topic or inbox and return their output tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.top_lists import DEFAULT_TOP_SIZE
from linetally.plans import sql
from linetally.plans.inputs import create_topic_replay, stage_deliveries, load_word_list
from linetally.settings import MANY_SMALL_FILES, default_settings, file_listing_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.scratch import new_scratch_path
from linetally.sources.tables import load, load_text
from linetally.sources.text_files import watch_folder
from linetally.sources.topics import DEFAULT_TOPIC
from linetally.streaming.changelog import ChangelogCounts
from linetally.streaming.folder_counts import FolderWordCounts
from linetally.streaming.hourly_counters import HourlyCounters
from linetally.streaming.micro_batches import StreamOptions
from linetally.streaming.redelivery import DeduplicatedWordCounts
from linetally.streaming.replay import Replay, split_out_of_order
from linetally.streaming.sessions import SenderSessions
from linetally.streaming.sketches import ApproximateWordCounts, DailyVocabulary
from linetally.streaming.top_lists import BatchTopLists, HourlyTopLists, RunningTopLists
from linetally.streaming.watching import NewWords, WatchWordWindows

STREAM_TOP_LISTS_SQL = f"SELECT * FROM {sql.select_top_lists(sql.TOPIC_LINES)}"


def stream_top_lists(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_TOP_SIZE
) -> DataFrame:
    """Incrementally update the three top-N lists while consuming the topic."""
    job = RunningTopLists(spark, new_scratch_path(spark, "top-lists"), size)
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.lists.read()


STREAM_HOURLY_TOP_LISTS_SQL = (
    f"SELECT * FROM {sql.select_top_lists(sql.TIMED_LINES, 'hour_start,')}"
)


def stream_hourly_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the three top-5 lists per hour, updating them when late records arrive."""
    job = HourlyTopLists(spark, new_scratch_path(spark, "hourly-top-lists"))
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.lists.read()


def stream_per_batch_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three top-5 lists for each one-second micro-batch during a live topic replay."""
    job = BatchTopLists(spark, new_scratch_path(spark, "batch-top-lists"))
    replay = create_topic_replay(spark, data_dir)
    live_options = replace(replay.options, until_caught_up=False)
    replay.feed_live(
        lambda: job.start(replay.broker.subscribe(DEFAULT_TOPIC), live_options)
    )
    return job.lists.read()


STREAM_COUNTS_VIA_CHANGELOG_SQL = (
    f"SELECT * FROM {sql.select_word_counts(sql.RECORD_LINES, 'topic,')}"
)


def stream_counts_via_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per topic: one job publishes a changelog of totals and another persists it."""
    job = ChangelogCounts(spark, new_scratch_path(spark, "changelog"))
    replay = create_topic_replay(spark, data_dir)
    sink_options = replace(
        replay.options, checkpoint=new_scratch_path(spark, "checkpoint")
    )
    for _ in replay.arrivals():
        job.start_counting(
            replay.broker.subscribe_all(), replay.options
        ).awaitTermination()
        job.start_storing(sink_options).awaitTermination()
    return job.counts.read()


_DISTINCT_RECORD_LINES = (
    f"(SELECT DISTINCT msg_partition, msg_offset, line FROM {sql.TOPIC_LINES})"
)
STREAM_COUNTS_ONCE_PER_RECORD_SQL = (
    f"SELECT * FROM {sql.select_word_counts(_DISTINCT_RECORD_LINES)}"
)


def stream_counts_once_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, deduplicating records that are redelivered across micro-batches and runs."""
    job = DeduplicatedWordCounts(spark, new_scratch_path(spark, "once-per-record"))
    records = split_out_of_order(load_text(spark, data_dir, "topic_records"))
    Replay(records, new_scratch_path(spark, "replay")).feed_topic(job.start)
    return job.counts.read()


STREAM_FOLDER_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS count, count(DISTINCT file_id) AS file_count
    FROM {sql.select_words(sql.INBOX_LINES)} GROUP BY word
"""


def stream_folder_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count words as inbox deliveries arrive in a watched directory."""
    path = new_scratch_path(spark, "folder-counts")
    job = FolderWordCounts(spark, path)
    fs = FileSystem(spark, path)
    options = StreamOptions(f"{path}/checkpoint", until_caught_up=True)
    staged_dirs = stage_deliveries(spark, data_dir)
    with default_settings(spark, MANY_SMALL_FILES | file_listing_settings(spark)):
        for index, delivery_dir in enumerate(staged_dirs.values()):
            fs.publish(delivery_dir, f"{path}/watched/delivery-{index}")
            job.start(
                watch_folder(spark, f"{path}/watched"), options
            ).awaitTermination()
    return job.counts.read()


STREAM_HOURLY_STATS_LATE_CUTOFF_SQL = f"""
    WITH judged AS (
        SELECT hour_start, {sql.WORDS_IN_LINE} AS words,
            max(utc) OVER (PARTITION BY msg_partition ORDER BY msg_offset) <= utc + INTERVAL 1 HOUR
                AS timely
        FROM {sql.TIMED_LINES}
    )
    SELECT hour_start, count(*) FILTER (timely) AS timely_rows,
        count(*) FILTER (NOT timely) AS late_rows, count(words) FILTER (timely) AS processed_lines,
        coalesce(sum(words) FILTER (timely), 0)::BIGINT AS word_count
    FROM judged GROUP BY hour_start
"""


def stream_hourly_stats_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's lines and words per hour, tracking records over an hour late separately."""
    job = HourlyCounters(spark, new_scratch_path(spark, "hourly-counters"))
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.hours.read()


STREAM_WATCH_WORD_WINDOWS_SQL = f"""
    SELECT window_start, word, count(*) AS count
    FROM (
        SELECT word, time_bucket(INTERVAL 15 MINUTES, utc) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
        FROM {sql.select_nonempty_words(sql.TIMED_LINES)} WHERE word IN {sql.select_word_list("watch")}
    )
    GROUP BY ALL
"""


def stream_watch_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watch list words in the topic over one-hour windows that slide every 15 minutes."""
    job = WatchWordWindows(
        load_word_list(spark, data_dir, "watch"),
        new_scratch_path(spark, "watch-windows"),
    )
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.counts.read()


STREAM_NEW_WORDS_SQL = f"""
    SELECT word, count(*) AS count, make_timestamp(min(epoch_us(msg_ts))) AS first_ts,
        make_timestamp(max(epoch_us(msg_ts))) AS last_ts
    FROM {sql.select_nonempty_words(sql.TOPIC_LINES)} ANTI JOIN stored_word_counts USING (word)
    GROUP BY word
"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and count the topic's words that are missing from the stored history."""
    job = NewWords(
        load(spark, data_dir, "stored_word_counts"),
        new_scratch_path(spark, "new-words"),
    )
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.totals.read()


STREAM_SENDER_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT sender, utc, {sql.WORDS_IN_LINE} AS words,
            utc > lag(utc) OVER (PARTITION BY sender ORDER BY utc) + INTERVAL 10 MINUTES AS opens
        FROM {sql.TIMED_LINES} WHERE sender IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender ORDER BY utc) AS upload
        FROM marked
    )
    SELECT sender, min(utc) AS first_ts, max(utc) AS last_ts, count(*) AS row_count,
        count(words) AS processed_lines, coalesce(sum(words), 0)::BIGINT AS word_count
    FROM numbered GROUP BY sender, upload
"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counters per sender session, starting a new session after a gap over ten minutes."""
    job = SenderSessions(spark, new_scratch_path(spark, "sessions"))
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.sessions.read()


def stream_approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for watch list words from a fixed-size sketch of the topic's word counts."""
    job = ApproximateWordCounts(spark, new_scratch_path(spark, "approximate-counts"))
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.estimates(load_word_list(spark, data_dir, "watch"))


def stream_approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's daily and cumulative vocabulary size without storing its words."""
    job = DailyVocabulary(spark, new_scratch_path(spark, "daily-vocabulary"))
    create_topic_replay(spark, data_dir).feed_topic(job.start)
    return job.estimates()
