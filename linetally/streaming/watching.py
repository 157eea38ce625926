"""Monitor a stream for words on the user's watch list and for previously unseen words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.counting import to_phrases, to_words
from linetally.scaling.concurrency import run_concurrently
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.scratch import write_if_absent
from linetally.sources.topics import decode_records
from linetally.streaming.micro_batches import (
    StreamOptions,
    for_each_batch,
    for_each_change,
)


class WatchWordWindows:
    """Maintain the count of each watch list word per sliding event-time window in ``counts``.

    Each batch adds its counts directly to the table, so there is no streaming state for a
    watermark to expire, and arbitrarily late records are still counted.
    """

    def __init__(
        self,
        watch_list: DataFrame,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self._watched = watch_list
        self._window = F.window("msg_ts", length, slide)
        self.counts = KeyedTable(
            watch_list.sparkSession,
            f"{path}/window_counts",
            "window_start timestamp, word string, count bigint",
            ["window_start", "word"],
        )

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        phrases = to_phrases(decode_records(records)).select("msg_ts", "phrase")
        return for_each_batch(phrases, options, self._add_batch)

    def _add_batch(self, phrases: DataFrame, write_id: WriteId) -> None:
        self.counts.accumulate(
            to_words(phrases, keep_empty=False).groupBy(self._window, "word").count()
            # Aggregate first to avoid join skew. Spark pushes the join down for a small watch list.
            .join(self._watched, "word", "semi").selectExpr(
                "window.start AS window_start", "word", "count"
            ),
            write_id,
        )


class NewWords:
    """Detect streamed words that do not appear in the history.

    ``announcements`` is append-only, with one row per new word. ``totals`` holds each new word's
    running count and its first and last event times.

    Historical words are loaded into streaming state once, in the first batch, and marked as known.
    Later batches look words up in that state instead of rescanning the history.
    """

    def __init__(self, history: DataFrame, path: str):
        spark = history.sparkSession
        self._history = history
        self.announcements = KeyedTable(
            spark,
            f"{path}/announcements",
            "word string, announced_at timestamp",
            ["word"],
        )
        totals_schema = (
            "word string, count bigint, first_ts timestamp, last_ts timestamp"
        )
        self.totals = KeyedTable(spark, f"{path}/totals", totals_schema, ["word"])

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        totals = (
            to_words(to_phrases(decode_records(records)), keep_empty=False)
            .select("word", "msg_ts")
            .unionByName(
                self._known(records.sparkSession, options), allowMissingColumns=True
            )
            # In a streaming query this is the batch timestamp, which Spark preserves on retry.
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("word")
            .agg(
                F.bool_or("known").alias("known"),
                F.count("*").alias("count"),
                F.min("msg_ts").alias("first_ts"),
                F.max("msg_ts").alias("last_ts"),
                F.min("batch_time").alias("announced_at"),
                F.max("batch_time").alias("updated_at"),
            )
            .filter("known IS NULL")
        )
        return for_each_change(totals, options, self._publish)

    def _known(self, spark: SparkSession, options: StreamOptions) -> DataFrame:
        path = f"{options.checkpoint}/known_words"
        write_if_absent(
            spark, path, lambda: self._history.selectExpr("word", "true AS known")
        )
        return spark.readStream.schema("word string, known boolean").parquet(path)

    def _publish(self, updates: DataFrame, write_id: WriteId) -> None:
        run_concurrently(
            updates.sparkSession,
            lambda: self.announcements.insert(
                updates.filter("announced_at = updated_at"), write_id
            ),
            lambda: self.totals.upsert(updates, write_id),
        )
