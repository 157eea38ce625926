"""Sessionize a topic by sender and inactivity gap, keeping counters for each upload session."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.text import words_in_line
from linetally.functions.times import MINUTE_MICROS, period_start_micros
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.scratch import cached
from linetally.sources.topics import decode_records
from linetally.streaming.micro_batches import StreamOptions, for_each_batch

_COUNTERS = ("row_count", "processed_lines", "word_count")


class SenderSessions:
    """Maintain one row per session in ``sessions``. Inactivity longer than the gap ends a session.

    Spark's ``session_window`` only emits a session once the watermark has finalized it. Here a
    session is visible immediately, and arbitrarily late records can still extend or merge sessions.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 10):
        self._gap_micros = gap_minutes * MINUTE_MICROS
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            "sender string, first_ts timestamp, last_ts timestamp, row_count bigint, "
            "processed_lines bigint, word_count bigint",
            # Keying on the end time lets a scan skip sessions that ended before a batch.
            ["last_ts", "sender"],
        )

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        events = decode_records(records.dropna(subset=["msg_key", "msg_ts"])).select(
            "sender", "msg_ts", words_in_line(F.col("line")).alias("words")
        )
        return for_each_batch(events, options, self._add_batch)

    def _add_batch(self, events: DataFrame, write_id: WriteId) -> None:
        with cached(self._fragments(events)) as fragments:
            min_micros = fragments.agg(F.min(F.unix_micros("first_ts"))).first()[0]
            if min_micros is None:
                return
            merge_candidates = (
                self.sessions.read()
                .filter(
                    F.col("last_ts")
                    >= F.timestamp_micros(F.lit(min_micros - self._gap_micros))
                )
                .join(fragments.select("sender").distinct(), "sender", "semi")
            )
            intervals = fragments.withColumn("stored", F.lit(False)).unionByName(
                merge_candidates.withColumn("stored", F.lit(True))
            )
            self.sessions.upsert(
                self._changes(intervals), write_id, delete_when=F.col("superseded")
            )

    def _fragments(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into session fragments, one per sender and gap-sized time bucket.

        A bucket is too short to contain a session break. The number of buckets in the batch bounds
        each sender's fragment count, regardless of how many records it sent.
        """
        return (
            events.groupBy(
                "sender", period_start_micros("msg_ts", self._gap_micros).alias("slot")
            )
            .agg(
                F.min("msg_ts").alias("first_ts"),
                F.max("msg_ts").alias("last_ts"),
                F.count("*").alias("row_count"),
                F.count("words").alias("processed_lines"),
                F.zeroifnull(F.sum("words")).alias("word_count"),
            )
            .drop("slot")
        )

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return each session with a new fragment, plus the stored sessions it supersedes."""
        by_start = Window.partitionBy("sender").orderBy("first_ts", "stored")
        max_prev_end = F.max("last_ts").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            F.unix_micros("first_ts") - F.unix_micros(max_prev_end) > self._gap_micros
        )
        by_session = Window.partitionBy("sender", "session")
        by_end = by_session.orderBy(F.desc("last_ts"), F.desc("stored"))
        return (
            intervals.withColumn("after_pause", exceeds_gap)
            .withColumn("session", F.count_if("after_pause").over(by_start))
            .select(
                "sender",
                "last_ts",
                "stored",
                F.min("first_ts").over(by_session).alias("first_ts"),
                *(F.sum(name).over(by_session).alias(name) for name in _COUNTERS),
                F.bool_and("stored").over(by_session).alias("unchanged"),
                (F.row_number().over(by_end) > 1).alias("superseded"),
            )
            .filter("NOT unchanged AND (stored OR NOT superseded)")
        )
