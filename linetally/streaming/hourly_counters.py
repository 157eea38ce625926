"""Hourly line and word counts by event time, with late records routed to a separate table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.text import words_in_line
from linetally.functions.times import MINUTE_MICROS, utc_hour
from linetally.scaling.concurrency import run_concurrently
from linetally.scaling.ordering import BLOCK_BITS, with_preceding_max
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.scratch import cached
from linetally.sources.tables import RECORD_SCHEMA
from linetally.sources.topics import PARTITION_KEY, decode_records
from linetally.streaming.micro_batches import StreamOptions, for_each_batch

_MIN_OFFSET_SENTINEL = -(2**63)


class HourlyCounters:
    """Writes hourly counts to ``hours``, and late or null-timestamp records to ``set_aside``.

    A record is late if its event time is more than the cutoff behind the maximum event time at any
    lower offset in its partition. Spark's watermark is global and only advances between batches,
    so its results would depend on timing. Instead, ``clocks`` tracks the maximum event time per
    partition, so results do not depend on batching if each partition arrives in offset order.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff_minutes: int = 60):
        self._cutoff_micros = cutoff_minutes * MINUTE_MICROS
        self.hours = KeyedTable(
            spark,
            f"{path}/hours",
            "hour_start timestamp, timely_rows bigint, late_rows bigint, processed_lines bigint, "
            "word_count bigint",
            ["hour_start"],
        )
        self.set_aside = KeyedTable(
            spark,
            f"{path}/set_aside",
            f"{RECORD_SCHEMA}, batch_id bigint, deliveries bigint, verdict string",
            [*PARTITION_KEY, "msg_offset", "batch_id"],
        )
        self.clocks = KeyedTable(
            spark,
            f"{path}/clocks",
            "topic string, msg_partition int, msg_ts timestamp",
            PARTITION_KEY,
            {"msg_ts": F.max},
        )

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        return for_each_batch(records, options, self._add_batch)

    def _add_batch(self, records: DataFrame, write_id: WriteId) -> None:
        with cached(self._with_verdicts(records)) as df:
            rejected = df.filter("verdict != 'timely'").withColumn(
                "batch_id", F.lit(write_id.number)
            )
            run_concurrently(
                records.sparkSession,
                lambda: self.set_aside.insert(rejected, write_id),
                lambda: self.hours.accumulate(_aggregate_hourly_counts(df), write_id),
            )
        # Update the maximum event times last, so a retried batch is classified the same way.
        max_event_times = records.groupBy(*PARTITION_KEY).agg(
            F.max("msg_ts").alias("msg_ts")
        )
        self.clocks.accumulate(max_event_times, write_id)

    def _with_verdicts(self, records: DataFrame) -> DataFrame:
        """Deduplicate records, count ``deliveries`` and classify as timely, late or untimed."""
        # Add each partition's stored maximum event time as a sentinel row that sorts first.
        sentinels = self.clocks.read().withColumn(
            "msg_offset", F.lit(_MIN_OFFSET_SENTINEL)
        )
        df = (
            records.unionByName(sentinels, allowMissingColumns=True)
            .groupBy(*records.columns)
            .agg(F.count("*").alias("deliveries"))
        )
        delay_micros = F.unix_micros("clock") - F.unix_micros("msg_ts")
        status = (
            F.when(F.col("msg_ts").isNull(), "untimed")
            .when(delay_micros > self._cutoff_micros, "late")
            .otherwise("timely")
        )
        return (
            with_preceding_max(
                df, PARTITION_KEY, "msg_offset", "msg_ts", "clock", BLOCK_BITS[:1]
            )
            .filter(F.col("msg_offset") > _MIN_OFFSET_SENTINEL)
            .select(*df.columns, status.alias("verdict"))
        )


def _aggregate_hourly_counts(classified_df: DataFrame) -> DataFrame:
    def weighted_sum(value: Column) -> Column:
        return F.sum(F.zeroifnull(value.cast("int")) * F.col("deliveries"))

    is_timely = F.col("verdict") == "timely"
    return (
        decode_records(classified_df.filter("verdict != 'untimed'"))
        .withColumn("words", F.when(is_timely, words_in_line(F.col("line"))))
        .groupBy(utc_hour("msg_ts").alias("hour_start"))
        .agg(
            weighted_sum(is_timely).alias("timely_rows"),
            weighted_sum(~is_timely).alias("late_rows"),
            weighted_sum(F.col("words").isNotNull()).alias("processed_lines"),
            weighted_sum(F.col("words")).alias("word_count"),
        )
    )
