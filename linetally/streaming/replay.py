"""Replay an archive of topic records through a streaming job.

The records are published unchanged to a folder broker in instalments. The job starts for each
instalment and stops once caught up, so it processes several batches and resumes between them.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.scaling.joins import lookup_join
from linetally.sources.filesystem import FileSystem
from linetally.sources.scratch import materialize
from linetally.sources.topics import (
    DEFAULT_TOPIC,
    PARTITION_KEY,
    RECORD_COLUMNS,
    FolderBroker,
)
from linetally.streaming.micro_batches import StreamOptions

DEFAULT_INSTALMENTS = 3
BACKLOG = -1


class Replay:
    """Stage records with an integer ``instalment`` column under the new directory ``path``.

    ``broker`` serves the records published so far. Pass ``options`` to the job being replayed.
    """

    def __init__(self, records: DataFrame, path: str):
        spark = records.sparkSession
        self.broker = FolderBroker(spark, f"{path}/topics")
        self.options = StreamOptions(f"{path}/checkpoint", until_caught_up=True)

        staging_path = f"{path}/staged"
        staged_df = records.select(*RECORD_COLUMNS, "instalment")
        staged_df.write.partitionBy("instalment").parquet(staging_path)
        folders = FileSystem(spark, path).glob(f"{staging_path}/instalment=*")
        self._waiting = {int(folder.rpartition("=")[2]): folder for folder in folders}

    def release(self, instalment: int) -> None:
        """Publish an instalment to the broker. This is a no-op if it has no records."""
        if instalment in self._waiting:
            self.broker.add_segment(self._waiting.pop(instalment), str(instalment))

    def arrivals(self) -> Iterator[int]:
        """Publish the remaining instalments in order, yielding the number of each."""
        for instalment in sorted(self._waiting):
            self.release(instalment)
            yield instalment

    def feed(self, start_query: Callable[[], StreamingQuery]) -> None:
        """For each remaining instalment, publish it, start the query and await termination."""
        for _ in self.arrivals():
            start_query().awaitTermination()

    def feed_topic(
        self,
        start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
        topic: str = DEFAULT_TOPIC,
    ) -> None:
        """Like :meth:`feed`, for a job that takes one topic's records as input."""
        records = self.broker.subscribe(topic)
        self.feed(lambda: start_query(records, self.options))

    def feed_live(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Process the remaining instalments with a single running query, then stop it."""
        query = None
        try:
            for _ in self.arrivals():
                query = query or start_query()
                query.processAllAvailable()
        finally:
            if query is not None:
                query.stop()


def split_by_offset(
    records: DataFrame, instalments: int = DEFAULT_INSTALMENTS
) -> DataFrame:
    """Split the records by offset range into instalments of roughly equal size.

    Each partition is then delivered in offset order, as it would be by a broker.
    """
    return records.withColumn("instalment", _instalment_by_offset(records, instalments))


def split_with_backlog(
    records: DataFrame, subscribe_time: Column, instalments: int = DEFAULT_INSTALMENTS
) -> DataFrame:
    """Like :func:`split_by_offset`, preceded by a ``BACKLOG`` instalment of existing records.

    The backlog is everything before each partition's first record at or after ``subscribe_time``.
    """
    start_offsets = (
        records.filter(F.col("msg_ts") >= subscribe_time)
        .groupBy(*PARTITION_KEY)
        .agg(F.min("msg_offset").alias("start"))
    )
    records = lookup_join(records, materialize(start_offsets), PARTITION_KEY)
    is_new = F.col("msg_offset") >= F.col("start")
    instalment = _instalment_by_offset(records.filter(is_new), instalments)
    return records.withColumn(
        "instalment", F.when(is_new, instalment).otherwise(BACKLOG)
    )


def split_out_of_order(
    records: DataFrame, instalments: int = DEFAULT_INSTALMENTS
) -> DataFrame:
    """Assign rows to instalments at random, so even duplicates can arrive in different batches."""
    return records.withColumn("instalment", F.floor(F.rand(seed=0) * instalments))


def _instalment_by_offset(records: DataFrame, instalments: int) -> Column:
    quantiles = [(i + 1) / instalments for i in range(instalments)]
    end_offsets = (
        records.agg(F.percentile_approx("msg_offset", quantiles, 100)).first()[0] or []
    )
    return sum(
        ((F.col("msg_offset") > end).cast("int") for end in end_offsets[:-1]), F.lit(0)
    )
