"""Running word counts as two independent jobs, connected by a changelog of updated totals.

The counting job keeps its totals in Spark's state store and never reads the result table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.counting import count_words, to_phrases
from linetally.sources.filesystem import FileSystem
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.topics import decode_records
from linetally.streaming.micro_batches import (
    StreamOptions,
    for_each_batch,
    for_each_change,
)

_TOTAL_SCHEMA = "topic string, word string, count bigint"


class ChangelogCounts:
    """Maintains ``(topic, word, count)`` rows in ``counts`` from the ``changelog`` directory.

    Totals increase monotonically, so the latest is always the maximum. Duplicate and out-of-order
    changes therefore do not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.changelog = f"{path}/changelog"
        self.counts = KeyedTable(
            spark,
            f"{path}/word_counts",
            _TOTAL_SCHEMA,
            ["topic", "word"],
            {"count": F.max},
        )

    def start_counting(
        self, records: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Start appending each batch's updated totals per topic and word to the changelog."""
        totals = count_words(to_phrases(decode_records(records)), "topic")
        return for_each_change(
            totals,
            options,
            lambda changes, _: changes.write.mode("append").parquet(self.changelog),
        )

    def start_storing(self, options: StreamOptions) -> StreamingQuery:
        """Start upserting the latest total for each key from the changelog into ``counts``."""

        def upsert_totals(changes: DataFrame, write_id: WriteId) -> None:
            latest_totals = changes.groupBy("topic", "word").agg(
                F.max("count").alias("count")
            )
            self.counts.accumulate(latest_totals, write_id)

        FileSystem(self.spark, self.changelog).make_folder(self.changelog)
        changes = self.spark.readStream.schema(_TOTAL_SCHEMA).parquet(self.changelog)
        return for_each_batch(changes, options, upsert_totals)
