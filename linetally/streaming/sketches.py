"""Sketch-based running statistics whose state does not grow with the vocabulary."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.times import utc_date
from linetally.operators.counting import to_phrases, to_words
from linetally.operators.sketches import (
    distinct_sketch,
    estimate_counts,
    build_frequency_sketch,
    merge_frequencies,
)
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.topics import DEFAULT_TOPIC, decode_records
from linetally.streaming.micro_batches import (
    StreamOptions,
    for_each_batch,
    for_each_change,
)

# Schema of the intermediate state used by Spark's approx_top_k functions.
_FREQUENCY_SKETCH = "struct<sketch binary, maxItemsTracked int, itemDataType string, itemDataTypeDDL string>"


class ApproximateWordCounts:
    """Maintain a frequent-items sketch per topic in ``summaries`` to estimate any word's count."""

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = KeyedTable(
            spark,
            f"{path}/summaries",
            f"topic string, sketch {_FREQUENCY_SKETCH}, total_words bigint",
            ["topic"],
            {"sketch": merge_frequencies},
        )

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        def add_batch(phrases: DataFrame, write_id: WriteId) -> None:
            summary = build_frequency_sketch(
                to_words(phrases, keep_empty=False), "topic"
            )
            self.summaries.accumulate(summary, write_id)

        phrases = to_phrases(decode_records(records)).select("topic", "phrase")
        return for_each_batch(phrases, options, add_batch)

    def estimates(self, words: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """Return ``(word, estimate, total_words)``, with an error below 0.05% of the total."""
        return estimate_counts(
            self.summaries.read().filter(F.col("topic") == topic), words
        )


class DailyVocabulary:
    """Maintain a word count and a HyperLogLog sketch per UTC date in ``days``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "msg_date date, word_count bigint, sketch binary"
        self.days = KeyedTable(spark, f"{path}/days", schema, ["msg_date"])

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        phrases = to_phrases(decode_records(records.filter("msg_ts IS NOT NULL")))
        totals = (
            to_words(
                phrases.withColumn("msg_date", utc_date("msg_ts")), keep_empty=False
            )
            .groupBy("msg_date")
            .agg(
                F.count("*").alias("word_count"),
                distinct_sketch("word").alias("sketch"),
            )
        )
        return for_each_change(totals, options, self.days.upsert)

    def estimates(self) -> DataFrame:
        """Return each date's word count and its estimated daily and cumulative distinct words."""
        cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("msg_date"))
        return self.days.read().select(
            "msg_date",
            "word_count",
            F.hll_sketch_estimate("sketch").alias("distinct_words"),
            F.hll_sketch_estimate(cumulative_sketch).alias("vocabulary"),
        )
