"""An inverted index that maps each word to the files and lines containing it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.counting import to_words
from linetally.scaling.joins import lookup_join
from linetally.scaling.portions import scoped_task_sizing
from linetally.settings import AGGREGATE_SORTED_INPUT, default_settings
from linetally.sources.scratch import materialize, saved

_SCHEMA = (
    "word string, file_id bigint, block bigint, count bigint, line_nos array<bigint>"
)
_ROW_KEY = ["word", "file_id", "block"]
# Each stored row covers a block of 2**16 line numbers in one file.
_BLOCK_BITS = 16


class WordIndex:
    """A persisted inverted index that returns ``(word, file_id, count, line_nos)`` rows.

    Each stored row covers one block of a file's lines, so row size is bounded regardless of file
    size. Rows are globally sorted by word, so lookups can use Parquet statistics to skip most files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.blocks = spark.read.schema(_SCHEMA).parquet(path)

    @classmethod
    def build(cls, phrases: DataFrame, path: str) -> "WordIndex":
        """Index the non-empty words in ``phrases`` and write the index to a new directory.

        Whole lines are repartitioned by file and block, then tokenized once and grouped by word.
        The postings are sorted by word, with range partitioning spreading frequent words across
        tasks. For both sorts, the task count scales with the corpus so task size stays bounded.
        """
        spark = phrases.sparkSession
        blocks = phrases.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
        line_nos = F.sort_array(F.array_distinct(F.collect_list("line_no")))
        with scoped_task_sizing(phrases):
            with default_settings(spark, AGGREGATE_SORTED_INPUT):
                postings = saved(
                    to_words(blocks.repartition("file_id", "block"), keep_empty=False)
                    .sortWithinPartitions(*_ROW_KEY)
                    .groupBy(*_ROW_KEY)
                    .agg(F.count("*").alias("count"), line_nos.alias("line_nos"))
                )
            postings.orderBy(*_ROW_KEY).write.parquet(path)
        return cls(spark, path)

    def entries(self) -> DataFrame:
        """Return all entries. Only rows of files that extend past their first block are shuffled."""
        long_files = self.blocks.filter("block != 0").selectExpr(
            "file_id", "true AS is_long"
        )
        blocks = lookup_join(
            self.blocks, materialize(long_files.distinct()), ["file_id"]
        )
        single_block_entries = blocks.filter("is_long IS NULL").select(
            "word", "file_id", "count", "line_nos"
        )
        return single_block_entries.union(
            _merge_blocks_per_file(blocks.filter("is_long"))
        )

    def find(self, word: str) -> DataFrame:
        """Return the entries for a word. The lookup is case-insensitive."""
        return _merge_blocks_per_file(
            self.blocks.filter(F.col("word") == F.lower(F.lit(word)))
        )


def _merge_blocks_per_file(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("word", "file_id").agg(
        F.sum("count").alias("count"),
        F.sort_array(F.flatten(F.collect_list("line_nos"))).alias("line_nos"),
    )
