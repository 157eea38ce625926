"""Running word counts over the files that arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.counting import to_phrases, to_words
from linetally.scaling.portions import repartition_by_size, scoped_task_sizing
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.streaming.micro_batches import StreamOptions, for_each_batch

# Repartition in chunks of 2**12 lines so most repeats of a word in a file are combined map-side.
_RUN_BITS = 12


class FolderWordCounts:
    """Maintains each word's occurrence count and distinct file count in ``counts``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, count bigint, file_count bigint"
        self.counts = KeyedTable(spark, f"{path}/word_counts", schema, ["word"])

    def start(self, lines: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start counting words in the ``(path, line)`` stream from a watched directory."""
        return for_each_batch(lines, options, self._add_files)

    def _add_files(self, lines: DataFrame, write_id: WriteId) -> None:
        # Tasks hold one key per word and file, so use a 128-bit hash of the path to save memory.
        path_hashes = F.xxhash64("path").alias("high"), F.xxhash64(
            F.lit(1), "path"
        ).alias("low")
        # Spark would recompute plain columns for each word, but a generator runs once per line.
        hashed_df = lines.select("line", F.inline(F.array(F.struct(*path_hashes))))
        chunk_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
        repartitioned_df = repartition_by_size(
            hashed_df.withColumn("run", chunk_id), "run"
        )
        file_count = F.count_distinct("high", "low")
        # No file spans two batches, so file counts are additive across batches.
        with scoped_task_sizing(lines):
            self.counts.accumulate(
                to_words(to_phrases(repartitioned_df))
                .groupBy("word")
                .agg(F.count("*").alias("count"), file_count.alias("file_count")),
                write_id,
            )
