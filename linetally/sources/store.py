"""The result store: three keyed tables maintained by both the batch and streaming jobs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.keyed_table import DEFAULT_RETENTION_SECONDS, KeyedTable

COUNT_SCHEMA = "word string, count bigint"


def section(name: str, table: KeyedTable) -> DataFrame:
    """Read a table with one key and one numeric column as ``(section, item, amount)`` rows."""
    df = table.read().toDF("item", "amount")
    return df.select(F.lit(name).alias("section"), "item", df["amount"].cast("bigint"))


@dataclass(frozen=True)
class Store:
    """Phrase sizes by phrase, word sizes by word and word counts by word."""

    phrase_sizes: KeyedTable
    word_sizes: KeyedTable
    word_counts: KeyedTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        retention_seconds: float = DEFAULT_RETENTION_SECONDS,
    ) -> "Store":
        """Open the store at ``path``. Each table is created on its first write.

        Batch jobs, streaming jobs and compaction may write to it concurrently.
        """
        if not path:
            raise ValueError("the store path must not be empty")
        open_table = partial(
            KeyedTable, spark, shared=True, retention_seconds=retention_seconds
        )
        return cls(
            open_table(f"{path}/phrase_sizes", "phrase string, size int", ["phrase"]),
            open_table(f"{path}/word_sizes", "word string, size int", ["word"]),
            open_table(f"{path}/word_counts", COUNT_SCHEMA, ["word"]),
        )

    def contents(self) -> DataFrame:
        """Return the union of all three tables as ``(section, item, amount)`` rows."""
        return (
            section("phrase_size", self.phrase_sizes)
            .union(section("word_size", self.word_sizes))
            .union(section("word_count", self.word_counts))
        )

    def words(self) -> DataFrame:
        """Return the full outer join of the two word tables as ``(word, size, count)``."""
        return self.word_sizes.read().join(self.word_counts.read(), "word", "full")

    def compact(self) -> None:
        """Compact each table into a single part so that reads avoid a shuffle."""
        for table in (self.phrase_sizes, self.word_sizes, self.word_counts):
            table.compact()

    def create_views(self) -> None:
        """Register the current snapshots as the temp views PhraseSize, WordSize and WordCount."""
        self.phrase_sizes.read().createOrReplaceTempView("PhraseSize")
        self.word_sizes.read().createOrReplaceTempView("WordSize")
        self.word_counts.read().createOrReplaceTempView("WordCount")
