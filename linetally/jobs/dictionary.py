"""Dictionary encoding for words, so count tables can store integer IDs instead of strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.scaling.ordering import with_row_numbers
from linetally.sources.keyed_table import KeyedTable
from linetally.sources.scratch import cached


class WordDictionary:
    """A ``(word, word_id, added_in)`` lookup table with stable, contiguous IDs starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, word_id bigint, added_in string"
        self._table = KeyedTable(spark, path, schema, ["word"])

    def entries(self) -> DataFrame:
        return self._table.read()

    def extend(self, words: DataFrame, added_in: str | None = None) -> None:
        """Assign the next IDs to new words, in arbitrary order. Existing entries are unchanged."""
        existing = self.entries()
        max_id = existing.agg(F.zeroifnull(F.max("word_id"))).scalar()
        new_words = words.select("word").distinct().join(existing, "word", "anti")
        self._table.insert(
            with_row_numbers(new_words, "number").withColumns(
                {"word_id": F.col("number") + max_id, "added_in": F.lit(added_in)}
            )
        )


class DictionaryEncodedCounts:
    """Word counts stored as a ``(word_id, count)`` table with an accompanying word dictionary."""

    def __init__(self, spark: SparkSession, path: str):
        self.dictionary = WordDictionary(spark, f"{path}/dictionary")
        schema = "word_id bigint, count bigint"
        self.table = KeyedTable(spark, f"{path}/counts", schema, ["word_id"])

    def upsert(self, counts: DataFrame) -> None:
        """Upsert ``(word, count)`` rows. IDs are written first, so every row can be decoded."""
        with cached(counts):
            self.dictionary.extend(counts)
            self.table.upsert(counts.join(self.dictionary.entries(), "word"))

    def decoded(self) -> DataFrame:
        """Join the counts to the dictionary and return ``(word, word_id, count)`` rows."""
        entries = self.dictionary.entries()
        return entries.join(self.table.read(), "word_id").select(
            "word", "word_id", "count"
        )
