"""Core operators: convert lines to phrases and words, and compute their sizes and counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import is_phrase_line, split_phrase, trimmed, utf16_length
from linetally.scaling.portions import repartition_by_size

# Files are partitioned in runs of 2**12 lines, so partial aggregation combines most repeated words.
_RUN_BITS = 12


def to_phrases(lines: DataFrame) -> DataFrame:
    """Drop null, empty and markup lines and trim the rest into phrases. Other columns are kept."""
    return (
        lines.filter(is_phrase_line(F.col("line")))
        .withColumn("phrase", trimmed("line"))
        .drop("line")
    )


def to_words(phrases: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode phrases into one row per lowercased word, replacing ``phrase`` with ``word``.

    The store counts the empty words produced by irregular punctuation. Linguistic analyses pass
    ``keep_empty=False``.
    """
    return (
        phrases.withColumn("word", F.explode(split_phrase("phrase", keep_empty)))
        .withColumn("word", F.lower("word"))
        .drop("phrase")
    )


def to_numbered_words(phrases: DataFrame) -> DataFrame:
    """Like :func:`to_words`, but add ``word_no``, the word's 1-based position in its phrase."""
    return (
        phrases.select(
            "*", F.posexplode(split_phrase("phrase")).alias("word_no", "word")
        )
        .withColumns({"word_no": F.col("word_no") + 1, "word": F.lower("word")})
        .drop("phrase")
    )


def count_words(phrases: DataFrame, *groups: str, keep_empty: bool = True) -> DataFrame:
    """Return ``(*groups, word, count)``. Partial aggregation avoids skew from frequent words."""
    return (
        to_words(_bound_partition_size(phrases, groups), keep_empty)
        .groupBy(*groups, "word")
        .count()
    )


def compute_phrase_sizes(phrases: DataFrame) -> DataFrame:
    """Return ``(phrase, size)`` for each distinct phrase."""
    return (
        phrases.select("phrase").distinct().withColumn("size", utf16_length("phrase"))
    )


def compute_word_sizes(vocabulary: DataFrame) -> DataFrame:
    """Return ``(word, size)`` for a table that has one row per word, such as word counts."""
    return vocabulary.select("word", utf16_length("word").alias("size"))


def count_words_and_lines(lines: DataFrame, *groups: str) -> DataFrame:
    """Count words and lines in one pass: ``(*groups, word, count, raw_lines, processed_lines)``.

    Each line is attributed to its first word, or to a null word with count 0 if it has none.
    Summing the line columns therefore gives exact line counters without a second scan.
    """
    is_phrase = is_phrase_line(F.col("line"))
    words = F.posexplode_outer(F.when(is_phrase, split_phrase(trimmed("line"))))
    is_line_start = F.coalesce("position", F.lit(0)) == 0
    return (
        _bound_partition_size(lines, groups)
        .withColumn("kept", is_phrase)
        .select(*groups, "kept", words.alias("position", "word"))
        .groupBy(*groups, F.lower("word").alias("word"))
        .agg(
            F.count("position").alias("count"),
            F.count_if(is_line_start).alias("raw_lines"),
            F.count_if(is_line_start & F.col("kept")).alias("processed_lines"),
        )
    )


def add_to_history(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return each counted word's running total: ``(word, batch_count, previous_count, count)``.

    Words that are missing from the history or have a null count there start from zero.
    """
    previous = history.select(
        "word", F.col("count").cast("bigint").alias("previous_count")
    )
    return (
        counts.withColumnRenamed("count", "batch_count")
        .join(previous, "word", "left")
        .withColumn("count", F.col("batch_count") + F.zeroifnull("previous_count"))
    )


def with_previous_count(
    words: DataFrame, previous_counts: DataFrame, output_col: str
) -> DataFrame:
    """Join stored words to their previous count (0 if absent): ``(word, size, output_col, count)``."""
    return words.join(
        previous_counts.withColumnRenamed("count", output_col), "word", "left"
    ).select("word", "size", F.zeroifnull(output_col).alias(output_col), "count")


def get_word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct lowercased terms of a user-defined word list as ``word``."""
    return (
        word_lists.filter((F.col("list_name") == list_name) & F.col("term").isNotNull())
        .select(F.lower("term").alias("word"))
        .distinct()
    )


def _bound_partition_size(lines: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Limit partition size for per-file counts, which grow with task input, not vocabulary size."""
    if "file_id" not in groups or "line_no" not in lines.columns:
        return lines
    return repartition_by_size(lines, "file_id", F.shiftright("line_no", _RUN_BITS))
