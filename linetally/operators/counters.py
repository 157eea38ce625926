"""Run counters (files, processed lines, words) for a corpus and by file, genre, year or speaker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import (
    MARKUP_PREFIX,
    is_phrase_line,
    utf16_length,
    words_in_line,
)
from linetally.functions.times import utc_date
from linetally.operators.catalogue import with_file_columns
from linetally.operators.counting import count_words_and_lines
from linetally.scaling.ordering import with_preceding_max
from linetally.scaling.portions import aggregate_per_file

# The pattern of a speech's opening tag, such as "<NAME>\t<12%>", and the prefix of its closing tag.
SPEECH_OPENING = r"\A<([^<>/]+)>\t<[0-9]+%>\z"
SPEECH_CLOSING = "</"


def corpus_counters(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return a single row of ``(files_processed, processed_lines, word_count)``.

    Includes files with no lines and files missing from the catalogue.
    """
    return (
        lines.select("file_id", words_in_line(F.col("line")).alias("words"))
        .unionByName(files.select("file_id"), allowMissingColumns=True)
        .agg(
            F.count_distinct("file_id").alias("files_processed"),
            F.count("words").alias("processed_lines"),
            _sum_or_zero("words").alias("word_count"),
        )
    )


def counters_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's name, line and word counters, distinct word count and longest word."""
    longest_first = F.when(
        F.col("word").isNotNull(), F.struct(-utf16_length("word"), "word")
    )
    counter_cols = ["raw_lines", "processed_lines", "word_count", "distinct_words"]

    def compute_counters(file_lines: DataFrame) -> DataFrame:
        words = count_words_and_lines(file_lines, "file_id")
        return words.groupBy("file_id").agg(
            F.sum("raw_lines").alias("raw_lines"),
            F.sum("processed_lines").alias("processed_lines"),
            F.sum("count").alias("word_count"),
            F.count("word").alias("distinct_words"),
            F.min(longest_first)["word"].alias("longest_word"),
        )

    # Dropped lines count the same as null lines, so null them out to avoid shuffling their text.
    without_markup = lines.withColumn(
        "line", F.when(is_phrase_line(F.col("line")), F.col("line"))
    )
    return (
        aggregate_per_file(without_markup, "line", compute_counters)
        .join(files, "file_id", "full")
        .select("file_id", "file_name", *counter_cols, "longest_word")
        .fillna(0, counter_cols)
    )


def counters_per_genre_and_year(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Roll up the counters and exact vocabulary size of the catalogued files at three levels.

    ``level`` is ``genre_year``, ``genre`` or ``all``. Distinct counts are not additive, so each
    word is also flagged once per genre and once overall. The flags are additive, so the rollup
    only processes a few pre-aggregated rows instead of the whole vocabulary.
    """
    metadata = files.select(
        "file_id", "genre", F.year(utc_date("added_at")).alias("added_year")
    )
    window = Window.partitionBy("word").orderBy("genre")
    is_word = F.col("word").isNotNull()
    row_num = F.row_number().over(window)
    flags = {
        "first_in_genre": row_num == F.rank().over(window),
        "first_of_all": row_num == 1,
    }
    genre_year_counts = (
        count_words_and_lines(
            with_file_columns(lines, metadata, how="inner"), "genre", "added_year"
        )
        .withColumns(flags)
        .groupBy("genre", "added_year")
        .agg(
            F.sum("processed_lines").alias("processed_lines"),
            F.sum("count").alias("word_count"),
            F.count_if(is_word).alias("words_of_year"),
            F.count_if(is_word & F.col("first_in_genre")).alias("words_of_genre"),
            F.count_if(is_word & F.col("first_of_all")).alias("words_of_all"),
        )
    )
    # A rollup of empty input has no grand total. This zero-count row guarantees one.
    placeholder_row = lines.sparkSession.sql("SELECT 0 AS files")
    is_all = F.grouping("genre") == 1
    is_genre = F.grouping("added_year") == 1
    distinct_words = (
        F.when(is_all, _sum_or_zero("words_of_all"))
        .when(is_genre, _sum_or_zero("words_of_genre"))
        .otherwise(_sum_or_zero("words_of_year"))
    )
    counter_cols = [
        "files_processed",
        "processed_lines",
        "word_count",
        "distinct_words",
    ]
    return (
        metadata.selectExpr("genre", "added_year", "1 AS files")
        .unionByName(genre_year_counts, allowMissingColumns=True)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("genre", "added_year")
        .agg(
            F.when(is_all, "all")
            .when(is_genre, "genre")
            .otherwise("genre_year")
            .alias("level"),
            _sum_or_zero("files").alias("files_processed"),
            _sum_or_zero("processed_lines").alias("processed_lines"),
            _sum_or_zero("word_count").alias("word_count"),
            distinct_words.alias("distinct_words"),
        )
        .filter("files_processed > 0 OR level = 'all'")
        .select("level", "genre", "added_year", *counter_cols)
    )


def counters_per_speaker(lines: DataFrame) -> DataFrame:
    """Return speech, phrase and word counts and the longest speech length per file and speaker.

    Each line is assigned to the most recent opening or closing tag. Lines are projected to their
    tag and word count before sorting, so the text itself is not shuffled.
    """
    line = F.col("line")
    is_opening_tag = line.startswith(MARKUP_PREFIX) & line.rlike(SPEECH_OPENING)
    speaker = F.when(is_opening_tag, F.regexp_extract(line, SPEECH_OPENING, 1))
    is_tag = F.col("speaker").isNotNull() | line.startswith(SPEECH_CLOSING)
    projected = lines.withColumn("speaker", speaker).select(
        "file_id",
        "line_no",
        F.when(is_tag, F.struct("line_no", "speaker")).alias("own_tag"),
        words_in_line(line).alias("words"),
    )
    speeches = (
        with_preceding_max(projected, ["file_id"], "line_no", "own_tag", "earlier_tag")
        .withColumn("tag", F.coalesce("own_tag", "earlier_tag"))
        .filter(F.col("tag.speaker").isNotNull())
        .groupBy("file_id", "tag.speaker", "tag.line_no")
        .agg(F.count("words").alias("phrases"), _sum_or_zero("words").alias("words"))
    )
    return speeches.groupBy("file_id", "speaker").agg(
        F.count("*").alias("speeches"),
        F.sum("phrases").alias("processed_lines"),
        F.sum("words").alias("word_count"),
        F.max("words").alias("longest_speech"),
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
