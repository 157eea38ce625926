"""Keyword extraction for files and genres."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.counting import count_words
from linetally.operators.top_lists import DEFAULT_TOP_SIZE
from linetally.scaling.joins import join_totals
from linetally.scaling.ordering import top_n_per_group
from linetally.scaling.portions import aggregate_per_file, scoped_task_sizing
from linetally.settings import ONE_FILE_PER_TASK, default_settings
from linetally.sources.scratch import materialize, saved


def extract_keywords_per_file(
    phrases: DataFrame, size: int = DEFAULT_TOP_SIZE
) -> DataFrame:
    """Return each file's top words by TF-IDF: ``count * ln(total files / document frequency)``."""

    def count_file_words(file_phrases: DataFrame) -> DataFrame:
        return count_words(file_phrases, "file_id", keep_empty=False)

    with scoped_task_sizing(phrases):
        counts = saved(aggregate_per_file(phrases, "phrase", count_file_words))
        total_files = counts.agg(F.count_distinct("file_id")).first()[0]
        doc_frequencies = materialize(
            counts.groupBy("word").agg(F.count("*").alias("files"))
        )
        scored = join_totals(
            counts, doc_frequencies, ["word"], "files", steep=True
        ).withColumn("score", F.col("count") * F.ln(total_files / F.col("files")))
        top_words = _top_words_by_score(scored, size, "file_id")
        # Each task sorts all the counts it ranks, so ranking must also run with small tasks.
        with default_settings(phrases.sparkSession, ONE_FILE_PER_TASK):
            return saved(top_words.select("file_id", "place", "word", "count", "score"))


def find_overrepresented_words(
    phrases: DataFrame, group: str, size: int = DEFAULT_TOP_SIZE
) -> DataFrame:
    """Return each group's most overrepresented words relative to the other groups.

    Groups must not be null. ``score`` is the log-likelihood statistic of Rayson and Garside,
    "Comparing Corpora using Frequency Profiling" (2000). ``other_count`` is the word's count
    outside the group.
    """
    counts = materialize(count_words(phrases, group, keep_empty=False))
    totals = materialize(
        counts.groupBy(group).agg(
            F.sum("count").alias("total"), F.count("*").alias("words")
        )
    )
    count = F.col("count")
    other_count = F.col("other_count")
    total = F.col("total")
    other_total = F.col("other_total")

    def log_likelihood_term(observed: Column, total_words: Column) -> Column:
        expected = total_words * ((count + other_count) / (total + other_total))
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    # Cast to decimal because the product of two counts overflows 64 bits in a large corpus.
    is_overrepresented = (
        count.cast("decimal(19)") * other_total
        > other_count.cast("decimal(19)") * total
    )
    scored = (
        join_totals(counts, totals, [group], "words")
        .withColumn(
            "other_count", F.sum(count).over(Window.partitionBy("word")) - count
        )
        .withColumn("other_total", totals.agg(F.sum(total)).scalar() - total)
        .filter(is_overrepresented)
        .withColumn(
            "score",
            2
            * (
                log_likelihood_term(count, total)
                + log_likelihood_term(other_count, other_total)
            ),
        )
    )
    return _top_words_by_score(scored, size, group).select(
        group, "place", "word", "count", "other_count", "score"
    )


def _top_words_by_score(scored: DataFrame, size: int, group: str) -> DataFrame:
    # Treat scores that differ only by floating-point noise as ties, and break ties by word.
    return top_n_per_group(
        scored, size, [F.round("score", 6).desc(), F.asc("word")], [group]
    )
