"""Vocabulary statistics: word lengths, frequency ranks, growth and change over time.

Some windows here run over *distinct* word counts or lengths, which have low cardinality: d distinct
counts require d * (d + 1) / 2 words of text, so 10**13 words have fewer than five million.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import utf16_length
from linetally.functions.times import utc_date
from linetally.operators.catalogue import with_file_columns
from linetally.operators.counting import count_words
from linetally.operators.top_lists import DEFAULT_TOP_SIZE
from linetally.scaling.ordering import top_n_per_group, with_running_total

_RANKS_PER_ROW = 10_000


def size_histogram(counts: DataFrame) -> DataFrame:
    """Count distinct words, words seen once, occurrences and occurrence share per word length."""
    return (
        counts.groupBy(utf16_length("word").alias("size"))
        .agg(
            F.count("*").alias("distinct_words"),
            F.count_if(F.col("count") == 1).alias("single_words"),
            F.sum("count").alias("occurrences"),
        )
        .withColumn("share", F.expr("occurrences / sum(occurrences) OVER ()"))
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Return each word's frequency rank (``place``) and the cumulative coverage at that rank."""
    ranked = with_running_total(counts, [F.desc("count"), F.asc("word")], "count")
    return ranked.selectExpr(
        "word", "count", "place", "running_total / grand_total AS coverage"
    )


def fit_rank_frequency(counts: DataFrame, group_col: str) -> DataFrame:
    """Fit Zipf's law, ``count = top_count / rank ** exponent``, to each group's word counts.

    Uses log-log least squares. Groups whose words all have the same count are excluded. Words are
    never sorted: tied words occupy a rank range derived from the number of words with each count,
    and the ranges are exploded in chunks across the cluster.
    """
    cumulative_words = F.sum("words").over(
        Window.partitionBy(group_col).orderBy(F.desc("count"))
    )
    chunk_starts = F.sequence(
        F.col("last") - F.col("words") + 1, "last", F.lit(_RANKS_PER_ROW)
    )
    ranks = F.sequence("start", F.least("last", F.col("start") + (_RANKS_PER_ROW - 1)))
    points = (
        counts.groupBy(group_col, "count")
        .agg(F.count("*").alias("words"))
        .withColumn("last", cumulative_words)
        .withColumn("start", F.explode(chunk_starts))
        .repartition(
            counts.sparkSession.sparkContext.defaultParallelism, group_col, "start"
        )
        .select(group_col, "count", F.explode(ranks).alias("rank"))
    )
    y, x = F.ln("count"), F.ln("rank")
    return (
        points.groupBy(group_col)
        .agg(
            F.count("*").alias("distinct_words"),
            (-F.regr_slope(y, x)).alias("exponent"),
            F.exp(F.regr_intercept(y, x)).alias("top_count"),
            F.regr_r2(y, x).alias("r_squared"),
            (F.min("count") < F.max("count")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def look_up_words(words: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Look up ``(word, found, count, size, count_rank)`` for distinct words. Ties share a rank."""
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
    ranks = (
        counts.filter(F.col("count").isNotNull())
        .groupBy("count")
        .agg(F.count("*").alias("words"))
        .select("count", (cumulative_words - F.col("words") + 1).alias("count_rank"))
    )
    # Semi joins let a small word list filter the tables without shuffling them.
    matched_counts = counts.join(words, "word", "semi").withColumn(
        "counted", F.lit(True)
    )
    matched_sizes = sizes.join(words, "word", "semi").withColumn("sized", F.lit(True))
    return (
        words.join(matched_counts.join(ranks, "count", "left"), "word", "left")
        .join(matched_sizes, "word", "left")
        .withColumn("found", F.coalesce("counted", "sized", F.lit(False)))
        .select("word", "found", "count", "size", "count_rank")
    )


def compare_with_history(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return words only in ``counts`` (``new``) or only in ``history`` (``stale``), with counts."""
    stored = history.select(
        "word", F.col("count").alias("stored"), F.lit(True).alias("is_stored")
    )
    is_new = F.col("is_stored").isNull()
    return (
        counts.join(stored, "word", "full")
        .filter(is_new | F.col("count").isNull())
        .select(
            "word",
            F.when(is_new, "new").otherwise("stale").alias("status"),
            F.coalesce("count", "stored").alias("count"),
        )
    )


def growth_by_month(phrases: DataFrame, files: DataFrame) -> DataFrame:
    """Return word counts, new words and cumulative vocabulary size for each month with new text."""
    file_months = files.select(
        "file_id", F.trunc(utc_date("added_at"), "month").alias("month_start")
    )
    dated_phrases = with_file_columns(phrases, file_months.dropna(), how="inner")
    return (
        count_words(dated_phrases, "month_start", keep_empty=False)
        .withColumn(
            "first_month", F.min("month_start").over(Window.partitionBy("word"))
        )
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.count_if(F.col("month_start") == F.col("first_month")).alias("new_words"),
        )
        .withColumn(
            "vocabulary", F.sum("new_words").over(Window.orderBy("month_start"))
        )
    )


def find_trending_words(phrases: DataFrame, size: int = DEFAULT_TOP_SIZE) -> DataFrame:
    """Return the words with the highest day-over-day growth for each UTC date of ``msg_ts``.

    ``rise`` is ``(count + 1) / (previous_count + 1)``. Dates that follow a day without words have
    no baseline and are excluded.
    """
    dated_phrases = phrases.filter("msg_ts IS NOT NULL").withColumn(
        "msg_date", utc_date("msg_ts")
    )
    previous_day_window = Window.orderBy(F.unix_date("msg_date")).rangeBetween(-1, -1)
    previous_count = F.sum("count").over(previous_day_window.partitionBy("word"))
    daily_growth = (
        count_words(dated_phrases, "msg_date", keep_empty=False)
        .withColumn("previous_count", F.coalesce(previous_count, F.lit(0)))
        .withColumn("rise", F.expr("(count + 1) / (previous_count + 1)"))
    )
    return (
        top_n_per_group(
            daily_growth, size, [F.desc("rise"), F.asc("word")], ["msg_date"]
        )
        .withColumn("is_comparable", F.count("*").over(previous_day_window) > 0)
        .filter("is_comparable")
        .select("msg_date", "place", "word", "count", "previous_count", "rise")
    )
