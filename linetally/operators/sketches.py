"""Fixed-size sketches for text whose vocabulary is too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import split_phrase, utf16_length

# HyperLogLog with 2**14 registers: a standard error of 0.8% in at most 16 kB.
_HLL_PRECISION = 14
# A frequent-items sketch of this size has an error of at most 0.022% of all occurrences.
MAX_TRACKED_WORDS = 12_000
_SKETCH_ERROR = 3.5 / 16_384
# Pre-merge the per-task sketches in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null strings of a column into a HyperLogLog sketch."""
    # Hash first: the sketch skips empty strings, which are valid words and phrases here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def estimate_vocabulary(phrases: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct phrases and words, with the exact word count, per group and overall.

    ``level`` is the name of the group column, or ``all`` for the grand total.
    """
    words = F.posexplode_outer(split_phrase("phrase")).alias("position", "word")
    phrase_once = F.when(F.zeroifnull("position") == 0, F.col("phrase"))
    sketches = (
        phrases.select(group_col, _merge_group(), "phrase")
        .select("*", words)
        .select(
            group_col,
            "merge_group",
            phrase_once.alias("phrase"),
            F.lower("word").alias("word"),
        )
        .groupBy(group_col, "merge_group")
        .agg(
            distinct_sketch("phrase").alias("phrases"),
            distinct_sketch("word").alias("words"),
            F.count("word").alias("word_count"),
        )
    )
    # A rollup of empty input has no grand total row. This zero-count placeholder guarantees one.
    placeholder = phrases.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("word_count")
    )
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup(group_col)
        .agg(
            F.when(F.grouping(group_col) == 1, "all")
            .otherwise(group_col)
            .alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("phrases", True)).alias(
                "distinct_phrases"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("words", True)).alias(
                "distinct_words"
            ),
            F.sum("word_count").alias("word_count"),
        )
        .filter("distinct_phrases > 0 OR level = 'all'")
        .select("level", group_col, "distinct_phrases", "distinct_words", "word_count")
    )


def count_sizes(phrases: DataFrame, group_col: str) -> DataFrame:
    """Return each group's histogram of phrase lengths as ``(group_col, size, count)``."""
    return phrases.groupBy(group_col, utf16_length("phrase").alias("size")).count()


def size_quantiles(
    size_counts: DataFrame,
    group_col: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Return phrase length percentiles as ``(group_col, pct, size, processed_lines)``.

    ``size`` is the smallest length that ``pct`` percent of phrases do not exceed. Phrase lengths
    have low cardinality, so their histogram is as compact as a quantile sketch and is exact.
    """
    group_window = Window.partitionBy(group_col)
    return (
        size_counts.groupBy(group_col, "size")
        .agg(F.sum("count").alias("count"))
        .withColumn("so_far", F.sum("count").over(group_window.orderBy("size")))
        .withColumn("phrases", F.sum("count").over(group_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("100 * so_far >= pct * phrases")
        .groupBy(group_col, "pct")
        .agg(F.min("size").alias("size"), F.max("phrases").alias("processed_lines"))
    )


def build_frequency_sketch(words: DataFrame, *groups: str) -> DataFrame:
    """Build a frequent-items sketch per non-empty group: ``(*groups, sketch, total_words)``."""
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), F.lit(MAX_TRACKED_WORDS)
    )
    return (
        words.select(*groups, _merge_group(), "word")
        .groupBy(*groups, "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_words"))
        # Spark fails when merging zero sketches. With a constant key, empty input yields no rows.
        .groupBy(*groups, F.lit("all").alias("key"))
        .agg(
            merge_frequencies("sketch").alias("sketch"),
            F.sum("total_words").alias("total_words"),
        )
        .drop("key")
    )


def merge_frequencies(sketch: str) -> Column:
    """Aggregate frequent-items sketches into one sketch with the same error bound."""
    return F.call_function(
        "approx_top_k_combine", F.col(sketch), F.lit(MAX_TRACKED_WORDS)
    )


def find_frequent_words(sketch_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the heavy hitters as ``(word, estimate, total_words)``.

    Includes every word with at least ``min_share`` of all occurrences, and none below half of that.
    """
    if min_share < 4 * _SKETCH_ERROR:
        raise ValueError(
            f"the sketch cannot tell shares below {4 * _SKETCH_ERROR:.5f} apart"
        )
    return _explode_tracked_words(sketch_df).filter(
        F.col("estimate") >= 0.75 * min_share * F.col("total_words")
    )


def estimate_counts(sketch_df: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``(word, estimate, total_words)`` for the given words from a one-row ``sketch_df``.

    Words too rare to be tracked are estimated as 0, with an error below 0.05% of ``total_words``.
    """
    total = sketch_df.agg(F.zeroifnull(F.sum("total_words"))).scalar()
    return words.join(_explode_tracked_words(sketch_df), "word", "left").select(
        "word", F.zeroifnull("estimate").alias("estimate"), total.alias("total_words")
    )


def _explode_tracked_words(sketch_df: DataFrame) -> DataFrame:
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_TRACKED_WORDS)
    )
    return sketch_df.select(F.inline(top_k).alias("word", "estimate"), "total_words")


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
