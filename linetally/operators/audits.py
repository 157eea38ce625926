"""Data quality checks for the input, the topic and the store. Run before relying on the counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import MARKUP_PREFIX, trimmed, utf16_length
from linetally.scaling.ordering import with_preceding_max
from linetally.sources.topics import PARTITION_KEY


def audit_line_filter(lines: DataFrame) -> DataFrame:
    """Summarize all lines by filter outcome as ``(verdict, kept, line_count, file_count)``.

    ``null``, ``empty`` and ``markup`` lines are dropped. ``blank`` and ``indented_markup`` lines
    pass the filter even though they are not meaningful text. All other lines are ``text``.
    """
    line = F.col("line")
    verdict = (
        F.when(line.isNull(), "null")
        .when(line == "", "empty")
        .when(line.startswith(MARKUP_PREFIX), "markup")
        .when(F.col("phrase") == "", "blank")
        .when(F.col("phrase").startswith(MARKUP_PREFIX), "indented_markup")
        .otherwise("text")
    )
    return (
        lines.withColumn("phrase", trimmed(line))
        .withColumn("verdict", verdict)
        .groupBy("verdict")
        .agg(
            (~F.col("verdict").isin("null", "empty", "markup")).alias("kept"),
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count redelivered, missing, null-valued and out-of-order records per topic partition.

    A record is late if a lower offset in its partition has a later timestamp; ``max_late_ms`` is
    the largest such difference.
    """
    deduplicated = records.groupBy(
        *PARTITION_KEY,
        "msg_offset",
        F.col("msg_value").isNull().alias("is_valueless"),
        F.unix_micros("msg_ts").alias("micros"),
    ).agg(F.count("*").alias("deliveries"))
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    record_count = F.count("*")
    return (
        with_preceding_max(
            deduplicated, PARTITION_KEY, "msg_offset", "micros", "latest_micros"
        )
        .withColumn("delay", F.col("latest_micros") - F.col("micros"))
        .groupBy(*PARTITION_KEY)
        .agg(
            record_count.alias("records"),
            (F.sum("deliveries") - record_count).alias("repeated_rows"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset + 1 - record_count).alias("missing_offsets"),
            F.count_if("is_valueless").alias("null_values"),
            F.expr("count_if(delay > 0)").alias("late_records"),
            F.expr("greatest(max(delay), 0) DIV 1000").alias("max_late_ms"),
        )
    )


def audit_tables(
    phrase_sizes: DataFrame, word_sizes: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return ``(problem, item, stored_value)`` for each inconsistency in a store's three tables."""

    def build_check(
        name: str, is_invalid: Column, item_col: str, value_col: str
    ) -> Column:
        return F.when(
            is_invalid,
            F.struct(
                F.lit(name).alias("problem"),
                F.col(item_col).alias("item"),
                F.col(value_col).cast("bigint").alias("stored_value"),
            ),
        )

    def apply_checks(df: DataFrame, *checks: Column) -> DataFrame:
        return df.select(F.inline(F.array_compact(F.array(*checks))))

    def has_size_mismatch(item_col: str) -> Column:
        return ~F.col("size").eqNullSafe(utf16_length(item_col))

    words = word_sizes.withColumn("sized", F.lit(True)).join(
        counts.withColumn("counted", F.lit(True)), "word", "full"
    )
    has_size = F.col("sized").isNotNull()
    has_count = F.col("counted").isNotNull()
    word_problems = apply_checks(
        words,
        build_check(
            "bad_count", has_count & (F.zeroifnull("count") < 1), "word", "count"
        ),
        build_check("count_without_size", ~has_size, "word", "count"),
        build_check("size_without_count", ~has_count, "word", "size"),
        build_check(
            "wrong_word_size", has_size & has_size_mismatch("word"), "word", "size"
        ),
    )
    phrase_problems = apply_checks(
        phrase_sizes,
        build_check("wrong_phrase_size", has_size_mismatch("phrase"), "phrase", "size"),
    )
    return word_problems.union(phrase_problems)
