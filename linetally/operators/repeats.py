"""Detect duplicate phrases, such as refrains and stock lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import utf16_length


def find_duplicate_phrases(phrases: DataFrame) -> DataFrame:
    """Return non-empty duplicate phrases with their occurrence count, file count and first location."""
    return (
        phrases.filter(F.col("phrase") != "")
        .groupBy("phrase", "file_id")
        .agg(F.count("*").alias("occurrences"), F.min("line_no").alias("line_no"))
        .groupBy("phrase")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
            F.min_by("line_no", "file_id").alias("first_line_no"),
        )
        .filter("occurrences > 1")
        .select(
            "phrase",
            utf16_length("phrase").alias("size"),
            "occurrences",
            "file_count",
            "first_file_id",
            "first_line_no",
        )
    )
