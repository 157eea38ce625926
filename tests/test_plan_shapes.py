"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from linetally.operators import spelling
from linetally.operators.catalogue import with_genre
from linetally.plans import all_queries
from linetally.settings import default_settings
from tests.support.frames import get_executed_plan


@pytest.fixture
def plan(spark, untidy_tables):
    return lambda name: get_executed_plan(all_queries()[name](spark, untidy_tables))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("filter_lines", 0),
        ("split_words", 0),
        ("parse_topic_records", 0),
        ("read_file_lines", 0),
        ("top_common_words", 0),
        ("phrase_sizes", 1),
        ("word_counts", 1),
        ("top_words_per_file", 2),
    ],
)
def test_core_queries_avoid_python_udfs_and_extra_shuffles(plan, name, shuffles):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == shuffles
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_word_counts_uses_column_pruning_pushdown_and_partial_aggregation(plan):
    plan_text = plan("word_counts")
    assert "ReadSchema: struct<line:string>" in plan_text
    assert "PushedFilters: [IsNotNull(line), Not(EqualTo(line,))" in plan_text
    assert "partial_count" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "word_counts",
        "file_stats",
        "genre_year_stats",
        "speaker_stats",
        "trending_words",
    ],
)
def test_text_is_tokenized_once(plan, name):
    assert plan(name).count("regexp_extract_all") == 1


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_longest_phrases")
    assert "row_number(), 5, Partial" in plan("top_words_per_file")
    assert "dense_rank(amount" in plan("top_lists_per_language")


@pytest.mark.parametrize(
    "name",
    [
        "genre_year_stats",
        "top_words_without_stop_words",
        "rank_frequency_fit",
        "vocabulary_growth",
        "approx_vocabulary_size",
        "approx_phrase_size_quantiles",
    ],
)
def test_large_catalogue_join_scans_text_once(plan, tiny_broadcasts, name):
    plan_text = plan(name)
    assert "SortMergeJoin" in plan_text
    assert len(re.findall(r"ReadSchema: struct<.*\bline:string", plan_text)) == 1


def test_phrase_sizes_are_aggregated_before_shuffle(plan, tiny_broadcasts):
    plan_above_scan = plan("approx_phrase_size_quantiles").partition("line:string")[0]
    assert "partial_count" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_genre_join_avoids_skew_for_large_file_of_identical_lines(
    spark, tiny_broadcasts
):
    lines_df = spark.range(0, 30_000, 1, 60).selectExpr(
        "IF(id % 9 > 0, 1, id) file_id", "'a' line"
    )
    files_df = spark.range(100).selectExpr("id AS file_id", "'comedy' AS genre")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            with_genre(lines_df, files_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 15_000


def test_variant_edges_of_same_word_length_span_multiple_partitions(spark, monkeypatch):
    partition_counts = []
    original_components = spelling.connected_components

    def record_partition_count(edges_df):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return original_components(edges_df.limit(0))

    monkeypatch.setattr(spelling, "connected_components", record_partition_count)
    counts_df = spark.range(10**6, 10**6 + 20_000).selectExpr(
        "string(id) AS word", "1L AS count"
    )
    size_keys = ["advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"]
    with default_settings(
        spark, {f"spark.sql.adaptive.{key}": "16k" for key in size_keys}
    ):
        spelling.group_variants(counts_df)
    assert partition_counts[0] > 3
