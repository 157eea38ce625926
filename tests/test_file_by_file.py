"""Test that per-file aggregations shuffle a small file's lines once, not one row per word."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linetally.operators import keywords
from linetally.operators.counting import count_words
from linetally.plans import all_queries
from linetally.plans.inputs import corpus_phrases
from linetally.scaling import joins, portions
from linetally.settings import default_settings
from tests.support.frames import get_executed_plan, sorted_rows, get_plan_with_stats
from tests.support.statements import assert_matches_reference_sql
from tests.support.tables import generate_line, generate_edge_case_rows, write_tables

QUERIES = ["file_keywords", "file_stats", "top_words_per_file"]
LINE_COUNT = 3000
LONG_FILE_ID = -1


@pytest.fixture(scope="module")
def wordy_tables(tmp_path_factory):
    """Write 300 interleaved 10-line files from a 300-word vocabulary, with few repeats per file."""
    rng = random.Random(1)
    words = [f"w{n}" for n in range(300)]
    lines = [(n % 300, n, " ".join(rng.sample(words, 10))) for n in range(LINE_COUNT)]
    return write_tables(tmp_path_factory.mktemp("wordy"), {"corpus_lines": lines})


@pytest.fixture(scope="module", params=[3, 300], ids=["few null ids", "many null ids"])
def odd_tables(request, tmp_path_factory):
    """Write small and large files with duplicate rows and null file IDs, line numbers and text."""
    # All lines are synthetic test data.
    rng = random.Random(2)
    rows_by_table = generate_edge_case_rows()
    lines = [
        *rows_by_table["corpus_lines"],
        *[
            (100 + n % 150, rng.choice([n, 0, None]), generate_line(rng))
            for n in range(900)
        ],
        *[(None, n, generate_line(rng)) for n in range(request.param)],
        *[(12, 1, "<ADA>\t<3%>"), (13, 1, " "), (14, 1, "")],
    ]
    files = [
        *rows_by_table["corpus_files"],
        *[(100, "twice", None, None), (None, "no id", None, None)] * 2,
    ]
    tables = {"corpus_lines": lines + lines[::7], "corpus_files": files}
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture
def keyword_steps(monkeypatch):
    """Capture the DataFrames that keyword extraction materializes: the counts, then the result."""
    captured_dfs, original_save = [], keywords.saved

    def capture_and_save(df):
        captured_dfs.append(df)
        return original_save(df)

    monkeypatch.setattr(keywords, "saved", capture_and_save)
    return captured_dfs


def count_shuffled_rows(df):
    df.collect()
    stage_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)\)", get_plan_with_stats(df)
    )
    assert stage_row_counts
    return sum(map(float, stage_row_counts))


@pytest.mark.parametrize("name", QUERIES)
def test_multi_chunk_input_matches_reference_sql(spark, untidy_tables, name):
    with default_settings(spark, {portions.PORTION_SETTING: "2000"}):
        assert_matches_reference_sql(spark, all_queries()[name], untidy_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_results_are_independent_of_chunk_size(spark, odd_tables, name):
    query = all_queries()[name]
    expected = sorted_rows(query(spark, odd_tables))
    with default_settings(spark, {portions.PORTION_SETTING: "6000"}):
        assert sorted_rows(query(spark, odd_tables)) == expected
    assert expected[0][0] is None


def test_small_files_are_aggregated_once_on_hash_collision_with_large_file(
    spark, odd_tables, monkeypatch
):
    def count_phrases(df):
        return df.groupBy("file_id").count()

    monkeypatch.setattr(portions, "_FILE_HASHES", 16)
    phrases_df = corpus_phrases(spark, odd_tables)
    with default_settings(spark, {portions.PORTION_SETTING: "6000"}):
        counts_df = portions.aggregate_per_file(phrases_df, "phrase", count_phrases)
    assert "Union" in get_executed_plan(counts_df)
    assert sorted_rows(counts_df) == sorted_rows(count_phrases(phrases_df))


def test_file_with_few_long_lines_spans_multiple_partitions(
    spark, tmp_path, tiny_portions
):
    def count_words_with_partition_id(df):
        return count_words(df, "file_id").withColumn("task", F.spark_partition_id())

    lines = [
        (LONG_FILE_ID, n, " ".join(f"w{n}x{k}" for k in range(2000))) for n in range(5)
    ]
    lines += [(n % 100, n, f"a{n} b{n} c{n}") for n in range(1000)]
    phrases_df = corpus_phrases(spark, write_tables(tmp_path, {"corpus_lines": lines}))
    words_pdf = portions.aggregate_per_file(
        phrases_df, "phrase", count_words_with_partition_id
    ).toPandas()
    partitions_per_file = words_pdf.groupby("file_id")["task"].nunique()
    assert partitions_per_file.pop(LONG_FILE_ID) > 3
    assert set(partitions_per_file) == {1}


@pytest.mark.parametrize("text", ["''", "string(NULL)"])
def test_file_with_many_empty_or_null_lines_does_not_skew_partitions(
    spark, tiny_portions, text
):
    def select_partition_id(df):
        return df.select(F.spark_partition_id().alias("task"))

    lines_df = spark.range(0, 8000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) file_id", f"{text} line"
    )
    partition_ids = portions.aggregate_per_file(
        lines_df, "line", select_partition_id
    ).toPandas()["task"]
    assert len(partition_ids) == 8000
    assert partition_ids.value_counts().max() < 1000


def test_keyword_counting_shuffles_lines_once(
    spark, wordy_tables, tiny_portions, keyword_steps
):
    assert_matches_reference_sql(spark, all_queries()["file_keywords"], wordy_tables)
    assert count_shuffled_rows(keyword_steps[0]) == LINE_COUNT


def test_large_vocabulary_does_not_shuffle_common_word_counts(
    spark, tmp_path, tiny_portions, keyword_steps
):
    common_words = " ".join(f"w{n}" for n in range(50))
    lines = [(n, 1, f"{common_words} own{n}") for n in range(LINE_COUNT)]
    data_dir = write_tables(tmp_path, {"corpus_lines": lines})
    with default_settings(spark, {joins.BROADCAST_SETTING: "20000"}):
        assert_matches_reference_sql(spark, all_queries()["file_keywords"], data_dir)
    assert count_shuffled_rows(keyword_steps[1]) < 10 * LINE_COUNT


def test_edge_case_keywords_are_unchanged_above_broadcast_threshold(
    spark, odd_tables, keyword_steps
):
    query = all_queries()["file_keywords"]
    expected = sorted_rows(query(spark, odd_tables))
    with default_settings(spark, {joins.BROADCAST_SETTING: "1000"}):
        assert sorted_rows(query(spark, odd_tables)) == expected
    assert "SortMergeJoin" in get_executed_plan(keyword_steps[-1])


def test_file_stats_shuffles_at_most_lines_plus_one_row_per_file(
    spark, wordy_tables, tiny_portions
):
    assert (
        count_shuffled_rows(all_queries()["file_stats"](spark, wordy_tables))
        <= LINE_COUNT + 300
    )


def test_file_stats_counts_markup_lines_without_shuffling_text(
    spark, tmp_path, tiny_portions
):
    lines = [(n % 300, n, f"<{n}{' aside' * 200}>") for n in range(LINE_COUNT)]
    stats_df = all_queries()["file_stats"](
        spark, write_tables(tmp_path, {"corpus_lines": lines})
    )
    assert sorted_rows(stats_df) == [(n, None, 10, 0, 0, 0, None) for n in range(300)]
    assert "KiB" in get_plan_with_stats(stats_df) and "MiB" not in get_plan_with_stats(
        stats_df
    )


def test_top_words_per_file_shuffles_lines_once(spark, wordy_tables, tiny_portions):
    assert (
        count_shuffled_rows(all_queries()["top_words_per_file"](spark, wordy_tables))
        == LINE_COUNT
    )
