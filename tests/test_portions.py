"""Tests that a larger corpus increases partition count rather than partition size."""

import math
import re

import pytest

from linetally.operators.counting import count_words, count_words_and_lines, to_phrases
from linetally.operators.keywords import extract_keywords_per_file
from tests.support.frames import get_executed_plan, sorted_rows


@pytest.fixture
def lines(spark, tmp_path, tiny_portions):
    """Return a corpus of 60 files, each with a file-specific word in all 100 of its lines.

    The data is stored in one row group and is over 20 times the target partition size.
    """
    line_expr = "concat('the own', id % 60, ' ', md5(string(id))) AS line"
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "id % 60 AS file_id", "id AS line_no", line_expr
    )
    df.write.parquet(str(tmp_path / "lines"))
    return spark.read.parquet(str(tmp_path / "lines"))


def test_per_file_word_counts_repartition_by_input_size(lines):
    for counts_df in (
        count_words(to_phrases(lines), "file_id"),
        count_words_and_lines(lines, "file_id"),
    ):
        (num_partitions,) = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(counts_df)
        )
        assert int(num_partitions) > 20
    assert "REPARTITION" not in get_executed_plan(count_words(to_phrases(lines)))


def test_keyword_ranking_uses_small_partitions_and_restores_config(spark, lines):
    original_conf = spark.conf.getAll
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "keywords")
    try:
        keywords = sorted_rows(extract_keywords_per_file(to_phrases(lines), size=1))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert keywords == [
        (n, 1, f"own{n}", 100, pytest.approx(100 * math.log(60))) for n in range(60)
    ]
    assert spark.conf.getAll == original_conf
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("keywords"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numCompletedTasks for stage in stages) > 20
