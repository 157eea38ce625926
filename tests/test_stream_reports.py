"""Tests for the remaining streaming jobs, each with restarts between batches and a mid-batch crash."""

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from linetally.plans.stream_reports import stream_per_batch_top_lists
from linetally.sources.text_files import watch_folder
from linetally.streaming import redelivery
from linetally.streaming.changelog import ChangelogCounts
from linetally.streaming.folder_counts import FolderWordCounts
from linetally.streaming.hourly_counters import HourlyCounters
from linetally.streaming.redelivery import DeduplicatedWordCounts
from linetally.streaming.sessions import SenderSessions
from linetally.streaming.top_lists import BatchTopLists, HourlyTopLists, RunningTopLists
from linetally.streaming.watching import NewWords, WatchWordWindows
from tests.support import model
from tests.support.frames import (
    collect_as_dict,
    create_df,
    get_executed_plan,
    sorted_rows,
    get_plan_with_stats,
    create_words_df,
)
from tests.support.tables import write_tables
from tests.support.topic import minute_of, make_record


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "job")


def test_running_top_lists_use_cumulative_counts(spark, topic, path):
    job = RunningTopLists(spark, path, size=1)
    sent_lines = []
    for lines in [["a a a b b", "a a a b b"], ["b, longest"], ["b b"]]:
        topic.send_lines(lines)
        topic.crash_and_catch_up(job.start, job.lists)
        sent_lines += lines
        assert sorted_rows(job.lists.read()) == model.build_top_lists(sent_lines, 1)


def test_late_record_updates_its_event_time_hour(spark, topic, path):
    job = HourlyTopLists(spark, path, size=1)
    topic.send(
        make_record(0, "a a b", 59),
        make_record(1, "c", 3000),
        make_record(2, "untimed", None),
    )
    topic.catch_up(job.start)
    topic.send(make_record(3, "b b", 0))
    topic.crash_and_catch_up(job.start, job.lists)
    common_words_df = job.lists.read().filter("section = 'common_words'")
    expected = [(0, "b", 3), (3000, "c", 1)]
    assert (
        sorted_rows(
            common_words_df.selectExpr(minute_of("hour_start"), "item", "amount")
        )
        == expected
    )


def test_top_lists_are_computed_per_batch(spark, topic, path):
    job = BatchTopLists(spark, path, size=2)
    expected = []
    for batch_id, lines in enumerate([["a a b", "a long phrase"], ["b c c", "<x>"]]):
        topic.send_lines(lines)
        topic.crash_and_catch_up(job.start, job.lists)
        expected += [(batch_id, *row) for row in model.build_top_lists(lines, 2)]
    assert sorted_rows(job.lists.read().drop("stream_id")) == expected


def test_batch_top_list_keys_are_unique_across_checkpoints(spark, topic, path):
    job = BatchTopLists(spark, path, size=1)
    topic.send_lines(["a"])
    for name in ("first", "second"):
        topic.options = replace(topic.options, checkpoint=f"{path}/{name}")
        topic.catch_up(job.start)
    keys = sorted_rows(job.lists.read().select(*job.lists.keys))
    assert len(keys) == len(set(keys)) == 6


def test_live_replay_produces_top_lists_per_batch(spark, tmp_path):
    batches = [["a a b", "a long phrase"], ["b c c", "<x>"], ["last", "last words"]]
    lines = [line for batch in batches for line in batch]
    data_dir = write_tables(
        tmp_path,
        {
            "topic_records": [
                make_record(*offset_and_line) for offset_and_line in enumerate(lines)
            ]
        },
    )
    top_lists_df = stream_per_batch_top_lists(spark, data_dir).drop("stream_id")
    assert sorted_rows(top_lists_df) == [
        (batch_id, *row)
        for batch_id, batch in enumerate(batches)
        for row in model.build_top_lists(batch, 5)
    ]


def test_counting_job_recovers_from_crash_after_changelog_write(
    spark, topic, path, monkeypatch
):
    job = ChangelogCounts(spark, path)
    write_parquet = DataFrameWriter.parquet

    def write_then_fail(*args, **kwargs):
        write_parquet(*args, **kwargs)
        raise OSError("made-up crash")

    for lines in (["a b"], ["a"]):
        topic.send_lines(lines)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_then_fail)
            topic.catch_up(job.start_counting)
        topic.catch_up(job.start_counting)
    job.start_storing(
        replace(topic.options, checkpoint=f"{path}/storing")
    ).awaitTermination()
    assert collect_as_dict(job.counts.read().drop("topic")) == {"a": 2, "b": 1}


def test_old_redelivery_shuffles_only_matching_block_bitmasks(spark, path):
    job = DeduplicatedWordCounts(spark, path)
    for mask in (1, 2):
        blocks_df = spark.range(5000).selectExpr(
            "0 msg_partition", "id block", f"{mask} mask"
        )
        job.seen.accumulate(blocks_df)
    masks_df = job.masks_of(
        create_df(spark, [(0, 3), (0, 4999)], "msg_partition int, block bigint")
    )
    assert sorted_rows(masks_df) == [(0, 3, 3), (0, 4999, 3)]
    assert (
        max(
            map(
                int,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=(\d+)\)",
                    get_plan_with_stats(masks_df),
                ),
            )
        )
        <= 4
    )


def test_changelog_jobs_resume_independently(spark, topic, path):
    job = ChangelogCounts(spark, path)

    def start_storing(_, options):
        return job.start_storing(replace(options, checkpoint=f"{path}/storing"))

    topic.catch_up(start_storing)
    for lines in (["a b"], ["a"]):
        topic.send_lines(lines)
        topic.catch_up(job.start_counting)
    changelog_df = spark.read.parquet(job.changelog)
    assert sorted_rows(changelog_df.drop("topic")) == [("a", 1), ("a", 2), ("b", 1)]
    topic.crash_and_catch_up(start_storing, job.counts)

    changelog_df.filter("count = 1").write.mode("append").parquet(job.changelog)
    topic.catch_up(start_storing)
    assert collect_as_dict(job.counts.read().drop("topic")) == {"a": 2, "b": 1}


@pytest.mark.parametrize("table, ranges", [("counts", 64), ("seen", 1)])
def test_redelivered_records_are_deduplicated(
    spark, topic, path, monkeypatch, table, ranges
):
    monkeypatch.setattr(redelivery, "_MOST_RANGES", ranges)
    job = DeduplicatedWordCounts(spark, path)
    initial_records = [
        make_record(0, "a"),
        make_record(63, "a"),
        make_record(2**40, "b", None),
        make_record(0, "c", partition=1),
    ]
    topic.send(*initial_records, *initial_records)
    topic.catch_up(job.start)
    topic.send(*initial_records, make_record(1, "a"), make_record(64, "a"))
    topic.crash_and_catch_up(job.start, getattr(job, table))
    assert collect_as_dict(job.counts.read()) == {"a": 4, "b": 1, "c": 1}


def test_new_files_are_counted_once_regardless_of_modification_time(
    spark, topic, path, tmp_path
):
    job = FolderWordCounts(spark, path)
    input_dir = tmp_path / "watched"

    def start(_, options):
        return job.start(
            watch_folder(spark, str(input_dir), files_per_batch=1), options
        )

    (input_dir / "sub").mkdir(parents=True)
    (input_dir / "a.txt").write_bytes("\ufeffa a\rb".encode())
    topic.catch_up(start)
    (input_dir / "_hidden=1").write_bytes(b"unseen")
    (input_dir / "sub" / "a.txt").write_bytes(b"a")
    os.utime(input_dir / "sub" / "a.txt", (10**9, 10**9))
    topic.crash_and_catch_up(start, job.counts)
    assert sorted_rows(job.counts.read()) == [("a", 3, 2), ("b", 1, 1)]


def test_file_stream_uses_small_partitions_without_shuffling_paths(
    spark, topic, path, tmp_path, monkeypatch, tiny_portions
):
    job = FolderWordCounts(spark, path)
    input_dir = tmp_path / "watched"
    plans = []
    accumulate = job.counts.accumulate

    def capture_plan(counts_df, step):
        plans.append(get_executed_plan(counts_df))
        accumulate(counts_df, step)

    monkeypatch.setattr(job.counts, "accumulate", capture_plan)
    input_dir.mkdir()
    (input_dir / "long.txt").write_text("ebb tide\n" * 80_000)
    (input_dir / "short.txt").write_text("tide")
    topic.catch_up(
        lambda _, options: job.start(watch_folder(spark, str(input_dir)), options)
    )
    assert sorted_rows(job.counts.read()) == [("ebb", 80_000, 1), ("tide", 80_001, 2)]
    (num_partitions,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plans[0])
    assert int(num_partitions) >= 18
    assert not any(
        "path#" in plan_line
        for plan_line in plans[0].splitlines()
        if "Exchange" in plan_line
    )


@pytest.mark.parametrize("cut, table", [(2, "hours"), (5, "clocks")])
def test_lateness_is_independent_of_batch_boundaries(spark, topic, path, cut, table):
    job = HourlyCounters(spark, path)
    records = [
        make_record(0, "early", 0),
        make_record(1, "sets the clock", 130),
        make_record(2, "on the limit", 70),
        make_record(3, "late", 69),
        make_record(3, "late", 69),
        make_record(9000, "untimed", None),
        make_record(9001, "<markup>", 500),
        make_record(0, "own clock", 1, partition=1),
    ]
    topic.send(*records[:cut])
    topic.catch_up(job.start)
    topic.send(*records[cut:])
    topic.crash_and_catch_up(job.start, getattr(job, table))

    hourly_df = job.hours.read().selectExpr(
        minute_of("hour_start"), "* EXCEPT (hour_start)"
    )
    expected = [(0, 2, 0, 2, 3), (60, 1, 2, 1, 3), (120, 1, 0, 1, 3), (480, 1, 0, 0, 0)]
    assert sorted_rows(hourly_df) == expected
    quarantined_df = job.set_aside.read().select("msg_offset", "deliveries", "verdict")
    assert sorted_rows(quarantined_df) == [(3, 2, "late"), (9000, 1, "untimed")]


def test_watched_words_count_in_four_sliding_windows_regardless_of_lateness(
    spark, topic, path
):
    job = WatchWordWindows(create_words_df(spark, ["lamp", "unseen"]), path)
    topic.send(
        make_record(0, "Lamp, lamp oil", 15),
        make_record(1, "oil", 9000),
        make_record(2, "lamp", None),
    )
    topic.catch_up(job.start)
    topic.send(make_record(3, "lamp", 14.99))
    topic.crash_and_catch_up(job.start, job.counts)
    counts_df = job.counts.read().selectExpr(minute_of("window_start"), "count")
    assert collect_as_dict(counts_df) == {-45: 1, -30: 3, -15: 3, 0: 3, 15: 2}


def test_new_word_is_announced_once(spark, topic, path):
    job = NewWords(create_words_df(spark, ["known"]), path)
    topic.send(make_record(0, "fresh", 5))
    topic.catch_up(job.start)
    first_announcement = sorted_rows(job.announcements.read())
    topic.send(make_record(1, "known fresh", 2), make_record(2, "timeless", None))
    topic.crash_and_catch_up(job.start, job.announcements)

    announcements = sorted_rows(job.announcements.read())
    assert [word for word, _ in announcements] == ["fresh", "timeless"]
    assert announcements[:1] == first_announcement
    totals_df = job.totals.read().selectExpr(
        "word", "count", *map(minute_of, ["first_ts", "last_ts"])
    )
    assert sorted_rows(totals_df) == [("fresh", 2, 2, 5), ("timeless", 1, None, None)]


def test_late_record_merges_two_sessions(spark, topic, path):
    job = SenderSessions(spark, path)

    def collect_sessions():
        time_exprs = map(minute_of, ["first_ts", "last_ts"])
        counter_cols = ["row_count", "processed_lines", "word_count"]
        return sorted_rows(
            job.sessions.read().selectExpr("sender", *time_exprs, *counter_cols)
        )

    topic.send(
        *(make_record(n, "a b", n, "ann") for n in (0, 20, 31)),
        make_record(40, None, 5, "bo"),
    )
    topic.catch_up(job.start)
    assert [session[1] for session in collect_sessions()] == [0, 20, 31, 5]
    topic.send(
        make_record(41, "<x>", 10, "ann"),
        make_record(42, "no sender", 10),
        make_record(43, "c", 5, "bo"),
    )
    topic.crash_and_catch_up(job.start, job.sessions)
    assert collect_sessions() == [
        ("ann", 0, 20, 3, 2, 4),
        ("ann", 31, 31, 1, 1, 2),
        ("bo", 5, 5, 2, 1, 1),
    ]
