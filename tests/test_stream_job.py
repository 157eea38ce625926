"""Tests for the streaming job's running totals, restarts and crash recovery."""

import signal
from dataclasses import replace

import pytest
from pyspark.sql.streaming import StreamingQuery

from linetally import Store, StreamOptions, start_text_job
from linetally.cli import main
from linetally.plans import drills
from linetally.sources.store import COUNT_SCHEMA
from linetally.sources.tables import load
from linetally.streaming.replay import Replay, split_by_offset
from tests.support import model
from tests.support.frames import collect_as_dict, create_df, collect_store_tables
from tests.support.topic import make_record

LINES = ["<ADA>\t<3%>", "\tThe tide, the tide (gray)", "", None, " ", "two\nlines\r"]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, str(tmp_path / "store"))


@pytest.fixture
def job(topic, store):
    return lambda _, options: start_text_job(topic.broker, store, options)


def test_running_job_updates_tables_after_each_batch(topic, store):
    query = start_text_job(
        topic.broker, store, StreamOptions(topic.options.checkpoint, 100)
    )
    try:
        sent_lines = []
        for lines in [["<only markup>"], LINES, LINES, [], ["a new word"]]:
            topic.send_lines(lines)
            query.processAllAvailable()
            sent_lines += lines
            assert collect_store_tables(store) == model.build_store_tables(sent_lines)
    finally:
        query.stop()


@pytest.mark.parametrize("table", ["word_sizes", "word_counts"])
def test_failed_batch_is_applied_exactly_once_after_restart(topic, store, job, table):
    topic.send_lines(["a b a"])
    topic.catch_up(job)
    topic.send_lines(["b c"])
    topic.crash_and_catch_up(job, getattr(store, table))
    assert collect_store_tables(store) == model.build_store_tables(["a b a", "b c"])


def test_counts_are_added_to_existing_totals_exactly_once(spark, topic, store, job):
    store.word_counts.insert(
        create_df(spark, [("a", 10), ("b", None), ("old", None)], COUNT_SCHEMA)
    )
    for lines in (["a b new"], ["a"]):
        topic.send_lines(lines)
        topic.catch_up(job)
    assert collect_as_dict(store.word_counts.read()) == {
        "a": 12,
        "b": 1,
        "new": 1,
        "old": None,
    }


def test_batches_from_new_checkpoint_are_not_treated_as_duplicates(topic, store, job):
    topic.send(make_record(0, "a"), make_record(0, "a b", topic="other"))
    topic.catch_up(job)
    new_options = replace(topic.options, checkpoint=f"{topic.options.checkpoint}-other")
    start_text_job(topic.broker, store, new_options, "other").awaitTermination()
    assert collect_as_dict(store.word_counts.read()) == {"a": 2, "b": 1}


def test_backlog_is_skipped_only_on_first_start(topic, store):
    def start_job(_, options):
        return start_text_job(topic.broker, store, options, skip_backlog=True)

    topic.send(make_record(5, "backlog"))
    topic.catch_up(start_job)
    topic.send(
        make_record(5, "backlog"),
        make_record(6, "meanwhile"),
        make_record(0, "fresh", partition=1),
    )
    topic.catch_up(start_job)
    assert collect_as_dict(store.word_counts.read()) == {"meanwhile": 1, "fresh": 1}


def test_stream_command_exits_cleanly_on_sigint(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda *_, **__: signal.raise_signal(signal.SIGINT),
    )
    assert (
        main(["stream", "--store", str(tmp_path), "--topic-folder", topic.broker.path])
        == 0
    )
    assert not spark.streams.active


def test_invalid_arguments_are_rejected_before_query_starts(spark, topic, store):
    with pytest.raises(ValueError, match="topic"):
        start_text_job(topic.broker, store, topic.options, topic="")
    for checkpoint, trigger_interval in [("", 1000), ("here", None), ("here", 0)]:
        with pytest.raises(ValueError):
            StreamOptions(checkpoint, trigger_interval)
    assert not spark.streams.active


def test_replay_delivers_all_rows_in_offset_order(spark, untidy_tables, tmp_path):
    archive_df = load(spark, untidy_tables, "topic_records")
    replay = Replay(split_by_offset(archive_df), str(tmp_path / "replay"))
    cumulative_counts = []
    for _ in replay.arrivals():
        offsets = [row.msg_offset for row in replay.broker.records().collect()]
        assert (
            len(offsets)
            == archive_df.filter(archive_df["msg_offset"] <= max(offsets)).count()
        )
        cumulative_counts.append(len(offsets))
    assert len(cumulative_counts) == 3 and cumulative_counts[-1] == archive_df.count()


def test_batch_without_phrases_writes_nothing(topic, store, job):
    topic.send_lines(["<only markup>", "", None])
    topic.catch_up(job)
    assert [table.version() for table in vars(store).values()] == [0, 0, 0]


def test_batch_reads_source_once(topic, store):
    topic.send_lines(["a b", "c", "a b"])
    query = start_text_job(topic.broker, store, topic.options)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


@pytest.mark.parametrize(
    "drill", [drills.batch_job_over_stored_tables, drills.stream_job_restart]
)
def test_recovery_drill_fails_if_no_fault_is_injected(
    spark, untidy_tables, monkeypatch, drill
):
    monkeypatch.setattr(drills, "_with_failing_counts", lambda store: store)
    with pytest.raises(RuntimeError, match="proves nothing"):
        drill(spark, untidy_tables)
