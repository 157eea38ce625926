"""Tests for SQL query results, store repair and the file feed. The corrupt data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrameWriter

from linetally import (
    Store,
    ask,
    lost_counts,
    read_answer,
    repair_store,
    start_file_feed,
    write_answer,
)
from linetally.cli import main
from linetally.settings import default_settings
from linetally.sources.keyed_table import KeyedTable
from linetally.sources.store import COUNT_SCHEMA
from tests.support.frames import (
    collect_as_dict,
    create_df,
    sorted_rows,
    collect_store_tables,
)

REPAIRED_TABLES = (
    {"": 0, "a 😀": 4, "Sound": 5},
    {"": 0, "sound": 5, "zero": 4, "null": 4, "uncounted": 9, "unsized": 7, "minus": 5},
    {"": 2, "sound": 2**31 - 1, "unsized": 1},
)
UNRECOVERABLE_COUNTS = {"zero": 0, "null": None, "uncounted": None, "minus": -3}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    phrase_sizes = [("", None), ("a 😀", 3), ("Sound", 5)]
    word_sizes = [("", 1), ("sound", 5), ("zero", None), ("null", 4), ("uncounted", 9)]
    word_counts = [
        *REPAIRED_TABLES[2].items(),
        ("zero", 0),
        ("null", None),
        ("minus", -3),
    ]
    corrupt_store = Store.at(spark, str(tmp_path / "store"))
    corrupt_store.phrase_sizes.insert(
        create_df(spark, phrase_sizes, "phrase string, size int")
    )
    corrupt_store.word_sizes.insert(
        create_df(spark, word_sizes, "word string, size int")
    )
    corrupt_store.word_counts.insert(create_df(spark, word_counts, COUNT_SCHEMA))
    return corrupt_store


@pytest.fixture
def watched(tmp_path) -> Path:
    folder = tmp_path / "watched"
    folder.mkdir()
    (folder / "a.txt").write_bytes("\ufeff one \r\n\r<two>\n".encode())
    (folder / "_hidden.txt").write_text("never")
    (folder / "mark.txt").write_bytes("\ufeff".encode())
    return folder


def list_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


def test_repair_restores_sizes_and_is_idempotent(store, tmp_path):
    assert main(["repair", "--store", str(tmp_path / "store")]) == 0
    assert (
        collect_store_tables(store),
        collect_as_dict(lost_counts(store).read()),
    ) == (REPAIRED_TABLES, UNRECOVERABLE_COUNTS)
    files_before = list_files(tmp_path)
    repair_store(store)
    assert list_files(tmp_path) == files_before


@pytest.mark.parametrize("name", ["word_sizes", "word_counts_lost", "word_counts"])
def test_interrupted_repair_completes_on_retry(store, name):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        if Path(table.path).name == name:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        repair_store(store)
    repair_store(store)
    assert (
        collect_store_tables(store),
        collect_as_dict(lost_counts(store).read()),
    ) == (REPAIRED_TABLES, UNRECOVERABLE_COUNTS)


def test_repair_removes_recounted_word_from_lost_counts(spark, store):
    repair_store(store)
    store.word_counts.accumulate(create_df(spark, [("minus", 2)], COUNT_SCHEMA))
    repair_store(store)
    assert collect_as_dict(store.word_counts.read()) == REPAIRED_TABLES[2] | {
        "minus": 2
    }
    assert collect_as_dict(lost_counts(store).read()) == {
        "zero": 0,
        "null": None,
        "uncounted": None,
    }


def test_query_result_preserves_order_across_partitions_and_files(
    spark, store, tmp_path
):
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with default_settings(spark, small_files_conf):
        write_answer(
            store, "SELECT id FROM range(200) ORDER BY id DESC;", str(tmp_path / "out")
        )
    assert len(list(tmp_path.glob("out/part-*"))) > 20
    result_df = read_answer(spark, str(tmp_path / "out"))
    assert sorted_rows(result_df) == [
        (row_number, 200 - row_number) for row_number in range(1, 201)
    ]


def test_query_result_can_have_duplicate_column_names_or_be_empty(
    spark, store, tmp_path
):
    statement = """
        WITH long AS (SELECT * FROM wordsize WHERE SIZE = {})
        SELECT *, size * count FROM long JOIN WORDCOUNT c ON long.word = c.word -- a remark"""
    write_answer(store, statement.format(5), str(tmp_path / "one"))
    result_df = read_answer(spark, str(tmp_path / "one"))
    assert result_df.columns[:5] == ["place", "word", "size", "word_", "count"]
    assert sorted_rows(result_df) == [
        (1, "sound", 5, "sound", 2**31 - 1, 5 * (2**31 - 1))
    ]
    write_answer(store, statement.format(99), str(tmp_path / "none"))
    assert sorted_rows(read_answer(spark, str(tmp_path / "none"))) == []


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT nothing FROM WordCount",
        "INSERT INTO WordCount VALUES ('new', 1)",
        "INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1",
        "DROP VIEW WordCount",
        "",
    ],
)
def test_invalid_or_non_query_statement_fails_without_side_effects(
    store, tmp_path, statement
):
    path = str(tmp_path / "store")
    files_before = list_files(tmp_path)
    with pytest.raises(AnalysisException):
        ask(store, statement.format(path))
    assert (
        main(
            ["sql", "--store", path, "--output", f"{path}-out", statement.format(path)]
        )
        == 1
    )
    assert list_files(tmp_path) == files_before


def test_feed_sends_each_file_exactly_once_across_crashes_and_restarts(topic, watched):
    def run_feed() -> None:
        start_file_feed(str(watched), topic.broker, topic.options).awaitTermination()

    def add_segment_then_fail(*args, original_add_segment=topic.broker.add_segment):
        original_add_segment(*args)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topic.broker, "add_segment", add_segment_then_fail)
        run_feed()
    for name in ("same.txt", "again.txt"):
        (watched / name).write_bytes((watched / "a.txt").read_bytes())
        run_feed()
    records_df = topic.broker.records()
    expected = sorted(
        [(None, b""), (None, b" one "), (None, b"<two>")] * 3, key=lambda r: r[1]
    )
    assert sorted_rows(records_df.select("msg_key", "msg_value")) == expected
    assert records_df.select("msg_partition", "msg_offset").distinct().count() == 9


def test_feed_writes_lines_to_kafka_sink(spark, watched, tmp_path, monkeypatch):
    save_calls = []

    def record_save(writer, **options):
        save_calls.append(
            (sorted(row.value.decode() for row in writer._df.collect()), options)
        )

    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    command = [
        "feed",
        "--files-path",
        str(watched),
        "--kafka",
        "broker:9092",
        "--topic",
        "t",
    ]
    for _ in range(2):
        assert (
            main(
                [*command, "--checkpoint", str(tmp_path / "sent"), "--until-caught-up"]
            )
            == 0
        )
    sink_options = {"kafka.bootstrap.servers": "broker:9092", "topic": "t"}
    assert save_calls == [
        (["", " one ", "<two>"], {"format": "kafka", "mode": "append", **sink_options})
    ]
