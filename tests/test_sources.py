"""Tests for the file, inbox and topic sources, and for scratch storage of intermediate results."""

import gzip
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from linetally import KafkaBroker, TextFiles
from linetally.settings import default_settings
from linetally.sources import text_files
from linetally.sources.inbox import extract_file_id, unpack
from linetally.sources.scratch import (
    new_scratch_path,
    write_if_absent,
    get_checkpoint_dir,
)
from linetally.sources.tables import SCHEMAS
from linetally.sources.topics import RECORD_COLUMNS, from_kafka, parse_records
from tests.support import model
from tests.support.frames import create_df, sorted_rows
from tests.support.tables import START

FILE_NAME_EXPR = "substring_index(path, '/', -1)"
BODIES = {
    "mixed": "one\r\ntwo\rthree\n\nfive",
    "marked": "\ufeff\ufeffone\n\ufefftwo\n",
    "only-a-mark": "\ufeff",
    "no-line-ends": "a\x0bb\x0cc\u0085d\u2028e",
    "zero-bytes": "",
    "_hidden=1": "unseen",
    ".hidden": "unseen",
}


def collect_numbered_lines(files: TextFiles) -> list[tuple]:
    return sorted_rows(
        files.numbered_lines().selectExpr(FILE_NAME_EXPR, "line_no", "line")
    )


@pytest.mark.parametrize("small_file_bytes", [0, 17, 1000])
def test_small_and_large_file_readers_return_same_lines(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", small_file_bytes)
    for name, body in BODIES.items():
        (tmp_path / name).write_bytes(body.encode())
    expected = sorted(
        (name, line_no, line)
        for name, body in BODIES.items()
        for line_no, line in enumerate(model.split_lines(body), 1)
        if name[0] not in "_."
    )
    files = TextFiles(spark, str(tmp_path))
    assert files.count() == 5
    assert collect_numbered_lines(files) == expected
    assert sorted_rows(files.lines().select("line")) == sorted(
        row[2:] for row in expected
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", 1000)
    (tmp_path / "long").write_bytes(
        b"".join(b"line %d\r\n" % n for n in range(1, 3001))
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1999"}):
        files = TextFiles(spark, str(tmp_path))
        assert files.lines().rdd.getNumPartitions() > 10
        assert collect_numbered_lines(files) == [
            ("long", n, f"line {n}") for n in range(1, 3001)
        ]


def test_reads_compressed_and_malformed_files(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    # The 0xff byte is intentionally invalid UTF-8.
    (tmp_path / "b").write_bytes(b"thr\xffee")
    expected = [("a.gz", 1, "one"), ("a.gz", 2, "two"), ("b", 1, "thr\ufffdee")]
    assert collect_numbered_lines(TextFiles(spark, str(tmp_path))) == expected


def test_selects_files_by_glob_pattern_or_path_list(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ["a.txt", "b.TXT", "c.md", "sub/d.txt"]:
        (tmp_path / name).write_text("x")
    assert TextFiles(spark, str(tmp_path), "*.txt").count() == 2
    assert TextFiles(spark, f"{tmp_path}/*.{{txt,md}}").count() == 2
    assert (
        TextFiles(spark, f"{tmp_path}/b.TXT,{tmp_path}/sub,{tmp_path}/c.md").count()
        == 3
    )


def test_unpack_prevents_path_traversal(spark, tmp_path):
    locations = [
        ("../up", "x/../../../y"),
        ("a/b", "same"),
        ("a-b", "same"),
        ("", "n" * 300 + ".gz"),
    ]
    rows = [(n, *location, START, f"body {n}") for n, location in enumerate(locations)]
    target_dir = tmp_path / "in box"
    paths = unpack(create_df(spark, rows, SCHEMAS["inbox_files"]), str(target_dir))
    assert list(paths) == sorted(folder for folder, _ in locations)
    assert list(tmp_path.iterdir()) == [target_dir]
    lines_df = (
        TextFiles(spark, str(target_dir))
        .lines()
        .select(extract_file_id("path"), "line")
    )
    assert sorted_rows(lines_df) == [(n, f"body {n}") for n in range(4)]


def test_converts_kafka_rows_to_topic_records(spark):
    missing_timestamp = datetime.fromtimestamp(-0.001, timezone.utc)
    rows = [
        (b"ann", b" a\nb", "t", 1, 10, START, 1),
        (None, b"", "t", 1, 11, missing_timestamp, -1),
        (b"ann", None, "t", 1, 12, START, 0),
    ]
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = from_kafka(create_df(spark, rows, schema))
    assert records_df.columns == RECORD_COLUMNS
    assert sorted_rows(parse_records(records_df)) == [
        (None, "", "t", 1, 11, None, -1),
        ("ann", " a\nb", "t", 1, 10, 1000 * START.timestamp(), 1),
    ]


def test_passes_options_to_kafka_source(spark):
    mock_spark = MagicMock()
    mock_spark.sparkContext.defaultParallelism = 64
    broker = KafkaBroker(mock_spark, "broker:9092", {"maxOffsetsPerTrigger": "500"})
    broker.subscribe_at_end("t", "unused")
    mock_spark.readStream.load.assert_called_once_with(
        format="kafka",
        subscribe="t",
        startingOffsets="latest",
        minPartitions=64,
        maxOffsetsPerTrigger="500",
        **{"kafka.bootstrap.servers": "broker:9092"},
    )


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_write_if_absent_keeps_first_successful_write(spark, tmp_path):
    path = str(tmp_path / "once")
    with pytest.raises(Exception, match="made-up failure"):
        write_if_absent(
            spark,
            path,
            lambda: spark.range(3).filter("raise_error('made-up failure') = 1"),
        )
    write_if_absent(spark, path, lambda: spark.range(2))
    write_if_absent(spark, path, lambda: spark.range(5))
    assert spark.read.parquet(path).count() == 2


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "999", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
