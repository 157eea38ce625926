"""A file-backed topic for feeding streaming tests one batch at a time."""

import itertools
from collections.abc import Callable, Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from linetally import FolderBroker, StreamOptions
from linetally.sources.keyed_table import KeyedTable
from linetally.sources.topics import DEFAULT_TOPIC
from tests.support.tables import START, to_arrow_table


def make_record(
    offset: int,
    line: str | None,
    minute: float | None = 0,
    sender: str | None = None,
    partition: int = 0,
    topic: str = DEFAULT_TOPIC,
) -> tuple:
    """Build a topic record timestamped ``minute`` minutes after ``START``."""
    key, value = (None if text is None else text.encode() for text in (sender, line))
    timestamp_fields = (
        (None, -1) if minute is None else (START + timedelta(minutes=minute), 0)
    )
    return (offset, topic, partition, key, value, *timestamp_fields)


def minute_of(column: str) -> str:
    """Return a SQL expression converting a timestamp column to minutes since ``START``."""
    return f"(unix_seconds({column}) - {int(START.timestamp())}) DIV 60"


class Topic:
    def __init__(self, spark: SparkSession, folder: Path):
        self.broker = FolderBroker(spark, str(folder / "broker"))
        self.options = StreamOptions(str(folder / "checkpoint"), until_caught_up=True)
        self._segments = itertools.count()
        self._offsets = itertools.count()

    def send(self, *records: tuple) -> None:
        path = f"{self.broker.path}/{next(self._segments)}.parquet"
        pq.write_table(to_arrow_table("topic_records", list(records)), path)

    def send_lines(self, lines: Iterable[str | None]) -> None:
        self.send(*(make_record(next(self._offsets), line) for line in lines))

    def catch_up(self, start_query: Callable) -> None:
        """Run a streaming query on records sent since its last run and await termination."""
        assert start_query(
            self.broker.subscribe(DEFAULT_TOPIC), self.options
        ).awaitTermination(120)

    def crash_and_catch_up(self, start_query: Callable, table: KeyedTable) -> None:
        """Inject a failure right after the write to ``table``, then rerun with :meth:`catch_up`."""
        original_write = table._write

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("made-up crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(table, "_write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.catch_up(start_query)
        self.catch_up(start_query)
