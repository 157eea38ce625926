"""Compute the three top-N lists of a stream: globally, per group, or per micro-batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.times import utc_hour
from linetally.operators.counting import count_words, to_phrases
from linetally.operators.top_lists import (
    DEFAULT_TOP_SIZE,
    leading_entries,
    to_phrase_entries,
    update_top_lists,
    top_lists,
    to_word_entries,
)
from linetally.scaling.ordering import validate_top_size
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.scratch import cached
from linetally.sources.topics import decode_records
from linetally.streaming.micro_batches import (
    StreamOptions,
    for_each_batch,
    for_each_change,
)

_LIST_SCHEMA = "section string, place int, item string, amount bigint"
_LIST_KEY = ["section", "place"]


class RunningTopLists:
    """Maintain the top-N lists over all records processed so far in ``lists``."""

    def __init__(self, spark: SparkSession, path: str, size: int = DEFAULT_TOP_SIZE):
        validate_top_size(size)
        self.size = size
        self.lists = KeyedTable(spark, f"{path}/top_lists", _LIST_SCHEMA, _LIST_KEY)

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        return _start_top_lists_query(
            to_phrases(decode_records(records)), [], self.lists, self.size, options
        )


class HourlyTopLists:
    """Maintain top-N lists per UTC hour in ``lists``, including arbitrarily late records."""

    def __init__(self, spark: SparkSession, path: str, size: int = DEFAULT_TOP_SIZE):
        validate_top_size(size)
        self.size = size
        schema = f"hour_start timestamp, {_LIST_SCHEMA}"
        key = ["hour_start", *_LIST_KEY]
        self.lists = KeyedTable(spark, f"{path}/hourly_top_lists", schema, key)

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        with_hour = records.filter("msg_ts IS NOT NULL").withColumn(
            "hour_start", utc_hour("msg_ts")
        )
        phrases = to_phrases(decode_records(with_hour))
        return _start_top_lists_query(
            phrases, ["hour_start"], self.lists, self.size, options
        )


class BatchTopLists:
    """Store separate top-N lists for each micro-batch in ``lists``.

    The key includes ``stream_id`` because ``batch_id`` restarts at 0 with a new checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = DEFAULT_TOP_SIZE):
        validate_top_size(size)
        self.size = size
        schema = f"stream_id string, batch_id bigint, {_LIST_SCHEMA}"
        key = ["stream_id", "batch_id", *_LIST_KEY]
        self.lists = KeyedTable(spark, f"{path}/batch_top_lists", schema, key)

    def start(self, records: DataFrame, options: StreamOptions) -> StreamingQuery:
        def write_batch(phrases: DataFrame, write_id: WriteId) -> None:
            id_columns = {
                "stream_id": F.lit(write_id.writer),
                "batch_id": F.lit(write_id.number),
            }
            with cached(phrases):
                self.lists.insert(
                    top_lists(phrases, self.size).withColumns(id_columns), write_id
                )

        return for_each_batch(
            to_phrases(decode_records(records)).select("phrase"), options, write_batch
        )


def _start_top_lists_query(
    phrases: DataFrame,
    groups: Sequence[str],
    table: KeyedTable,
    size: int,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that updates the top-N lists incrementally, without rescanning the history.

    Word totals are kept in streaming state. Phrases need no state because their sizes never change.
    """

    def upsert_batch(entries: DataFrame, write_id: WriteId) -> None:
        current = table.read()
        if groups:
            current = current.join(
                entries.select(*groups).distinct(), list(groups), "semi"
            )
        table.upsert(update_top_lists(current, entries, size, groups), write_id)

    totals = to_word_entries(count_words(phrases, *groups), groups)
    select_top = partial(leading_entries, size=size, groups=groups)
    return for_each_change(
        totals.union(to_phrase_entries(phrases, groups)),
        options,
        upsert_batch,
        select_top,
    )
