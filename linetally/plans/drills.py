"""Fault-injection and concurrent-write scenarios that must still produce correct results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.jobs.batch import BatchArguments, run_batch
from linetally.operators.counting import with_previous_count
from linetally.plans import sql
from linetally.plans.inputs import (
    create_empty_store,
    create_store_with_history,
    stage_inbox,
)
from linetally.scaling.concurrency import run_concurrently
from linetally.sources.keyed_table import KeyedTable
from linetally.sources.scratch import new_scratch_path
from linetally.sources.store import Store
from linetally.sources.tables import load_text
from linetally.streaming.replay import Replay
from linetally.streaming.text_job import start_text_job

STOP_TIME = "2025-03-06 00:00:00+00:00"


class PlannedOutage(Exception):
    """Raised to inject a failure into a job."""


class _FailingCountTable(KeyedTable):
    """A count table that fails just before a batch write and just after a streaming write."""

    def upsert(self, *args, **kwargs) -> None:
        raise PlannedOutage("drill: the sizes are written but the counts are not")

    def accumulate(self, *args, **kwargs) -> None:
        super().accumulate(*args, **kwargs)
        raise PlannedOutage(
            "drill: the counts are written but the progress is not saved"
        )


def _with_failing_counts(store: Store) -> Store:
    table = store.word_counts
    failing_table = _FailingCountTable(
        table.spark, table.path, table.schema, table.keys
    )
    return replace(store, word_counts=failing_table)


@contextmanager
def _expect_write_failure(store: Store) -> Iterator[Store]:
    """Yield the store with a failing count table. Raise if the block writes without failing."""
    initial_version = store.word_sizes.version()
    try:
        yield _with_failing_counts(store)
    except PlannedOutage:
        pass
    except StreamingQueryException as exc:
        if PlannedOutage.__name__ not in str(exc):
            raise
    else:
        if store.word_sizes.version() > initial_version:
            raise RuntimeError(
                "the drill proves nothing: its run wrote rows and did not fail"
            )


BATCH_JOB_OVER_STORED_TABLES_SQL = f"""
    SELECT section, item, coalesce(new.amount, old.amount) AS amount
    FROM {sql.STORED_TABLES_UNION} old
    FULL JOIN {sql.select_store_tables(sql.INBOX_LINES)} new USING (section, item)
"""


def batch_job_over_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job against the stored history, inject a mid-run failure and retry."""
    store = create_store_with_history(spark, data_dir)
    arguments = BatchArguments(stage_inbox(spark, data_dir), pattern="*")
    with _expect_write_failure(store) as failing_store:
        run_batch(spark, arguments, failing_store)
    run_batch(spark, arguments, store)
    return store.contents()


STREAM_JOB_RESTART_SQL = f"""
    SELECT word, {sql.utf16_length("word")} AS size,
        count(*) FILTER (msg_ts < TIMESTAMPTZ '{STOP_TIME}') AS count_at_stop, count(*) AS count
    FROM {sql.select_words(sql.TOPIC_LINES)} GROUP BY word
"""


def stream_job_restart(
    spark: SparkSession, data_dir: str, stop_time: str = STOP_TIME
) -> DataFrame:
    """Stop the streaming job, publish more records, inject a mid-batch failure and restart."""
    chunk_id = F.when(
        F.col("msg_ts") < F.lit(stop_time).cast("timestamp"), 0
    ).otherwise(1)
    records = load_text(spark, data_dir, "topic_records").withColumn(
        "instalment", chunk_id
    )
    store = create_empty_store(spark)
    replay = Replay(records, new_scratch_path(spark, "replay"))

    def run_until_caught_up(target_store: Store) -> None:
        start_text_job(replay.broker, target_store, replay.options).awaitTermination()

    replay.release(0)
    run_until_caught_up(store)
    counts_at_stop = store.word_counts.read()

    replay.release(1)
    with _expect_write_failure(store) as failing_store:
        run_until_caught_up(failing_store)
    run_until_caught_up(store)
    return with_previous_count(store.words(), counts_at_stop, "count_at_stop")


class _SequencedCountTable(KeyedTable):
    """A count table that runs hooks before and after a batch upsert to control write order."""

    def __init__(
        self, table: KeyedTable, before: Callable[[], None], after: Callable[[], None]
    ):
        super().__init__(table.spark, table.path, table.schema, table.keys, shared=True)
        self._before, self._after = before, after

    def upsert(self, *args, **kwargs) -> None:
        self._before()
        super().upsert(*args, **kwargs)
        self._after()


_ALL_LINES = (
    f"(SELECT line FROM {sql.INBOX_LINES} UNION ALL SELECT line FROM {sql.TOPIC_LINES})"
)
_EARLY_LINES = (
    f"(SELECT line FROM {sql.TOPIC_LINES} WHERE msg_ts < TIMESTAMPTZ '{STOP_TIME}')"
)
BATCH_BESIDE_STREAM_SQL = f"""
    SELECT section, item, amount - coalesce(replaced, 0) AS amount
    FROM {sql.select_store_tables(_ALL_LINES)} everything
    LEFT JOIN (
        SELECT 'word_count' AS section, word AS item, count AS replaced
        FROM {sql.select_word_counts(_EARLY_LINES)} early
        SEMI JOIN {sql.select_word_counts(sql.INBOX_LINES)} files USING (word)
    ) USING (section, item)
"""


def batch_beside_stream(
    spark: SparkSession, data_dir: str, batch_time: str = STOP_TIME
) -> DataFrame:
    """Run the batch job and compactions while an uninterrupted stream writes to the same store.

    The batch upsert overwrites matching counts from records before ``batch_time``, and the
    remaining records increment them. Only that upsert is sequenced; other writes interleave freely.
    """
    is_before_batch = F.col("msg_ts") < F.lit(batch_time).cast("timestamp")
    chunk_id = F.when(is_before_batch, 0).otherwise(2) + F.pmod("msg_offset", F.lit(2))
    records = load_text(spark, data_dir, "topic_records").withColumn(
        "instalment", chunk_id
    )
    store = create_empty_store(spark)
    replay = Replay(records, new_scratch_path(spark, "replay"))
    arguments = BatchArguments(stage_inbox(spark, data_dir), pattern="*")

    replay.release(0)
    options = replace(replay.options, until_caught_up=False, batch_period_ms=100)
    query = start_text_job(replay.broker, store, options)
    count_table = _SequencedCountTable(
        store.word_counts, query.processAllAvailable, lambda: replay.release(2)
    )
    try:
        query.processAllAvailable()
        replay.release(1)
        run_batch(spark, arguments, replace(store, word_counts=count_table))
        run_concurrently(spark, store.compact, query.processAllAvailable)
        replay.release(3)
        run_concurrently(spark, store.compact, query.processAllAvailable)
    finally:
        query.stop()
    return store.contents()
