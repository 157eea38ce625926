"""Helpers for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linetally.settings import FEW_OUTPUT_FILES, LARGE_STREAM_STATE, default_settings
from linetally.sources.keyed_table import WriteId
from linetally.sources.scratch import cached

DEFAULT_BATCH_PERIOD_MS = 1000

BatchHandler = Callable[[DataFrame, WriteId], None]


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming job. Invalid values raise ``ValueError``.

    With ``until_caught_up``, the job processes all available data and then stops.
    """

    checkpoint: str
    batch_period_ms: int = DEFAULT_BATCH_PERIOD_MS
    until_caught_up: bool = False

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("the checkpoint path must not be empty")
        if not isinstance(self.batch_period_ms, int) or self.batch_period_ms < 1:
            raise ValueError(
                f"the batch period must be 1 ms or more, not {self.batch_period_ms!r}"
            )


def for_each_batch(
    df: DataFrame, options: StreamOptions, handler: BatchHandler
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, write_id)`` for each micro-batch.

    Spark retries uncommitted batches. A retry has the same write ID, so table writes that use it
    are idempotent. The write ID includes the checkpoint's query ID, because a job with a new
    checkpoint also starts at batch 0 and must not be mistaken for a retry.
    """
    sc = df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df, WriteId(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        )

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", options.checkpoint)
        .foreachBatch(process_batch)
    )
    if options.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{options.batch_period_ms} milliseconds"
        )
    # A query copies the session's settings when it starts.
    with default_settings(df.sparkSession, FEW_OUTPUT_FILES | LARGE_STREAM_STATE):
        return writer.start()


def for_each_change(
    totals: DataFrame,
    options: StreamOptions,
    handler: BatchHandler,
    transform: Callable[[DataFrame], DataFrame] = lambda changes: changes,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, for a streaming aggregation. Each batch holds the updated totals.

    ``transform`` selects the data the handler needs. Its result is cached for reuse.
    """

    def process_changes(changes: DataFrame, write_id: WriteId) -> None:
        with cached(transform(changes)) as batch_df:
            # Evaluate the whole batch so state is committed even if the handler skips a retry.
            batch_df.write.format("noop").mode("append").save()
            handler(batch_df, write_id)

    return for_each_batch(totals, options, process_changes)
