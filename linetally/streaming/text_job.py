"""Streaming job that reads lines from a topic and updates the store's three tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linetally.operators.counting import (
    count_words,
    compute_phrase_sizes,
    compute_word_sizes,
    to_phrases,
)
from linetally.scaling.concurrency import run_concurrently
from linetally.sources.keyed_table import WriteId
from linetally.sources.scratch import cached
from linetally.sources.store import Store
from linetally.sources.topics import (
    DEFAULT_TOPIC,
    Broker,
    validate_topic,
    decode_records,
)
from linetally.streaming.micro_batches import StreamOptions, for_each_batch


def start_text_job(
    broker: Broker,
    store: Store,
    options: StreamOptions,
    topic: str = DEFAULT_TOPIC,
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Start the query that updates the store, and return it for the caller to await or stop.

    Sizes are upserted and counts are added to existing values, whichever job wrote them. With
    ``skip_backlog``, records already in the topic when the job first starts are ignored.
    """
    validate_topic(topic)
    if skip_backlog:
        records = broker.subscribe_at_end(topic, options.checkpoint)
    else:
        records = broker.subscribe(topic)
    phrases = to_phrases(decode_records(records)).select("phrase")
    return for_each_batch(
        phrases, options, lambda df, write_id: add_to_store(df, store, write_id)
    )


def add_to_store(phrases: DataFrame, store: Store, write_id: WriteId) -> None:
    """Apply a batch of phrases to the store, reading it only once. Empty batches write nothing."""
    with cached(phrases), cached(count_words(phrases)) as counts:
        if phrases.count() == 0:
            return
        run_concurrently(
            phrases.sparkSession,
            lambda: store.phrase_sizes.upsert(compute_phrase_sizes(phrases), write_id),
            lambda: store.word_sizes.upsert(compute_word_sizes(counts), write_id),
            lambda: store.word_counts.accumulate(counts, write_id),
        )
