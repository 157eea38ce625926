"""Input loading and staging helpers shared by multiple queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.catalogue import with_genre
from linetally.operators.counting import get_word_list, to_phrases
from linetally.scaling.concurrency import run_concurrently
from linetally.sources.inbox import unpack
from linetally.sources.scratch import new_scratch_path
from linetally.sources.store import Store
from linetally.sources.tables import load, load_text
from linetally.sources.topics import DEFAULT_TOPIC
from linetally.streaming.replay import Replay, split_by_offset


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus phrases as ``(file_id, line_no, phrase)``."""
    return to_phrases(load_text(spark, data_dir, "corpus_lines"))


def genre_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus phrases with their file's ``genre``, which may be null."""
    return with_genre(
        corpus_phrases(spark, data_dir), load(spark, data_dir, "corpus_files")
    )


def load_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Load the ``stop`` or ``watch`` word list."""
    return get_word_list(load(spark, data_dir, "word_lists"), list_name)


def load_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived records for the streaming job's topic."""
    return load_text(spark, data_dir, "topic_records").filter(
        F.col("topic") == DEFAULT_TOPIC
    )


def stage_inbox(spark: SparkSession, data_dir: str) -> str:
    """Write the inbox files to a new directory, one subdirectory per delivery; return its path."""
    staging_dir = new_scratch_path(spark, "inbox")
    unpack(load_text(spark, data_dir, "inbox_files"), staging_dir)
    return staging_dir


def stage_deliveries(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write each inbox delivery to a new directory; return an ordered map of delivery to path."""
    return unpack(
        load_text(spark, data_dir, "inbox_files"), new_scratch_path(spark, "inbox")
    )


def create_topic_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of all archived records, in offset order within each partition."""
    records = load_text(spark, data_dir, "topic_records")
    return Replay(split_by_offset(records), new_scratch_path(spark, "replay"))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store.at(spark, new_scratch_path(spark, "store"))


def create_store_with_history(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with a copy of the three stored tables."""
    store = create_empty_store(spark)
    run_concurrently(
        spark,
        partial(
            store.phrase_sizes.insert, load(spark, data_dir, "stored_phrase_sizes")
        ),
        partial(store.word_sizes.insert, load(spark, data_dir, "stored_word_sizes")),
        partial(store.word_counts.insert, load(spark, data_dir, "stored_word_counts")),
    )
    return store
