"""Phrase lengths, word lengths and word counts for large text corpora, on Apache Spark."""

from linetally.jobs.answers import ask, read_answer, write_answer
from linetally.jobs.batch import BatchArguments, Counters, run_batch
from linetally.jobs.publisher import publish_files
from linetally.jobs.repair import lost_counts, repair_store
from linetally.operators.top_lists import stored_top_lists
from linetally.session import local_session
from linetally.sources.store import Store
from linetally.sources.text_files import TextFiles
from linetally.sources.topics import FolderBroker, KafkaBroker
from linetally.streaming.file_feed import start_file_feed
from linetally.streaming.micro_batches import StreamOptions
from linetally.streaming.text_job import start_text_job

__all__ = [
    "BatchArguments",
    "Counters",
    "FolderBroker",
    "KafkaBroker",
    "Store",
    "StreamOptions",
    "TextFiles",
    "ask",
    "local_session",
    "lost_counts",
    "publish_files",
    "read_answer",
    "repair_store",
    "run_batch",
    "start_file_feed",
    "start_text_job",
    "stored_top_lists",
    "write_answer",
]
