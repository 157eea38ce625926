"""Batch job that loads text files into the store's three tables and reports run counters."""

import logging
import re
import time
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.counting import (
    compute_phrase_sizes,
    compute_word_sizes,
    count_words_and_lines,
    to_phrases,
)
from linetally.operators.top_lists import DEFAULT_TOP_SIZE, stored_top_lists
from linetally.scaling.concurrency import run_concurrently
from linetally.scaling.ordering import validate_top_size
from linetally.settings import FEW_OUTPUT_FILES, MANY_SMALL_FILES, default_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.scratch import cached
from linetally.sources.store import Store
from linetally.sources.text_files import TextFiles

DEFAULT_PATTERN = "*.txt"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchArguments:
    """Batch job configuration. Invalid values raise ``ValueError`` on construction.

    ``files_path`` is a file, a directory or a glob. ``pattern`` filters files by name and defaults
    to ``*.txt`` for a directory and to all matches for a glob. ``cache_level`` is the Spark storage
    level for the input lines, which are read twice if not cached. It does not affect the results.
    """

    files_path: str
    pattern: str | None = None
    top_size: int = DEFAULT_TOP_SIZE
    cache_level: str = "NONE"

    def __post_init__(self) -> None:
        if not self.files_path or not self.files_path.strip():
            raise ValueError("the files path must not be empty")
        validate_top_size(self.top_size)
        parse_storage_level(self.cache_level)


class Counters(NamedTuple):
    """Input metrics for one run, including empty files, duplicate phrases and empty words."""

    files_processed: int
    processed_lines: int
    word_count: int

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return the counters as ``(section, item, amount)`` rows in the ``stats`` section."""
        counter_map = F.map_from_arrays(F.lit(list(self._fields)), F.lit(list(self)))
        return spark.range(1, numPartitions=1).select(
            F.lit("stats").alias("section"),
            F.explode(counter_map.cast("map<string, bigint>")).alias("item", "amount"),
        )


def parse_storage_level(name: str | None) -> StorageLevel:
    """Parse a storage level name. DataFrames are cached in serialized form with or without _SER."""
    level = getattr(
        StorageLevel, re.sub(r"^(MEMORY_\w+)_SER", r"\1", name or "NONE"), None
    )
    if not isinstance(level, StorageLevel):
        raise ValueError(f"unknown cache level {name!r}")
    return level


def run_batch(spark: SparkSession, arguments: BatchArguments, store: Store) -> Counters:
    """Upsert the files' phrase sizes, word sizes and word counts, and return the counters.

    New word counts overwrite the stored ones, so the job is idempotent. If it fails between table
    writes, rerun it to complete the load.
    """
    start_time = time.monotonic()
    files = TextFiles(
        spark, arguments.files_path, _resolve_glob_pattern(spark, arguments)
    )
    with (
        default_settings(spark, MANY_SMALL_FILES | FEW_OUTPUT_FILES),
        cached(
            files.lines().select("line"), parse_storage_level(arguments.cache_level)
        ) as lines,
    ):
        _, (processed_lines, word_count), file_count = run_concurrently(
            spark,
            lambda: store.phrase_sizes.upsert(compute_phrase_sizes(to_phrases(lines))),
            lambda: _write_word_tables(lines, store),
            files.count,
        )
    counters = Counters(file_count, processed_lines, word_count)
    _log.info(
        "read %s in %.1f s: %s",
        arguments.files_path,
        time.monotonic() - start_time,
        counters,
    )
    return counters


def run_and_report(
    spark: SparkSession, arguments: BatchArguments, store: Store
) -> DataFrame:
    """Run the job and return the store's top-N lists plus counter rows with a null ``place``."""
    counters = run_batch(spark, arguments, store)
    return stored_top_lists(store, arguments.top_size).unionByName(
        counters.as_rows(spark), allowMissingColumns=True
    )


def _resolve_glob_pattern(spark: SparkSession, arguments: BatchArguments) -> str:
    if arguments.pattern:
        return arguments.pattern
    is_folder = FileSystem(spark, arguments.files_path).is_folder(arguments.files_path)
    return DEFAULT_PATTERN if is_folder else "*"


def _write_word_tables(lines: DataFrame, store: Store) -> tuple[int, int]:
    """Upsert both word tables and return the line and word totals.

    All outputs share one cached aggregate, so the text is tokenized only once.
    """
    with cached(count_words_and_lines(lines).drop("raw_lines")) as words:
        totals = words.agg(
            *(F.zeroifnull(F.sum(c)) for c in ("processed_lines", "count"))
        ).first()
        counts = words.filter(F.col("word").isNotNull())
        run_concurrently(
            lines.sparkSession,
            lambda: store.word_sizes.upsert(compute_word_sizes(counts)),
            lambda: store.word_counts.upsert(counts),
        )
    return tuple(totals)
