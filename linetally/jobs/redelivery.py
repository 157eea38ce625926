"""Incremental word counts that stay correct when a file is redelivered under the same name."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.counting import add_to_history, to_phrases, to_words
from linetally.scaling.joins import lookup_join
from linetally.sources.inbox import inbox_lines, filter_visible_files
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.scratch import cached
from linetally.sources.store import COUNT_SCHEMA

_WRITER_ID = "held-files"
_FILE_VERSIONS_SCHEMA = (
    "file_name string, modified_at timestamp, file_id bigint, folder string, "
    "replaced_id bigint, replaced_folder string"
)


class CurrentVersionCounts:
    """Word counts over the latest version of each file, keyed by file name.

    ``held`` tracks each file's current version and the version it replaced. ``counts`` is derived
    from it, and each write records the version of ``held`` that it reflects. If a run fails between
    the two writes, processing any later delivery applies the missed changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.held = KeyedTable(
            spark,
            f"{path}/held_files",
            _FILE_VERSIONS_SCHEMA,
            ["file_name"],
            retention_seconds=math.inf,
        )
        self.counts = KeyedTable(spark, f"{path}/word_counts", COUNT_SCHEMA, ["word"])

    def apply(self, inbox: DataFrame, folder: str) -> None:
        """Process one delivery. The inbox must still contain the file versions that it replaces.

        Only deliveries containing an added or replaced file are scanned, once, and only those
        files are tokenized.
        """
        self._hold_newest(filter_visible_files(inbox).filter(F.col("folder") == folder))
        last_applied_version = self.counts.last_step(_WRITER_ID) or 0
        for table_version in range(last_applied_version + 1, self.held.version() + 1):
            self._recount(inbox, table_version)

    def _hold_newest(self, incoming_files: DataFrame) -> None:
        file_version = F.struct("modified_at", "file_id", "folder")
        current_versions = self.held.read().select(
            "file_name", file_version.alias("held")
        )
        self.held.upsert(
            incoming_files.groupBy("file_name")
            .agg(F.max(file_version).alias("offered"))
            .join(current_versions, "file_name", "left")
            .filter("held IS NULL OR offered > held")
            .selectExpr(
                "file_name",
                "offered.*",
                "held.file_id replaced_id",
                "held.folder replaced_folder",
            )
        )

    def _recount(self, inbox: DataFrame, table_version: int) -> None:
        with cached(self.changed_files(inbox, table_version)) as files:
            count_deltas = (
                to_words(to_phrases(inbox_lines(files)))
                .groupBy("word")
                .agg(F.sum("sign").alias("count"))
                .filter("count != 0")
            )
            self.counts.upsert(
                add_to_history(count_deltas, self.counts.read()),
                WriteId(_WRITER_ID, table_version),
                delete_when=F.col("count") == 0,
            )

    def changed_files(self, inbox: DataFrame, table_version: int) -> DataFrame:
        """Return the files added (``sign`` 1) or replaced (``sign`` -1) in a version of ``held``."""
        changes = self.held.written_in(table_version).selectExpr(
            "stack(2, folder, file_id, 1, replaced_folder, replaced_id, -1) (folder, file_id, sign)"
        )
        folders, min_id, max_id = changes.agg(
            F.collect_set("folder"), F.min("file_id"), F.max("file_id")
        ).first()
        candidates = inbox.filter(
            F.col("folder").isin(folders) & F.col("file_id").between(min_id, max_id)
        )
        files = candidates.select("file_id", "file_name", "body")
        return lookup_join(
            files, changes.select("file_id", "sign").dropna(), ["file_id"], "inner"
        )
