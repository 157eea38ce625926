"""Parquet tables in a data directory, each stored as a ``<name>.parquet`` file or directory.

* ``inbox_files``: the full contents of delivered files, each with its delivery ``folder``.
* ``corpus_lines`` and ``corpus_files``: archived scripts, one row per line, and their metadata.
* ``topic_records``: archived topic records as delivered, including duplicates.
* ``stored_*``: the three result tables from previous runs.
* ``documents``: full-text documents in several languages.
* ``word_lists``: the user's ``stop`` and ``watch`` words.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.filesystem import FileSystem

RECORD_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, msg_key binary, msg_value binary, "
    "msg_ts timestamp, ts_type int"
)

SCHEMAS = {
    "corpus_files": "file_id bigint, file_name string, genre string, added_at timestamp",
    "corpus_lines": "file_id bigint, line_no bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
    "inbox_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, body string"
    ),
    "stored_phrase_sizes": "phrase string, size int",
    "stored_word_counts": "word string, count bigint",
    "stored_word_sizes": "word string, size int",
    "topic_records": RECORD_SCHEMA,
    "word_lists": "list_name string, term string",
}

# Size in MB per core below which scanning a text table leaves cores idle. Full-text tables have a
# few large row groups, and a replay only processes a fraction of the records at a time.
_SMALL_TABLE_THRESHOLDS_MB = {
    "corpus_lines": 2,
    "documents": 64,
    "inbox_files": 64,
    "topic_records": 16,
}
_MIN_MB_PER_TASK = 0.25


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or directories. Return an empty DataFrame if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.sql(f"SELECT CAST(NULL AS STRUCT<{schema}>) AS row LIMIT 0").select(
        "row.*"
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_text(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table for tokenization.

    Tokenizing costs far more than reading, so small tables are repartitioned across the cores
    first. Large tables are never shuffled here.
    """
    path = f"{data_dir}/{name}.parquet"
    df = load(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_mb = FileSystem(spark, path).size(path) / 2**20
    num_partitions = min(num_cores, int(size_mb / _MIN_MB_PER_TASK))
    if num_partitions > 1 and size_mb < num_cores * _SMALL_TABLE_THRESHOLDS_MB[name]:
        return df.repartition(num_partitions, "_metadata.row_index")
    return df
