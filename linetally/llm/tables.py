"""Parquet input tables and shared column helpers for the training-data queries.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
* ``labels``: ``quality`` and ``toxic``, each 0 or 1, for a subset of ``doc_id`` values.
* ``pages``: ``page_id``, ``url`` and ``html``.
* ``embeddings``: ``vec_id`` and ``embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import add_library_to_worker_path

# With Spark's default, an Arrow batch of long texts sent to Python can reach several hundred
# megabytes. Each task holds several copies of a batch, all off-heap.
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def configure_session(spark: SparkSession) -> None:
    """Make the library importable on workers and cap the Arrow batch size unless already set."""
    add_library_to_worker_path(spark)
    if spark.conf.get(_ARROW_BATCH_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_CONF)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read the named Parquet table."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def cast_id(name: str = "doc_id") -> Column:
    """Cast an id column to bigint, preserving its name."""
    return F.col(name).cast("bigint").alias(name)
