"""Batch and streaming readers that load text files line by line.

Files are UTF-8, plain or compressed. LF, CRLF and CR end a line, and one leading byte order mark is
dropped. Files whose name starts with ``_`` or ``.`` are hidden and never read.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import split_lines, utf8_text, strip_byte_order_mark
from linetally.sources.scratch import saved

HIDDEN_NAME = "^[_.]"
_HIDDEN_PATH = "/[_.][^/]*$"
# File extensions that Spark's text reader treats as compressed.
COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
SMALL_FILE_BYTES = 4 * 1024 * 1024


class TextFiles:
    """Reader for files at or under ``path`` (a file, directory or glob) that match ``pattern``.

    ``path`` may be a comma-separated list. ``pattern`` applies to the file name.

    Small uncompressed files are read whole, which is several times faster than Spark's text reader
    when there are many. The text reader handles the rest and splits large files across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = "*"):
        self.spark = spark
        self._paths = re.split(r",(?![^{]*})", path)
        self._options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        self._files = self._scan("binaryFile")

    def count(self) -> int:
        """Count the files, including zero-byte files, without opening them."""
        return self._listing().size()

    def paths(self) -> DataFrame:
        """Return one ``path`` row per file, including zero-byte files."""
        string_encoder = getattr(
            self.spark._jvm, "org.apache.spark.sql.Encoders"
        ).STRING()
        uris = self.spark._jsparkSession.createDataset(
            self._listing(), string_encoder
        ).toDF()
        path = F.regexp_replace("value", "^([^:]+):///", "$1:/")
        return DataFrame(uris, self.spark).select(path.alias("path"))

    def lines(self) -> DataFrame:
        """Return one ``(path, line)`` row per line."""
        small = self._small_files().drop("line_no")
        other = self._other_files()
        return small if other is None else small.union(other.select(*_path_and_line()))

    def numbered_lines(self) -> DataFrame:
        """Return ``(path, line_no, line)`` rows, with ``line_no`` starting at 1 in each file."""
        small = self._small_files()
        other = self._other_files()
        return (
            small if other is None else small.union(_number_lines_across_splits(other))
        )

    def _scan(self, file_format: str) -> DataFrame:
        return _filter_visible_files(
            self.spark.read.load(self._paths, file_format, **self._options)
        )

    def _small_files(self) -> DataFrame:
        lines = F.posexplode(split_lines(strip_byte_order_mark(F.col("text"))))
        return (
            self._files.filter(_is_small_file())
            .select(_path(), utf8_text(F.col("content")).alias("text"))
            .select("path", lines.alias("index", "line"))
            .selectExpr("path", "index + 1L AS line_no", "line")
        )

    def _other_files(self) -> DataFrame | None:
        # This check uses the existing file listing and often avoids listing the files again.
        if self._files.filter(~_is_small_file()).isEmpty():
            return None
        return self._scan("text").filter(~_is_small_file())

    def _listing(self):
        """Return Spark's file listing as a JVM list. Unlike a scan, it includes empty files."""
        jvm = self.spark._jvm
        files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._files._jdf.inputFiles()
        )
        uris = jvm.java.util.ArrayList(
            jvm.scala.jdk.javaapi.CollectionConverters.asJava(files)
        )
        uris.removeIf(jvm.java.util.regex.Pattern.compile(_HIDDEN_PATH).asPredicate())
        return uris


def watch_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``(path, line)`` rows from files that arrive under a directory.

    Each file is read in a single batch, so it must be complete when it appears. Files are read
    regardless of age; by default Spark would ignore those a week older than the newest. If many
    files arrive at once, configure the session with ``file_listing_settings``.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.text(path, pathGlobFilter=pattern, recursiveFileLookup=True)
    return _filter_visible_files(df).select(*_path_and_line())


def _filter_visible_files(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_metadata.file_name").rlike(HIDDEN_NAME))


def _is_small_file() -> Column:
    is_compressed = F.col("_metadata.file_name").rlike(COMPRESSED_NAME)
    return (F.col("_metadata.file_size") <= SMALL_FILE_BYTES) & ~is_compressed


def _path() -> Column:
    return F.col("_metadata.file_path").alias("path")


def _path_and_line() -> list[Column]:
    return [_path(), utf8_text(F.col("value")).alias("line")]


def _number_lines_across_splits(df: DataFrame) -> DataFrame:
    """Number the lines in each split, offset by the line count of the file's preceding splits.

    Row IDs are consecutive within a split, but a second scan might split the files differently, so
    the IDs are materialized before they are reused.
    """
    lines = saved(
        df.select(
            *_path_and_line(),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    split_offsets = (
        lines.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select("path", "split", (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    return lines.join(split_offsets, ["path", "split"]).select(
        "path", (F.col("row_id") + F.col("shift")).alias("line_no"), "line"
    )
