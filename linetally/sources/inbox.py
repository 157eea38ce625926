"""The inbox table stores delivered files, one row per file, grouped by delivery folder.

Jobs can read lines directly from the table, or unpack it into files for file-based jobs.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_lines, strip_byte_order_mark
from linetally.sources.filesystem import FileSystem, arrow_uri
from linetally.sources.text_files import COMPRESSED_NAME, HIDDEN_NAME

# Suffixes that make Spark treat a file as compressed or as an incomplete upload.
_RESERVED_SUFFIX_PATTERN = rf"{COMPRESSED_NAME}|\._COPYING_$"
_MAX_NAME_LENGTH = 200
_LARGE_BODY_BYTES = 1024 * 1024


def filter_visible_files(inbox: DataFrame) -> DataFrame:
    """Filter out hidden files."""
    return inbox.filter(~F.col("file_name").rlike(HIDDEN_NAME))


def inbox_lines(inbox: DataFrame) -> DataFrame:
    """Return one row per line of each visible file, replacing ``body`` with ``line``.

    Lines from large files are repartitioned to avoid skew. Lines from other files are not shuffled.
    """

    def explode_lines(files: DataFrame) -> DataFrame:
        lines = F.posexplode(split_lines(strip_byte_order_mark(F.col("body"))))
        return (
            filter_visible_files(files)
            .select("*", lines.alias("index", "line"))
            .drop("body")
        )

    is_large = F.octet_length("body") > _LARGE_BODY_BYTES
    large_file_lines = explode_lines(inbox.filter(is_large)).repartition(
        "file_id", "index"
    )
    return explode_lines(inbox.filter(~is_large)).union(large_file_lines).drop("index")


def deliveries(inbox: DataFrame) -> list[str]:
    """Return the delivery folder names in code point order."""
    return sorted(row.folder for row in inbox.select("folder").distinct().collect())


def unpack(inbox: DataFrame, target_dir: str) -> dict[str, str]:
    """Write all files under ``target_dir`` and return each delivery's path, in delivery order.

    Executors write the files byte for byte, with separate subfolders for each task. Output names
    include the ``file_id`` to prevent collisions and are sanitized to prevent path traversal
    outside ``target_dir``. Hidden files stay hidden and non-reserved extensions are preserved.
    """
    hadoop_fs = FileSystem(inbox.sparkSession, target_dir)
    hadoop_fs.make_folder(target_dir)
    root = hadoop_fs.qualified(target_dir)
    root_uri = arrow_uri(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
        partition_id = TaskContext.get().partitionId()
        temp_name = f".draft-{uuid.uuid4().hex}"
        for batch in batches:
            for directory in batch["directory"].unique().to_pylist():
                arrow_fs.create_dir(f"{base_path}/{directory}/{partition_id}")
            for file in batch.to_pylist():
                subfolder = f"{base_path}/{file['directory']}/{partition_id}"
                with arrow_fs.open_output_stream(f"{subfolder}/{temp_name}") as stream:
                    stream.write(file["content"])
                arrow_fs.move(f"{subfolder}/{temp_name}", f"{subfolder}/{file['name']}")
            yield batch.select(["folder", "directory"])

    output_name = F.concat(
        F.regexp_extract("file_name", HIDDEN_NAME, 0),
        F.col("file_id").cast("string"),
        F.lit("~"),
        _sanitize_name("file_name"),
    )
    directory = F.concat_ws(
        "~", F.substring(F.sha2("folder", 256), 1, 16), _sanitize_name("folder")
    )
    written_dirs = (
        inbox.select(
            "folder",
            directory.alias("directory"),
            output_name.alias("name"),
            F.col("body").cast("binary").alias("content"),
        )
        .mapInArrow(write_files, "folder string, directory string")
        .distinct()
    )
    return {
        row.folder: f"{root}/{row.directory}" for row in sorted(written_dirs.collect())
    }


def extract_file_id(path: Column | str) -> Column:
    """Extract the ``file_id`` from the path of a file written by :func:`unpack`."""
    return F.regexp_extract(path, r"/(-?\d+)~[^/]*$", 1).cast("bigint")


def _sanitize_name(name_col: str) -> Column:
    sanitized = F.right(
        F.regexp_replace(name_col, r"[^\w .-]", "-"), F.lit(_MAX_NAME_LENGTH)
    )
    return F.regexp_replace(sanitized, _RESERVED_SUFFIX_PATTERN, "$0~")
