"""Write pages as WARC archives, and read archives with recovery from corruption.

Files are written through Spark, so any storage that Spark supports can be used, and a retried task
leaves no partially written archive.
"""

import gzip
import hashlib
import io
import logging
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.llm.sieve import flag_duplicate_keys, with_approximate_flags
from linetally.llm.tables import cast_id, text_or_empty
from linetally.llm.warc_records import (
    CorruptRange,
    Record,
    build_gzip_member,
    format_digest,
    recover_records,
)
from linetally.scaling.joins import with_group_totals
from linetally.sources.filesystem import FileSystem, arrow_uri
from linetally.sources.scratch import saved

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, damage string, fields map<string, string>, "
    "payload binary"
)
_BATCH_BYTES = 4 << 20

# URI schemes of the filesystems that tasks can stream files from.
_STREAMED_SCHEMES = (
    "file:",
    "hdfs:",
    "viewfs:",
    "s3:",
    "s3a:",
    "gs:",
    "abfs:",
    "abfss:",
)

_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 << 20,
    level: int = 1,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``*.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``(page_id, url)`` becomes the response record and the others become revisit records. Only
    candidate duplicates are shuffled. Each record is a separate gzip member, compressed at
    ``level``. A task buffers each archive in memory and rolls over once it reaches ``archive_bytes``.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A null ``url``
    becomes ``about:blank``, and null ids sort first. Rows that are identical in all three columns
    produce identical records. Empty input produces archives with no records.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    payloads = pages.select(
        cast_id("page_id"), F.make_valid_utf8("url").alias("url"), payload
    )
    is_large = F.length("payload") >= min_revisit_bytes
    key = F.xxhash64("payload")
    flagged = with_approximate_flags(
        payloads, key, saved(flag_duplicate_keys(payloads.where(is_large), key))
    )
    may_be_duplicate = F.col("repeated") & is_large
    capture = F.struct("page_id", "url")
    candidates = flagged.where(may_be_duplicate).withColumns(
        {"digest": F.sha2("payload", 256), "row_id": F.monotonically_increasing_id()}
    )
    resolved_candidates = with_group_totals(
        saved(candidates), ["digest"], ["row_id"], original=(F.max, capture)
    )
    non_candidates = flagged.where(~may_be_duplicate).withColumn("original", capture)
    columns = [capture.alias("capture"), "original", "payload"]
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def to_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (_build_page_member(**row, date=date, level=level) for row in rows)
        for archive in map(b"".join, _batch_by_size(members, len, archive_bytes)):
            yield pa.record_batch(
                {"archive": pa.array([_strip_trailing_zero_byte(archive)], pa.binary())}
            )

    captures = non_candidates.select(columns).union(resolved_candidates.select(columns))
    archives = captures.mapInArrow(to_archives, "archive binary").selectExpr(
        "string(archive)"
    )
    archives.write.option("maxRecordsPerFile", 1).text(output_dir, "none", lineSep="\0")
    filesystem = FileSystem(pages.sparkSession, output_dir)
    for path in filesystem.glob(f"{output_dir}/part-*.txt"):
        filesystem.publish(path, f"{path.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, path: str, stream_threshold_bytes: int = 32 << 20
) -> DataFrame:
    """Read all valid records and corrupt byte ranges from the archives at a directory, file or glob.

    Each row has the ``path``, ``offset`` and ``length`` of its bytes. For a corrupt range, ``damage``
    names the failed check. For a record, ``fields`` holds the headers keyed by lower-case name, and
    ``payload`` holds the content block without any HTTP headers.

    Spark loads archives of up to ``stream_threshold_bytes`` fully into memory. Larger ones have no
    size limit and are streamed through ``pyarrow.fs``, which needs its own access to the storage.
    On filesystems that Arrow does not support, all archives are loaded fully, with a 2 GB limit each.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    if not FileSystem(spark, path).qualified(path).startswith(_STREAMED_SCHEMES):
        stream_threshold_bytes = sys.maxsize

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file.as_py() for batch in batches for file in batch.to_struct_array())
        entries = (entry for file in files for entry in _read_entries(**file))
        for rows in _batch_by_size(entries, _estimate_entry_bytes, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    archives = spark.read.format("binaryFile").load(path)
    is_small = F.col("length") <= stream_threshold_bytes
    in_memory = archives.where(is_small).select("path", "content")
    streamed = archives.where(~is_small).select("path")
    return in_memory.unionByName(streamed, allowMissingColumns=True).mapInArrow(
        parse_archives, schema
    )


def build_catalogue(entries: DataFrame) -> DataFrame:
    """Materialize entry metadata in one scan, replacing each payload with its size and SHA-1."""
    return saved(
        entries.selectExpr(
            "* EXCEPT (fields, payload)",
            "try_cast(fields['page-id'] AS bigint) AS page_id",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )


def write_quarantine_log(catalogue: DataFrame, output_dir: str) -> None:
    """Write corrupt ranges from :func:`build_catalogue` to a new directory, and warn if any exist."""
    corrupt_ranges = catalogue.where("damage IS NOT NULL").select(
        "path", "offset", "length", "damage"
    )
    corrupt_ranges.write.parquet(output_dir)
    count, total_bytes = corrupt_ranges.agg(F.count("*"), F.sum("length")).first()
    if count:
        _log.warning(
            "quarantined %d bytes in %d gaps, which %s lists",
            total_bytes,
            count,
            output_dir,
        )


def build_page_index(catalogue: DataFrame) -> DataFrame:
    """Index each response and revisit from :func:`build_catalogue` with its resolved payload metadata.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for a revisit,
    the original response's page id in ``refers_to``. If that response is missing, ``payload_bytes``,
    ``payload_digest`` and ``refers_to`` are null.
    """
    records = catalogue.where("record_type IN ('response', 'revisit')")
    metadata = F.struct("page_id", "payload_bytes", "payload_digest")
    response_metadata = F.when(F.col("record_type") == "response", metadata)
    resolved = with_group_totals(
        records,
        ["response_id"],
        ["path", "offset"],
        response=(F.max, response_metadata),
    )
    return resolved.selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def _build_page_member(
    capture: dict, original: dict, payload: bytes, date: str, level: int
) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())
    is_revisit = capture != original

    def encode_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", safe=punctuation)

    def build_record_id(page: dict) -> str:
        name = f"{page['url']} {page['page_id']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(capture),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["page_id"] is not None:
        fields["Page-ID"] = str(capture["page_id"])
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = encode_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return build_gzip_member(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        level,
    )


def _strip_trailing_zero_byte(archive: bytes) -> bytes:
    """Strip the final zero byte, which Spark's text writer restores as its required line separator.

    This is the most significant byte of the last gzip member's size, so it is zero below 16 MiB.
    If it is non-zero, an empty member is appended first.
    """
    return (
        archive if archive.endswith(b"\0") else archive + gzip.compress(b"", mtime=0)
    )[:-1]


def _read_entries(path: str, content: bytes | None) -> Iterator[dict]:
    with _open_stream(path) if content is None else io.BytesIO(content) as stream:
        yield from (_to_entry(path, item) for item in recover_records(stream))


def _open_stream(path: str) -> BinaryIO:
    filesystem, file_path = fs.FileSystem.from_uri(arrow_uri(path))
    return io.BufferedReader(filesystem.open_input_file(file_path), _BATCH_BYTES)


def _to_entry(path: str, item: Record | CorruptRange) -> dict:
    location = {"path": path, "offset": item.offset, "length": item.length}
    if isinstance(item, CorruptRange):
        return location | {"damage": item.reason}
    is_http = item.fields.get("content-type", "").startswith("application/http")
    payload = item.block.partition(b"\r\n\r\n")[2] if is_http else item.block
    return location | {"fields": item.fields, "payload": payload}


def _estimate_entry_bytes(entry: dict) -> int:
    return len(entry.get("payload", b"")) + 1024


def _batch_by_size(
    items: Iterable, get_size: Callable[..., int], target_size: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += get_size(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
