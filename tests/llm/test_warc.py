"""Round-trip and corruption recovery tests for WARC archives."""

import gzip
import tracemalloc
from itertools import accumulate

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm import queries, warc, warc_records
from linetally.llm.warc_records import (
    CorruptRange,
    Record,
    build_gzip_member,
    recover_records,
)
from tests.llm.support import (
    LONG_TEXT,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import create_df, sorted_rows
from tests.support.statements import assert_matches_reference_sql

EDGE_CASE_PAGES = [
    *((n, f"http://a.example/{n}", "é" * 500) for n in (1, 9, 4, 4, 9, None)),
    *((n, "http://a.example/small", "x" * 999) for n in (11, 12)),
    (13, None, None),
    (14, "http://b.example/line\r\nWARC-Type: forged 😀", ""),
    (15, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f"),
    (-(2**62), "http://c.example/", LONG_TEXT),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def members(compressed: bool, count: int = 5) -> list[bytes]:
    fields = {"WARC-Type": "resource", "WARC-Date": "2025-01-01T00:00:00Z"}
    gzip_members = [
        build_gzip_member(
            fields | {"WARC-Record-ID": f"<urn:x:{n}>"},
            generate_text(n, 30).encode(),
            6,
        )
        for n in range(count)
    ]
    return gzip_members if compressed else list(map(gzip.decompress, gzip_members))


def read_record_blocks(archive: bytes) -> list[str]:
    return [
        item.block.decode()
        for item in recover_records(archive)
        if isinstance(item, Record)
    ]


def test_round_trip_matches_reference_sql(spark, medium_tables):
    assert_matches_reference_sql(spark, queries.warc_round_trip, medium_tables)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_round_trip_preserves_pages(spark, tmp_path, rows):
    pages_df = create_pages_df(spark, rows)
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(pages_df, archive_dir, archive_bytes=800)
    entries_df = warc.read_archives(spark, archive_dir)
    expected = duckdb.from_arrow(pages_df.select("page_id", "html").toArrow())
    expected = expected.query("pages", queries.WARC_ROUND_TRIP_SQL).fetchall()
    assert sorted_rows(
        warc.build_page_index(warc.build_catalogue(entries_df))
    ) == sort_nulls_first(expected)
    assert {row.payload.decode() for row in entries_df.collect()} == {
        row[2] or "" for row in rows
    }
    assert entries_df.filter("damage IS NOT NULL").isEmpty()


def test_archive_with_large_record_is_valid_gzip(spark, tmp_path):
    pages_df = spark.range(0, 3, 1, 1).selectExpr(
        "id page_id", "'u:x' url", "space(id * 9e6) html"
    )
    warc.write_archives(pages_df, str(tmp_path / "archives"))
    (archive,) = (tmp_path / "archives").glob("*.warc.gz")
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 3
    )
    assert [type(item) for item in recover_records(archive.read_bytes())] == [
        Record
    ] * 3


def test_corrupt_response_is_quarantined_and_leaves_revisit_unresolved(
    spark, tmp_path, caplog
):
    pages_df = create_pages_df(
        spark, [(1, "u:1", "x" * 1000), (2, "u:2", "x" * 1000), (3, "u:3", "y")]
    )
    warc.write_archives(pages_df, str(tmp_path / "sound"))
    archive = bytearray().join(
        path.read_bytes() for path in (tmp_path / "sound").glob("*.gz")
    )
    response = next(
        record
        for record in recover_records(bytes(archive))
        if record.fields["page-id"] == "2"
    )
    archive[response.offset + response.length - 6] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(archive)

    catalogue_df = warc.build_catalogue(
        warc.read_archives(spark, str(tmp_path / "damaged.warc.gz"))
    )
    warc.write_quarantine_log(catalogue_df, str(tmp_path / "log"))
    quarantine_df = spark.read.parquet(str(tmp_path / "log")).drop("path")
    assert sorted_rows(quarantine_df) == [
        (response.offset, response.length, "corrupt gzip member")
    ]
    assert f"quarantined {response.length} bytes in 1 gaps" in caplog.text
    index_df = warc.build_page_index(catalogue_df).drop("payload_digest")
    assert sorted_rows(index_df) == [
        (1, None, "revisit", None),
        (3, 1, "response", None),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 300), st.binary(max_size=20))
def test_recovers_intact_records_and_accounts_for_every_byte(
    zipped, offset_ratio, num_deleted, junk
):
    archive_members = members(zipped)
    original = b"".join(archive_members)
    start = int(offset_ratio * len(original))
    corrupted = original[:start] + junk + original[start + num_deleted :]

    items = list(recover_records(corrupted))
    boundaries = [0, *accumulate(item.length for item in items)]
    assert [*(item.offset for item in items), len(corrupted)] == boundaries
    intact_blocks = {
        generate_text(n, 30)
        for n, member in enumerate(archive_members)
        if member in corrupted
    }
    assert (
        intact_blocks
        <= set(read_record_blocks(corrupted))
        <= set(read_record_blocks(original))
    )


@pytest.mark.parametrize(
    "old, new, reason",
    [
        (b"WARC/1.1", b"WORC/1.1", "no version line"),
        (b"Content-Length: ", b"Content-Length: 1", "wrong length"),
        (b"Content-Length: ", b"Content-Length: -", "malformed length"),
        (b"WARC-Type:", b"WARC-Type", "malformed header line"),
        (b"WARC-Date", b"WARC-Data", "mandatory field missing or repeated"),
        (
            generate_text(1, 1).encode(),
            generate_text(1, 1).upper().encode(),
            "wrong block digest",
        ),
    ],
)
def test_corrupt_range_reports_failure_reason(old, new, reason):
    first, second, third = members(False, 3)
    second = second.replace(old, new)
    assert list(recover_records(first + second + third))[1:-1] == [
        CorruptRange(len(first), len(second), reason)
    ]


def test_reads_multiple_records_from_single_gzip_member():
    archive = gzip.compress(b"junk".join(members(False)))
    assert read_record_blocks(archive) == [generate_text(n, 30) for n in range(5)]


def test_reads_gzip_member_over_2_gib_with_bounded_memory(tmp_path):
    size, count = 1 << 22, 513
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025\r\n"
    record = b"%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (header, size, bytes(size))
    with gzip.open(tmp_path / "whole.warc.gz", "wb", compresslevel=1) as stream:
        stream.writelines([record] * count)
    with open(tmp_path / "whole.warc.gz", "rb") as stream:
        tracemalloc.start()
        sizes = [
            len(item.block) if isinstance(item, Record) else item
            for item in recover_records(stream)
        ]
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert sizes == [size] * count
    assert peak < 100 << 20


def test_archive_rolls_over_after_reaching_size_limit(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(n, "u:x", generate_text(n, 10 + 40 * (n % 9))) for n in range(200)]
    )
    warc.write_archives(
        pages_df.coalesce(1), str(tmp_path / "archives"), archive_bytes=5000
    )
    archives = [
        list(recover_records(path.read_bytes()))
        for path in tmp_path.glob("archives/*.warc.gz")
    ]
    assert sum(map(len, archives)) == 200 and 10 < len(archives) < 100
    assert all(record.offset < 5000 for records in archives for record in records)


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    for name, zipped in [("a b%20#.warc.gz", True), ("plain.warc", False)]:
        (tmp_path / name).write_bytes(b"junk".join(members(zipped))[:-9])

    def read_entries(max_whole_file_bytes: int) -> list:
        entries_df = warc.read_archives(
            spark, f"{tmp_path}/*.warc*", max_whole_file_bytes
        )
        return entries_df.orderBy("path", "offset").collect()

    streamed = read_entries(0)
    assert streamed == read_entries(1 << 20)
    assert [row.damage is None for row in streamed] == [True, False] * 8


@pytest.mark.parametrize("zipped", [True, False])
def test_finds_record_start_across_chunk_boundary(zipped):
    for length in range(
        warc_records._READ_CHUNK_BYTES - 12, warc_records._READ_CHUNK_BYTES + 12
    ):
        assert read_record_blocks(b"?" * length + members(zipped, 1)[0]) == [
            generate_text(0, 30)
        ]


def test_skips_large_corrupt_range_with_bounded_memory(tmp_path):
    first, second = members(True, 2)
    with open(tmp_path / "holed.warc.gz", "w+b") as stream:
        stream.write(first)
        stream.seek(len(first) + (40 << 20))
        stream.write(second)
        tracemalloc.start()
        items = list(recover_records(stream))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert [item.length for item in items] == [len(first), 40 << 20, len(second)]
    assert peak < 1 << 20
