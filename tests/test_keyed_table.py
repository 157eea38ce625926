"""Tests for KeyedTable writes, failure recovery and idempotency."""

import random
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linetally.scaling.concurrency import run_concurrently
from linetally.sources import keyed_table
from linetally.sources.keyed_table import KeyedTable, WriteId
from linetally.sources.store import COUNT_SCHEMA
from tests.support.frames import (
    collect_as_dict,
    create_df,
    get_executed_plan,
    sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), COUNT_SCHEMA, ["word"])


@pytest.fixture
def writer(spark, table):
    """Return a factory that reopens the table in shared mode to simulate another job."""
    return partial(KeyedTable, spark, table.path, COUNT_SCHEMA, ["word"], shared=True)


@pytest.fixture
def counts(spark):
    return lambda **word_counts: create_df(
        spark, word_counts.items(), COUNT_SCHEMA
    ).coalesce(1)


def test_table_is_empty_before_first_write(table):
    assert table.read().columns == ["word", "count"]
    assert (table.version(), table.read().count()) == (0, 0)


def test_upsert_replaces_only_matching_keys(table, counts):
    table.upsert(counts(a=1, b=2, c=3))
    table.upsert(counts(b=None, c=1, d=4))
    expected = [("a", 1, 1), ("b", None, 2), ("c", 1, 2), ("d", 4, 2)]
    assert sorted_rows(table.read_with_versions()) == expected
    assert collect_as_dict(table.read(version=1)) == {"a": 1, "b": 2, "c": 3}
    assert collect_as_dict(table.written_in(2)) == {"b": None, "c": 1, "d": 4}


def test_accumulate_handles_nulls_new_keys_and_64_bit_counts(table, counts):
    table.insert(counts(big=2**31 - 1, null=None, untouched=None))
    table.accumulate(counts(big=5, null=2, new=3))
    assert collect_as_dict(table.read()) == {
        "big": 2**31 + 4,
        "null": 2,
        "new": 3,
        "untouched": None,
    }


def test_writes_are_idempotent_per_writer_and_step(spark, table, counts):
    for write_id in [
        WriteId("x", 0),
        WriteId("x", 0),
        WriteId("y", 0),
        WriteId("x", 1),
        WriteId("x", 0),
    ]:
        KeyedTable(spark, table.path, COUNT_SCHEMA, ["word"]).accumulate(
            counts(a=1), write_id
        )
    assert collect_as_dict(table.read()) == {"a": 3}
    assert [table.last_step(writer_id) for writer_id in "xyz"] == [1, 0, None]


def test_failed_write_preserves_existing_rows(spark, table, counts):
    table.upsert(counts(a=1))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "chr(97 + id) AS word", "IF(id = 3, raise_error('made-up failure'), 9) AS count"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(failing_df, WriteId("x", 0))
    assert collect_as_dict(table.read()) == {"a": 1}
    table.upsert(counts(a=2), WriteId("x", 0))
    assert collect_as_dict(table.read()) == {"a": 2}


def test_unshared_table_rejects_conflicting_commit(spark, table, counts, monkeypatch):
    KeyedTable(spark, table.path, COUNT_SCHEMA, ["word"]).upsert(counts(a=1))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(table, "version", lambda: 0)
        table.upsert(counts(a=2))
    assert collect_as_dict(table.read()) == {"a": 1}


def test_compaction_preserves_rows_and_write_ids_and_avoids_shuffle_on_read(
    table, counts
):
    table.upsert(counts(a=1, b=2))
    table.upsert(counts(b=0), delete_when=F.col("count") == 0)
    table.accumulate(counts(a=1), WriteId("x", 0))
    table.compact()
    table.accumulate(counts(a=1), WriteId("x", 0))
    assert collect_as_dict(table.read()) == {"a": 2}
    assert "Exchange" not in get_executed_plan(table.read())
    assert table.written_in(table.version()).isEmpty()


def test_random_writes_match_reference_dict_across_part_merges(
    table, counts, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_PARTS_PER_MERGE", 3)
    rng = random.Random(1)
    expected = {f"w{n}": n for n in range(5000)}
    table.insert(counts(**expected))
    initial_parts = table.folders_in_use()
    for _ in range(14):
        updates = {f"w{n}": rng.randint(0, 2) for n in rng.sample(range(-3, 5), 4)}
        if rng.random() < 0.5:
            table.accumulate(counts(**updates))
            expected |= {
                word: expected.get(word, 0) + count for word, count in updates.items()
            }
        else:
            table.upsert(counts(**updates), delete_when=F.col("count") == 0)
            expected = {
                word: n
                for word, n in (expected | updates).items()
                if updates.get(word) != 0
            }
        assert collect_as_dict(table.read()) == expected
    assert len(table.folders_in_use()) <= 3
    assert (
        table.folders_in_use()[:1] == initial_parts
    ), "small writes must not rewrite a large history"


def inject_concurrent_writes(monkeypatch, table: KeyedTable, *writes) -> None:
    """Patch ``table`` to run ``writes`` after it saves a part but before it commits."""
    original_save = table._save

    def save_then_run_writes(*args):
        part = original_save(*args)
        for write in writes:
            write()
        return part

    monkeypatch.setattr(table, "_save", save_then_run_writes)


def list_file_names(table: KeyedTable, subdir: str) -> list[str]:
    return sorted(path.name for path in Path(table.path, subdir).iterdir())


def test_writes_do_not_rewrite_large_parts(table, counts, monkeypatch):
    monkeypatch.setattr(keyed_table, "_PARTS_PER_MERGE", 2)
    monkeypatch.setattr(keyed_table, "_MOST_BYTES_PER_MERGE", 20_000)
    for _ in range(3):
        table.accumulate(counts(**{f"w{n}": n for n in range(3000)}))
    large_parts = table.folders_in_use()
    for _ in range(3):
        table.accumulate(counts(w1=1))
    assert len(large_parts) == 3 and table.folders_in_use()[:3] == large_parts
    assert len(table.folders_in_use()) < 6
    assert collect_as_dict(table.read())["w1"] == 6


def test_table_tolerates_missing_old_version_files(table, writer, counts):
    for _ in range(4):
        table.accumulate(counts(a=1))
    for name in list_file_names(table, "versions")[:-1:2]:
        Path(table.path, "versions", name).unlink()
    assert collect_as_dict(writer().read()) == {"a": 4}
    writer().accumulate(counts(a=1))
    assert (writer().version(), collect_as_dict(writer().read())) == (5, {"a": 5})


def test_writer_expires_only_its_own_files(table, writer, counts):
    table.accumulate(counts(a=1))
    existing_parts = list_file_names(table, "parts")
    existing_versions = list_file_names(table, "versions")
    shared_table = writer(retention_seconds=0)
    for _ in range(3):
        shared_table.accumulate(counts(a=1))
    shared_table.compact()
    assert set(list_file_names(table, "parts")) == {
        *existing_parts,
        Path(*shared_table.folders_in_use()).name,
    }
    assert list_file_names(table, "versions")[:-1] == existing_versions
    assert collect_as_dict(writer().read()) == {"a": 4}


def test_snapshot_remains_readable_after_compaction(table, counts):
    for _ in range(2):
        table.accumulate(counts(a=1))
    snapshot_df = table.read()
    table.compact()
    assert collect_as_dict(snapshot_df) == {"a": 2}


def test_conflicting_write_commits_after_concurrent_writes(writer, counts, monkeypatch):
    batch_writer, stream_writer = writer(), writer()
    inject_concurrent_writes(
        monkeypatch,
        batch_writer,
        *[lambda: stream_writer.accumulate(counts(a=1, b=1))] * 2,
    )
    batch_writer.upsert(counts(a=10))
    stream_writer.accumulate(counts(a=1))
    assert sorted_rows(stream_writer.read_with_versions()) == [
        ("a", 11, 4),
        ("b", 2, 2),
    ]
    stream_writer.compact()
    assert collect_as_dict(batch_writer.read()) == {"a": 11, "b": 2}


def test_concurrent_writes_with_same_write_id_apply_once(writer, counts, monkeypatch):
    stalled_writer = writer()
    inject_concurrent_writes(
        monkeypatch,
        stalled_writer,
        lambda: writer().accumulate(counts(a=1), WriteId("x", 0)),
    )
    stalled_writer.accumulate(counts(a=1), WriteId("x", 0))
    assert collect_as_dict(stalled_writer.read()) == {"a": 1}


def test_compaction_succeeds_with_concurrent_part_merges(writer, counts, monkeypatch):
    compactor, stream_writer = writer(), writer()
    for _ in range(2):
        stream_writer.accumulate(counts(a=1))
    initial_parts = stream_writer.folders_in_use()
    monkeypatch.setattr(keyed_table, "_PARTS_PER_MERGE", 3)
    inject_concurrent_writes(
        monkeypatch, compactor, *[lambda: stream_writer.accumulate(counts(a=1))] * 3
    )
    compactor.compact()
    assert (
        len(set(stream_writer.folders_in_use()) - set(initial_parts))
        == len(stream_writer.folders_in_use())
        == 2
    )
    assert collect_as_dict(stream_writer.read()) == {"a": 5}


def test_concurrent_writers_do_not_lose_updates(spark, writer, counts):
    def increment_three_times():
        shared_table = writer()
        for _ in range(3):
            shared_table.accumulate(counts(a=1))

    run_concurrently(spark, *[increment_three_times] * 4)
    assert collect_as_dict(writer().read()) == {"a": 12}


def test_conflicting_compaction_leaves_rows_unchanged(writer, counts, monkeypatch):
    compactor, other_writer = writer(), writer()
    for _ in range(2):
        other_writer.accumulate(counts(a=1))
    inject_concurrent_writes(
        monkeypatch,
        compactor,
        other_writer.compact,
        lambda: other_writer.accumulate(counts(a=1)),
    )
    compactor.compact()
    assert collect_as_dict(other_writer.read()) == {"a": 3}


def test_version_lookup_is_thread_safe(spark, table, counts, monkeypatch):
    def delayed_exists(path, original_exists=table._files.exists):
        time.sleep(0.05)
        return original_exists(path)

    table.upsert(counts(a=1))
    monkeypatch.setattr(table._files, "exists", delayed_exists)
    assert run_concurrently(spark, *[table.version] * 4) == [1] * 4
