"""A result table with one row per key, on plain Parquet.

Plain Parquet has no ``MERGE``, and rewriting a table for every micro-batch would cost as much as
its whole history. The table therefore uses merge-on-read: each write adds a *part*, a directory
with only that write's rows, and reads merge the parts by key. A small version file, written last,
lists the active parts. This provides:

* incremental writes, whose cost scales with the change rather than the table;
* atomic commits: readers see all of a write or none of it, even if the write fails;
* idempotent retries, because the version file records each writer's last write ID.

Writes only merge small parts; large ones are left to :meth:`KeyedTable.compact`.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.scaling.joins import fits_broadcast
from linetally.settings import TIMESTAMP_PUSHDOWN, default_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.table_versions import Part, TableVersions, Version
from linetally.sources.tables import read_parquet

DEFAULT_RETENTION_SECONDS = 6 * 3600

# Metadata columns: the version that wrote the row, whether it overrides older rows with the same
# key, and whether it holds values (false for tombstones).
_BOOKKEEPING = "_version bigint, _overrides boolean, _present boolean"
_PARTS_PER_MERGE = 8
_MOST_BYTES_PER_MERGE = 32 * 1024 * 1024


class WriteId(NamedTuple):
    """Idempotency key for a write. ``number`` must be strictly increasing per writer."""

    writer: str
    number: int


class KeyedTable:
    """A keyed table at ``path``. It is empty until the first write creates it.

    ``combine`` maps column names to the aggregate function that :meth:`accumulate` uses to merge
    new values with stored ones. Columns that are not listed are summed.

    Keys must be unique within a write. If the table is ``shared``, a write that conflicts with a
    concurrent commit is applied after it. Otherwise the conflict raises ``FileExistsError``, which
    is the safe behavior for rows derived from the table itself.

    Each writer deletes its own files ``retention_seconds`` after they are superseded. Reads must
    finish within that retention period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        shared: bool = False,
        retention_seconds: float = DEFAULT_RETENTION_SECONDS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._combine = combine or {}
        self._fields = StructType.fromDDL(schema)
        self._files = FileSystem(spark, path)
        self._shared = shared
        self._versions = TableVersions(self._files, path, retention_seconds)

    def version(self) -> int:
        """Return the latest version number. Each write increments it by one."""
        return self._versions.newest()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version, with one row per key."""
        return self._values(self._fold(self._versions.load(version).parts))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Look up distinct keys. If they can be broadcast, only matching rows are shuffled."""
        keys = keys.select(*self.keys)
        lookup_keys = F.broadcast(keys) if fits_broadcast(keys) else keys
        return self._values(self._fold(self._versions.load().parts, lookup_keys))

    def read_with_versions(self) -> DataFrame:
        """Like :meth:`read`, with the ``version`` that last changed each row."""
        df = self._fold(self._versions.load().parts).filter("_present")
        return df.select(*self._fields.names, F.col("_version").alias("version"))

    def read_unfolded(self) -> DataFrame:
        """Read all parts without merging, including superseded rows. Never shuffles."""
        return self._values(
            self._scan([part.folder for part in self._versions.load().parts])
        )

    def written_in(self, version: int) -> DataFrame:
        """Return only the rows written in ``version``, excluding tombstones."""
        return self._values(self._scan(self._versions.load(version).written))

    def last_step(self, writer: str) -> int | None:
        """Return the sequence number of the writer's last committed write."""
        return self._versions.load().steps.get(writer)

    def folders_in_use(self) -> list[str]:
        """List the current version's directories. Others under ``parts`` serve older versions."""
        return [
            self._versions.part_path(part.folder)
            for part in self._versions.load().parts
        ]

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Update or insert rows by key. Rows matching ``delete_when`` delete their key."""
        self._write(df, write_id, overrides=True, delete_when=delete_when)

    def accumulate(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert by aggregating with the stored values. Missing and null values are ignored."""
        self._write(df, write_id, accumulates=True)

    def insert(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append rows whose keys are known to be new, so readers do not need to merge them."""
        self._write(df, write_id)

    def compact(self) -> None:
        """Compact the current parts into one, so reads avoid a shuffle until the next write.

        The parts are sealed first to prevent concurrent writes from merging them. If a concurrent
        compaction commits first, its result is kept and this one is discarded.
        """

        def seal_parts(latest: Version, _: int) -> Version:
            return Version(
                [replace(part, sealed=True) for part in latest.parts], latest.steps
            )

        def replace_sealed_parts(latest: Version, _: int) -> Version:
            if latest.parts[: len(sealed)] != sealed:
                return Version(latest.parts, latest.steps)
            return Version([merged, *latest.parts[len(sealed) :]], latest.steps)

        if len(self._versions.load().parts) > 1:
            sealed = self._commit(self.version() + 1, seal_parts, []).parts
            (merged,) = self._merge_from(sealed, 0)
            self._commit(self.version() + 1, replace_sealed_parts, [merged.folder])

    def _write(
        self,
        df: DataFrame,
        write_id: WriteId | None,
        overrides: bool = False,
        accumulates: bool = False,
        delete_when: Column | None = None,
    ) -> None:
        def is_committed(latest: Version) -> bool:
            return (
                write_id is not None
                and latest.steps.get(write_id.writer, -1) >= write_id.number
            )

        expected = self.version() + 1
        previous = self._versions.load(expected - 1)
        if is_committed(previous):
            return
        is_present = (
            F.lit(True) if delete_when is None else ~delete_when.eqNullSafe(True)
        )
        changes = df.withColumn("_present", is_present).selectExpr(
            *self._stored_columns(),
            f"{expected}L _version",
            f"{overrides} _overrides",
            "_present",
        )
        part = self._save(changes, overrides, accumulates)
        next_version = self.version() + 1 if self._shared else expected
        merged = (
            self._merge_small([*previous.parts, part])
            if next_version == expected
            else [part]
        )

        def add_part(latest: Version, version: int) -> Version:
            if is_committed(latest):
                return Version(latest.parts, latest.steps)
            appended = [*latest.parts, replace(part, late_version=version)]
            last_write_ids = latest.steps | dict([write_id] if write_id else [])
            return Version(
                merged if version == expected else appended,
                last_write_ids,
                [part.folder],
            )

        self._commit(next_version, add_part, [part.folder, merged[-1].folder])

    def _commit(
        self,
        version: int,
        update_fn: Callable[[Version, int], Version],
        new_folders: list[str],
    ) -> Version:
        """Commit an update as ``version``. On conflict, shared tables retry against the latest."""
        while True:
            manifest = update_fn(self._versions.load(version - 1), version)
            try:
                self._versions.commit(version, manifest, new_folders)
                return manifest
            except FileExistsError:
                if not self._shared:
                    raise
                version = self.version() + 1

    def _values(self, df: DataFrame) -> DataFrame:
        return df.filter("_present").select(*self._fields.names)

    def _stored_columns(self) -> list[str]:
        columns = []
        for column in self._fields:
            name = f"`{column.name}`"
            value = name if column.name in self.keys else f"IF(_present, {name}, NULL)"
            columns.append(f"CAST({value} AS {column.dataType.simpleString()}) {name}")
        return columns

    def _fold(self, parts: list[Part], keys: DataFrame | None = None) -> DataFrame:
        """Merge consecutive parts by key. Keys are unique per part, so there is no key skew."""
        df = self._scan([part.folder for part in parts if not part.late_version])
        for part in (part for part in parts if part.late_version):
            late_df = self._scan([part.folder]).withColumn(
                "_version", F.lit(part.late_version)
            )
            df = df.union(late_df)
        if keys is not None:
            df = df.join(keys, self.keys, "semi")
        if any(part.overrides for part in parts[1:]):
            override_version = F.when(F.col("_overrides"), F.col("_version")).otherwise(
                0
            )
            last_override = F.max(override_version).over(Window.partitionBy(*self.keys))
            df = (
                df.withColumn("_since", last_override)
                .filter("_version >= _since")
                .drop("_since")
            )
        if any(part.accumulates for part in parts[1:]):
            value_columns = [
                name for name in self._fields.names if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(
                *(
                    self._combine.get(name, F.sum)(name).alias(name)
                    for name in value_columns
                ),
                *(
                    F.max(name).alias(name)
                    for name in ("_version", "_overrides", "_present")
                ),
            )
        return df

    def _merge_small(self, parts: list[Part]) -> list[Part]:
        """Merge the newest parts when there are enough small ones of comparable size.

        A part is only merged if the other parts total at least its size, which limits write
        amplification. The size of each merge is capped to bound write latency.
        """
        min_start = max(
            (index + 1 for index, part in enumerate(parts) if part.sealed), default=0
        )
        for start in range(min_start, len(parts) - _PARTS_PER_MERGE + 1):
            sizes = [part.size for part in parts[start:]]
            if 2 * max(sizes) <= sum(sizes) <= _MOST_BYTES_PER_MERGE:
                return self._merge_from(parts, start)
        return parts

    def _merge_from(self, parts: list[Part], start: int) -> list[Part]:
        """Rewrite ``parts[start:]`` as one part, sorted by key to enable data skipping."""
        older, to_merge = parts[:start], parts[start:]
        df = self._fold(to_merge) if older else self._fold(to_merge).filter("_present")
        overrides = any(part.overrides for part in to_merge)
        accumulates = any(part.accumulates for part in to_merge)
        return [*older, self._save(df.orderBy(*self.keys), overrides, accumulates)]

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [self._versions.part_path(folder) for folder in folders]
        return read_parquet(self.spark, f"{self.schema}, {_BOOKKEEPING}", paths)

    def _save(self, changes: DataFrame, overrides: bool, accumulates: bool) -> Part:
        folder = uuid.uuid4().hex
        path = self._versions.part_path(folder)
        with default_settings(changes.sparkSession, TIMESTAMP_PUSHDOWN):
            changes.write.parquet(path)
        return Part(folder, self._files.size(path), overrides, accumulates)
