"""Crash-safe, versioned outputs on plain Parquet folders.

Every write goes to a new version folder, which is committed by adding a marker file. Readers therefore see either
the old state or the new one, never a partial write, and a rerun supersedes earlier output without deleting it.
Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealsift.frames import get_latest_per_key
from dealsift.sources import storage
from dealsift.sources.lookups import write_by_key

COMPLETE_MARKER = "_COMPLETE"
# Changing this value breaks existing tables: it determines which parts a compacted folder contains.
_MERGE_FACTOR = 8
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class Versions:
    """The version folders under one output path. `folders` maps each committed version number to its path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.folders: dict[int, str] = {}
        self._written: dict[int, str] = {}
        for name in storage.list_folders_containing(spark, self.root, COMPLETE_MARKER):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                self.folders.setdefault(int(match[1]), f"{self.root}/{name}")

    @property
    def last_number(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return max(self.folders, default=0)

    @property
    def latest(self) -> str | None:
        """The path of the latest committed version, or None if there is none."""
        return self.folders.get(self.last_number)

    @contextmanager
    def new(self, version: int | None = None) -> Iterator[str]:
        """Yield a folder to write to, and commit it as `version` (by default the next one) if the block succeeds."""
        version = self.last_number + 1 if version is None else version
        folder = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        yield folder
        storage.write_bytes(self.spark, f"{folder}/{COMPLETE_MARKER}", b"")
        self.folders[version] = self._written[version] = folder

    def keep_only(self, *versions: int) -> None:
        """Delete the versions this instance wrote, except `versions`. Versions from earlier runs are never deleted."""
        for version in self._written.keys() - set(versions):
            folder = self._written.pop(version)
            del self.folders[version]
            for target in (f"{folder}/{COMPLETE_MARKER}", folder):
                file_system, path = storage.resolve_hadoop_path(self.spark, target)
                file_system.delete(path, True)


def read_output(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read a Parquet table from the latest version of a job's output."""
    folder = Versions(spark, output).latest
    if folder is None:
        raise FileNotFoundError(f"Nothing is stored at {output}")
    return spark.read.parquet(f"{folder}/{table}.parquet")


class _StoredTable:
    """A Parquet table stored in numbered parts. Given a `schema`, it can be read before the first write."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.parts = Versions(spark, root)
        self._schema = schema

    def _write(self, df: DataFrame, part_number: int | None) -> None:
        self._schema = df.schema
        with self.parts.new(part_number) as folder:
            self._write_files(df, folder)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            return (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            ).parquet(*folders)
        if self._schema is None:
            raise FileNotFoundError(f"Nothing is stored at {self.parts.root}")
        return self.spark.createDataFrame([], self._schema).limit(0)


class AppendTable(_StoredTable):
    """An append-only table. With a `key`, its layout is optimized for `dealsift.sources.lookups.lookup_by_key`.

    Compaction is tiered: every 8 parts are compacted into one folder, every 8 of those into a larger one, and so on.
    A reader therefore opens at most 7 folders per tier, and a row is rewritten once per tier. Folders that this
    instance wrote and has since compacted are deleted at the next compaction, which gives readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        key: str | None = None,
    ) -> None:
        super().__init__(spark, root, schema)
        self._merged = Versions(spark, f"{root}/merged")
        self._key = key

    def append(self, df: DataFrame, part_number: int | None = None) -> None:
        """Append the rows as part `part_number` (by default the next one)."""
        self._write(df, part_number)
        part_number = self.parts.last_number
        if part_number % _MERGE_FACTOR == 0:
            active_folders = self._folders_after(0)
            with self._merged.new(part_number) as folder:
                self._write_files(
                    self._merge(
                        self._read(
                            self._folders_after(
                                part_number - _compacted_part_count(part_number)
                            )
                        )
                    ),
                    folder,
                )
            for versions in (self.parts, self._merged):
                versions.keep_only(
                    part_number,
                    *(
                        version
                        for version, path in versions.folders.items()
                        if path in active_folders
                    ),
                )

    def read(self) -> DataFrame:
        """Read all committed parts."""
        return self._read(self._folders_after(0))

    def read_last_part(self) -> DataFrame:
        """Read the most recently appended part."""
        return self._read([self.parts.latest] if self.parts.latest else [])

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write_files(self, df: DataFrame, folder: str) -> None:
        if self._key:
            write_by_key(df, folder, self._key)
        else:
            df.write.parquet(folder)

    def _folders_after(self, first: int) -> list[str]:
        """Return the fewest folders that cover all parts numbered above `first`, newest first."""
        part_number, folders = self.parts.last_number, []
        while part_number > first:
            is_compacted = part_number in self._merged.folders
            folders.append(
                (self._merged if is_compacted else self.parts).folders.get(part_number)
            )
            part_number -= _compacted_part_count(part_number) if is_compacted else 1
        return [folder for folder in folders if folder]


def _compacted_part_count(part_number: int) -> int:
    """Return the number of parts in a compacted folder: the size of the highest tier ending at `part_number`."""
    return (
        1
        if part_number % _MERGE_FACTOR
        else _MERGE_FACTOR * _compacted_part_count(part_number // _MERGE_FACTOR)
    )


class SnapshotTable(_StoredTable):
    """A table that is fully replaced on each write, such as running counts."""

    def replace(self, df: DataFrame, part_number: int | None = None) -> None:
        """Write a new snapshot, retaining the previous one for readers that are still using it."""
        previous_part_number = self.parts.last_number
        self._write(df, part_number)
        self.parts.keep_only(previous_part_number, self.parts.last_number)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read([self.parts.latest] if self.parts.latest else [])


class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key: the greatest by `order`, with ties going to the last write.

    Without `order`, keys must be unique within a batch.

    An upsert appends only its own rows, so its cost does not grow with the table. Rows are deduplicated on read and
    during compaction. Neither needs a shuffle as long as all rows were written through this instance's `insert`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        order: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        super().__init__(
            spark,
            f"{root}/changes",
            schema and StructType([*schema]).add("_part_no", "integer"),
        )
        self._row_key, self._order = key, order
        self._keys_may_repeat = bool(self.parts.folders)

    def insert(self, df: DataFrame) -> None:
        """Insert a batch of rows. Keys must be unique within the batch and not already in the table."""
        self.append(df.selectExpr("*", f"{self.parts.last_number + 1} AS _part_no"))

    def upsert(self, df: DataFrame) -> None:
        """Upsert a batch of rows. This operation is idempotent."""
        self._keys_may_repeat = True
        self.insert(df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = self._folders_after(0)
        delta_folders = folders[:-1]
        base_folders = folders[-1:]
        if self._order or not self._keys_may_repeat:
            return self._merge(self._read(folders)).drop("_part_no")
        if not delta_folders:
            return self._read(base_folders).drop("_part_no")
        unchanged_df = self._read(base_folders).join(
            self._read(delta_folders), self._row_key, "left_anti"
        )
        return unchanged_df.unionByName(self._merge(self._read(delta_folders))).drop(
            "_part_no"
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(rows, self._row_key, [*self._order, "_part_no"])
            if self._keys_may_repeat
            else rows
        )
