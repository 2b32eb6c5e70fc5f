"""Parquet tables under a single root, with atomic multi-table commits.

Every write goes to a new folder, and folders are never modified or deleted. A versioned manifest
lists each table's folders, so committing any number of tables only requires creating one small
file. A job that fails before committing leaves nothing visible to readers.
Concurrent readers are supported, but only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.schema import Table
from starwright.session import JobPool, new_scratch_path
from starwright.sources.files import Folder

log = logging.getLogger(__name__)

# A table is compacted once it exceeds either limit. MAX_APPENDS applies only to sorted tables.
MAX_PATCHES = 16
MAX_APPENDS = 32

# Captures the store-generated part of a path: the write id and any partition folders below it.
_WRITE_FOLDER_PATTERN = r".*/(write-[0-9a-f]{32}.*)"


class SchemaMismatchError(ValueError):
    """A DataFrame's columns or types do not match the table's declared schema."""


class WriteMode(Enum):
    APPEND = "append"
    PATCH = "patch"  # Upsert by primary key
    REPLACE = "replace"


@dataclass(frozen=True)
class TableUpdate:
    """Folders to commit and their write mode. ``row_count`` is the table's new total, if known."""

    table: Table
    mode: WriteMode
    folders: Sequence[str]
    row_count: int | None = None


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet ``folders`` with the declared schema. The result is empty if there are none."""
    if not folders:
        null_columns = (
            f"cast(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
    df = spark.read.schema(table.ddl).parquet(*folders)
    return df if df.columns == list(table.columns) else df.select(*table.columns)


def require_schema(rows: DataFrame, table: Table) -> None:
    """Raise ``SchemaMismatchError`` unless ``rows`` has exactly the declared columns and types."""
    actual = set(rows.dtypes)
    expected = set(table.columns.items())
    if actual != expected:
        raise SchemaMismatchError(
            f"{table.name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
        )


def _patch_index_sql(patches: Sequence[str]) -> str:
    """Return SQL for the position of a row's source folder in ``patches``."""
    patch_names = ", ".join(
        f"'{re.match(_WRITE_FOLDER_PATTERN, folder)[1]}'" for folder in patches
    )
    folder_sql = (
        f"url_decode(regexp_extract(_metadata.file_path, '{_WRITE_FOLDER_PATTERN}/'))"
    )
    return f"array_position(array({patch_names}), {folder_sql})"


class Store:
    """The tables at ``root`` as of the latest commit. ``root`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._manifests = Folder(spark, f"{root or new_scratch_path(spark)}/_manifests")
        self.root = self._manifests.uri.rpartition("/")[0]
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._manifest = (
            json.loads(self._manifests.read_text(manifest_files[-1]))
            if manifest_files
            else {"version": 0, "tables": {}, "marks": {}}
        )

    def __contains__(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a job's progress."""
        return self._manifest["marks"].get(name, default)

    def row_count(self, table: Table) -> int | None:
        """Return the row count recorded by the last writer, if any, without scanning the table."""
        return self._manifest["tables"][table.name]["row_count"]

    def create(self, tables: Iterable[Table], adopt_from: str | None = None) -> Store:
        """Create any ``tables`` that do not exist, leaving existing tables unchanged.

        New tables are seeded from ``adopt_from`` if it has data for them. It may be another store
        or a folder of ``<name>.parquet`` tables; its files are referenced in place, not copied.
        """
        missing_tables = [table for table in tables if table not in self]
        if not missing_tables:
            return self
        source = Store(self.spark, adopt_from) if adopt_from else None
        updates = []
        for table in missing_tables:
            base, patches = source._folders_of(table) if source else ([], [])
            row_count = None if base or patches else 0
            if source and row_count == 0:
                log.warning(
                    "%s has no %s, so the table starts empty", source.root, table.name
                )
            updates += [
                TableUpdate(table, WriteMode.REPLACE, base),
                TableUpdate(table, WriteMode.PATCH, patches, row_count),
            ]
        self.publish(updates)
        return self

    def _folders_of(self, table: Table) -> tuple[list[str], list[str]]:
        """Return base and patch folders, using ``<name>.parquet`` if there is no manifest entry."""
        if table not in self:
            return Folder(self.spark, self.root).existing(f"{table.name}.parquet"), []
        entry = self._manifest["tables"][table.name]
        return entry["base"], entry["patches"]

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table's committed rows, unaffected by later commits."""
        entry = self._manifest["tables"][table.name]
        base_df = read_folders(self.spark, table, entry["base"])
        if not entry["patches"]:
            return base_df
        patches_df = self.spark.read.schema(table.ddl).parquet(*entry["patches"])
        join_condition = [
            base_df[name].eqNullSafe(patches_df[name]) for name in table.key
        ]
        unchanged_df = base_df.join(patches_df, join_condition, "left_anti")
        if len(entry["patches"]) > 1:
            row_struct = f"struct({', '.join(table.columns)})"
            patch_index = _patch_index_sql(entry["patches"])
            latest_df = patches_df.groupBy(*table.key).agg(
                F.expr(f"max_by({row_struct}, {patch_index}) AS row")
            )
            patches_df = latest_df.select("row.*")
        return patches_df.unionByName(unchanged_df)

    def is_patched(self, table: Table) -> bool:
        """Return whether the table has patches that must be merged on read."""
        return bool(self._manifest["tables"][table.name]["patches"])

    def read_in_parts(self, table: Table, previous: Store) -> list[DataFrame]:
        """Read the table as two DataFrames: the ``previous`` snapshot and the rows appended since.

        Returns a single DataFrame in the list if the table is unchanged or not append-only.
        """
        (old_base, old_patches), (base, patches) = previous._folders_of(
            table
        ), self._folders_of(table)
        existing = base[: len(old_base)]
        appended = base[len(old_base) :]
        if old_patches or patches or existing != old_base or not appended:
            return [self.read(table)]
        return [
            read_folders(self.spark, table, folders) for folders in (existing, appended)
        ]

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for a new write."""
        return f"{self.root}/{name}/write-{uuid.uuid4().hex}"

    def write(
        self, table: Table, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``rows`` to a new, uncommitted folder and return its path."""
        require_schema(rows, table)
        folder = self.new_folder(table.name)
        rows.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def publish(self, updates: Iterable[TableUpdate], **marks: Any) -> None:
        """Atomically commit ``updates`` and the metadata in ``marks``.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        manifest = deepcopy(self._manifest)
        manifest["version"] += 1
        manifest["marks"].update(marks)
        for update in updates:
            if (
                update.mode is WriteMode.REPLACE
                or update.table.name not in manifest["tables"]
            ):
                empty_entry = {"schema": update.table.ddl, "base": [], "patches": []}
                manifest["tables"][update.table.name] = empty_entry
            entry = manifest["tables"][update.table.name]
            entry[
                "patches" if update.mode is WriteMode.PATCH else "base"
            ] += update.folders
            entry["row_count"] = update.row_count
        self._manifests.create_text(
            f"{manifest['version']:010d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def save(
        self, table: Table, mode: WriteMode, rows: DataFrame, **marks: Any
    ) -> DataFrame:
        """Write and commit ``rows``, and return a DataFrame over the written files."""
        (update,) = self.save_together([(table, mode, rows)], **marks)
        return read_folders(self.spark, table, update.folders)

    def save_together(
        self, writes: Sequence[tuple[Table, WriteMode, DataFrame]], **marks: Any
    ) -> list[TableUpdate]:
        """Write to several tables concurrently, and commit only if all writes succeed."""
        with JobPool(self.spark) as pool:
            futures = [pool.submit(self.write, table, df) for table, _, df in writes]
        updates = [
            TableUpdate(table, mode, [future.result()])
            for (table, mode, _), future in zip(writes, futures)
        ]
        self.publish(updates, **marks)
        for update in updates:
            self.compact_if_due(update.table)
        return updates

    def compact_if_due(self, table: Table) -> None:
        """Compact a table into one folder once it has enough patches or appends to slow reads."""
        base, patches = self._folders_of(table)
        if len(patches) > MAX_PATCHES or (table.sorted_by and len(base) > MAX_APPENDS):
            df = self.read(table)
            folder = self.write(
                table, df.orderBy(*table.sorted_by) if table.sorted_by else df
            )
            self.publish(
                [TableUpdate(table, WriteMode.REPLACE, [folder], self.row_count(table))]
            )

    def unused_folders(self) -> list[str]:
        """Return the superseded or orphaned folders that the current manifest does not reference.

        They are safe to delete once no writers or readers of older snapshots are active.
        """
        tables = self._manifest["tables"]
        referenced_paths = (
            path
            for entry in tables.values()
            for path in entry["base"] + entry["patches"]
        )
        referenced_names = {
            segment for path in referenced_paths for segment in path.split("/")
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in tables
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if name not in referenced_names
        ]
