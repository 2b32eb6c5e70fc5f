"""Builds one commit per load from a batch's write results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import functions as F

from starwright.operators.numbering import get_max_key
from starwright.operators.unions import union_all
from starwright.plans.merge import MergeResult, WriteCounts, WriteResult, change_feed
from starwright.plans.steps import VALIDATE, StepRowCounts, StepTracker
from starwright.schema import QUARANTINE, STAGING_TABLES, Table
from starwright.sources.store import TableUpdate, WriteMode, Store


@dataclass(frozen=True)
class TableStats:
    """Row counts and last used surrogate keys, by table name."""

    row_counts: Mapping[str, int]
    last_keys: Mapping[str, int]

    @classmethod
    def of(cls, store: Store, tables: Sequence[Table]) -> TableStats:
        """Return stats for the published tables, scanning only those with no recorded stats.

        Foreign keys in child tables count as used, so an orphaned row never matches a new parent.
        """
        row_counts = {table.name: store.row_count(table) for table in tables}
        last_keys = dict(store.mark("last_keys", {}))

        def needs_scan(table: Table) -> bool:
            count = row_counts[table.name]
            return count is None or bool(
                count and table.key and table.name not in last_keys
            )

        def read_keys(table: Table) -> DataFrame:
            key_tables = (table, *table.parents) if table.key else ()
            key_exprs = (
                f"{key_table.surrogate} AS {key_table.name}" for key_table in key_tables
            )
            return store.read(table).selectExpr(f"'{table.name}' AS name", *key_exprs)

        if tables_to_scan := list(filter(needs_scan, tables)):
            keys_df = union_all(
                map(read_keys, tables_to_scan), allow_missing_columns=True
            )
            key_table_names = keys_df.columns[1:]
            stats_df = keys_df.groupBy("name").agg(
                F.expr("count(*)"), *map(F.max, key_table_names)
            )
            row_counts |= {table.name: 0 for table in tables_to_scan}
            for name, count, *max_keys in stats_df.collect():
                row_counts[name] = count
                for key_table_name, max_key in zip(key_table_names, max_keys):
                    last_keys[key_table_name] = max(
                        last_keys.get(key_table_name, 0), max_key or 0
                    )
        return cls(
            row_counts, {table.name: 0 for table in tables if table.key} | last_keys
        )

    def after(self, write_counts: Mapping[Table, WriteCounts]) -> TableStats:
        """Return the stats after a load overwrites staging tables and inserts into the others."""
        row_counts = dict(self.row_counts)
        last_keys = dict(self.last_keys)
        for table, counts in write_counts.items():
            retained_count = 0 if table in STAGING_TABLES else row_counts[table.name]
            row_counts[table.name] = retained_count + counts.inserted
            if counts.last_key is not None:
                last_keys[table.name] = counts.last_key
        return TableStats(row_counts, last_keys)


def get_last_keys_before_delete(store: Store, table: Table) -> dict[str, int]:
    """Return the ``last_keys`` high-water marks that prevent reuse of deleted rows' keys."""
    last_keys = store.mark("last_keys", {})
    max_key = get_max_key(store.read(table), table.surrogate)
    return last_keys | {table.name: max(max_key, last_keys.get(table.name, 0))}


@dataclass(frozen=True)
class LoadCommit:
    """The changes to publish when a load completes, unless it has ``problems``."""

    load: datetime
    status: str
    tallies: Mapping[Table, WriteCounts]
    sizes: TableStats
    edits: Sequence[TableUpdate]
    flows: Mapping[str, StepRowCounts]
    problems: Mapping[Table, Sequence[str]] = field(default_factory=dict)

    def step_entries(self, tracker: StepTracker) -> list[dict]:
        """Return the step log entries for this load."""
        if self.status == "applied":
            return tracker.passed(self.load, self.flows)
        counts = self.flows[VALIDATE]
        error = f"{counts.rows_in - counts.rows_out} response(s) are not JSON arrays"
        return tracker.stopped(self.load, VALIDATE, error, counts)

    def log_entries(self) -> list[dict]:
        """Return the run log entries for this load, one per table."""
        return [
            dict(
                load_ts=self.load,
                table_name=table.name,
                status=self.status,
                inserted=counts.inserted,
                updated=counts.updated,
                row_count=self.sizes.row_counts[table.name],
            )
            for table, counts in self.tallies.items()
        ]


def _build_table_updates(
    table: Table, result: WriteResult, load_ts: datetime, row_count: int
) -> Iterator[TableUpdate]:
    folders = result.folders.of([load_ts])
    if table in STAGING_TABLES:
        yield TableUpdate(table, WriteMode.REPLACE, folders, row_count)
    else:
        mode = WriteMode.PATCH if result.tally(load_ts).updated else WriteMode.APPEND
        yield TableUpdate(table, mode, folders, row_count)
        yield TableUpdate(change_feed(table), WriteMode.APPEND, folders)


def build_load_commits(
    merged: MergeResult, loads: Sequence[datetime], stats: TableStats
) -> Iterator[LoadCommit]:
    """Yield a commit for each load, in order. A refused load only appends to quarantine."""
    for load_ts in loads:
        reject_folders = [
            folder for part in merged.rejected for folder in part.of([load_ts])
        ]
        updates = [TableUpdate(QUARANTINE, WriteMode.APPEND, reject_folders)]
        step_counts = merged.flows(load_ts)
        problems = {}
        if load_ts in merged.refused:
            zero_counts = dict.fromkeys(merged.tables, WriteCounts())
            yield LoadCommit(
                load_ts, "refused", zero_counts, stats, updates, step_counts
            )
            continue
        write_counts = {
            table: result.tally(load_ts) for table, result in merged.tables.items()
        }
        stats = stats.after(write_counts)
        for table, result in merged.tables.items():
            updates += _build_table_updates(
                table, result, load_ts, stats.row_counts[table.name]
            )
            if load_ts in result.problems:
                problems[table] = result.problems[load_ts]
        yield LoadCommit(
            load_ts, "applied", write_counts, stats, updates, step_counts, problems
        )
