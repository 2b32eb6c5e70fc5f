"""Applies each load to a warehouse atomically, in order and exactly once."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from itertools import batched, chain

from pyspark.sql import DataFrame

from starwright.plans.feeds import Feed
from starwright.plans.filled_carts import refresh_carts_with_items
from starwright.plans.merge import LOADED_TABLES, BatchMerge, change_feed
from starwright.plans.publication import LoadCommit, TableStats, build_load_commits
from starwright.plans.rules import DEFAULT_RULES, LoadRules
from starwright.plans.steps import VALIDATE, StepTracker
from starwright.schema import (
    QUARANTINE,
    RUN_LOG,
    STAGING_TABLES,
    STEP_LOG,
    ITEMS_WITH_LINEAGE,
    Table,
)
from starwright.session import JobPool
from starwright.sources.arrivals import get_processed_loads
from starwright.sources.load_folders import LoadFolders
from starwright.sources.store import TableUpdate, WriteMode, Store, read_folders
from starwright.sources.tables import create_small_df

log = logging.getLogger(__name__)

_AUDIT_TABLES = (QUARANTINE, RUN_LOG, STEP_LOG)
_STEP_MESSAGE = (
    "Load %(load_ts)s, step %(step)s: %(status)s, read %(rows_in)d, wrote %(rows_out)d"
)


class LoadOrderError(RuntimeError):
    """Raised when an unprocessed load is older than one that has already been applied."""


class IntegrityError(RuntimeError):
    """Raised when a load's rows violate a key constraint."""


def _build_run_log_df(
    store: Store, entries: Sequence[dict], started_at: datetime
) -> DataFrame:
    timestamps = dict(started_at=started_at, finished_at=datetime.now(timezone.utc))
    return create_small_df(
        store.spark, RUN_LOG, [entry | timestamps for entry in entries]
    ).coalesce(1)


def _merge_load_metadata(
    store: Store, key: str, load: datetime, value: object
) -> dict[str, object]:
    return store.mark(key, {}) | {load.isoformat(): value}


def reject_load(store: Store, load: datetime, reason: str) -> DataFrame:
    """Reject a load that keeps failing or never finishes landing, and return its run log row."""
    if load in get_processed_loads(store):
        raise ValueError(f"Load {load} is complete already")
    entry = dict(load_ts=load, status="refused", detail=reason)
    log_df = _build_run_log_df(store, [entry], datetime.now(timezone.utc))
    return store.save(
        RUN_LOG,
        WriteMode.APPEND,
        log_df,
        loads=_merge_load_metadata(store, "loads", load, "refused"),
    )


class Loader:
    """Incrementally loads a feed into the given ``tables`` of a store.

    The store tracks completed loads, so it is safe to rerun after any failure or on previously
    loaded input. A backlog is merged in batches of ``loads_per_pass``, reading the stored tables
    once per batch. Each load is still written, validated and published separately, so batching
    affects neither the result nor the state left after a failure.

    ``after_write`` is called with each table after its rows are written and before they are
    published.
    """

    def __init__(
        self,
        store: Store,
        tables: Iterable[Table] = LOADED_TABLES,
        rules: LoadRules = DEFAULT_RULES,
        loads_per_pass: int = 16,
        after_write: Callable[[Table], None] = lambda table: None,
    ):
        selected_tables = set(tables)
        self.store = store
        self.tables = [table for table in LOADED_TABLES if table in selected_tables]
        if selected_tables != {
            required for table in self.tables for required in (table, *table.parents)
        }:
            raise ValueError(
                "Choose tables that loads maintain, along with all their parents"
            )
        self._names = [table.name for table in self.tables]
        if store.mark("loaded_tables", self._names) != self._names:
            raise ValueError(
                f"Loads at {store.root} maintain {store.mark('loaded_tables')}"
            )
        if store.mark("rules", rules.lasting()) != rules.lasting():
            raise ValueError(
                f"Loads at {store.root} follow the rules {store.mark('rules')}"
            )
        self._rules = rules
        self._loads_per_pass = loads_per_pass
        self._after_write = after_write
        self._published: list[TableUpdate] = []
        change_feeds = map(change_feed, self.tables)
        store.create([*self.tables, *change_feeds, *STAGING_TABLES, *_AUDIT_TABLES])

    def completed(self) -> dict[datetime, str]:
        """Return the status, 'applied' or 'refused', of each processed load."""
        return get_processed_loads(self.store)

    def run(self, feed: Feed, through: datetime = datetime.max) -> Loader:
        """Apply the feed's pending loads, up to and including ``through``.

        A failed load publishes only its error log entries. The error is raised, and later loads
        stay pending until the next run. Late-arriving rows for a completed load cannot be applied;
        the run log reports them as 'late_rows'.
        """
        completed = self.completed()
        self._report_late_rows(feed)
        pending = [
            load for load in feed.loads() if load not in completed and load <= through
        ]
        batches = deque(batched(pending, self._loads_per_pass))
        while batches:
            loads, steps = batches.popleft(), StepTracker()
            try:
                commits = self._prepare(feed, loads, steps)
            except Exception as error:
                if len(loads) == 1:
                    self._report_failure(
                        loads[0], steps, steps.failed or VALIDATE, error
                    )
                    raise
                log.warning(
                    "A pass over %d loads failed; taking them one by one", len(loads)
                )
                batches.extendleft((load,) for load in reversed(loads))
                continue
            self._publish(feed, commits, steps)
            for table in (*self.tables, *_AUDIT_TABLES):
                self.store.compact_if_due(table)
        return self

    def refuse(self, load: datetime, reason: str) -> None:
        """Reject a load; see ``reject_load``."""
        reject_load(self.store, load, reason)

    def written(self, table: Table) -> DataFrame:
        """Return the rows this loader has published to ``table``, without scanning older data."""
        updates = (
            update for update in self._published if update.table.name == table.name
        )
        folders = [folder for update in updates for folder in update.folders]
        return read_folders(self.store.spark, table, folders)

    def _prepare(
        self, feed: Feed, loads: Sequence[datetime], steps: StepTracker
    ) -> list[LoadCommit]:
        """Write and validate all changes for ``loads`` without publishing them."""
        for load in loads:
            log.info("Load %s started", load)
        applied = [
            load for load, status in self.completed().items() if status == "applied"
        ]
        if applied and loads[0] < max(applied):
            raise LoadOrderError(
                f"Load {loads[0]} arrived after load {max(applied)} was applied"
            )

        store, rules = self.store, self._rules
        with JobPool(store.spark) as pool:
            stats_future = pool.submit(
                TableStats.of, store, [*STAGING_TABLES, *self.tables]
            )
            batch = feed.stage(store, loads, rules, steps)
        stats = stats_future.result()
        last_keys = stats.last_keys
        if rules.new_carts_only and ITEMS_WITH_LINEAGE in self.tables:
            refresh_carts_with_items(store, last_keys[ITEMS_WITH_LINEAGE.name])
        merge = BatchMerge(
            store, batch, loads, self.tables, rules, last_keys, steps, self._after_write
        )
        return list(build_load_commits(merge.run(), loads, stats))

    def _publish(
        self, feed: Feed, commits: Sequence[LoadCommit], steps: StepTracker
    ) -> None:
        """Publish the prepared loads in order, raising at the first key constraint violation."""
        logs = self._log_frames(
            [entry for commit in commits for entry in commit.log_entries()],
            [entry for commit in commits for entry in commit.step_entries(steps)],
            steps,
        )
        with JobPool(self.store.spark) as pool:
            logs = list(
                pool.map(
                    lambda item: LoadFolders.write(self.store, *item), logs.items()
                )
            )
        for commit in commits:
            load, status, violations = commit.load, commit.status, commit.problems
            if violations:
                error = IntegrityError(
                    f"Load {load}: {'; '.join(chain(*violations.values()))}"
                )
                self._report_failure(load, steps, next(iter(violations)).name, error)
                raise error
            log_updates = [
                TableUpdate(output.table, WriteMode.APPEND, output.of([load]))
                for output in logs
            ]
            self.store.publish(
                [*commit.edits, *log_updates],
                loads=_merge_load_metadata(self.store, "loads", load, status),
                load_sizes=_merge_load_metadata(
                    self.store, "load_sizes", load, feed.sizes[load]
                ),
                last_keys=commit.sizes.last_keys,
                loaded_tables=self._names,
                rules=self._rules.lasting(),
            )
            self._published += commit.edits
            for entry in commit.step_entries(steps):
                log.info(_STEP_MESSAGE, entry)
            level = logging.INFO if status == "applied" else logging.WARNING
            log.log(level, "Load %s finished: %s", load, status)

    def _log_frames(
        self,
        run_entries: Sequence[dict],
        step_entries: Sequence[dict],
        steps: StepTracker,
    ) -> dict[Table, DataFrame]:
        return {
            RUN_LOG: _build_run_log_df(self.store, run_entries, steps.started_at),
            STEP_LOG: create_small_df(
                self.store.spark, STEP_LOG, step_entries
            ).coalesce(1),
        }

    def _report_failure(
        self, load: datetime, steps: StepTracker, step: str, error: Exception
    ) -> None:
        log.error("Load %s failed in %s and was not published: %s", load, step, error)
        detail = f"{type(error).__name__}: {error}"
        entry = dict(load_ts=load, status="failed", detail=detail)
        logs = self._log_frames([entry], steps.stopped(load, step, detail), steps)
        self.store.save_together(
            [(table, WriteMode.APPEND, df) for table, df in logs.items()]
        )

    def _report_late_rows(self, feed: Feed) -> None:
        """Log late-arriving rows for completed loads, reporting each row count increase once."""
        load_sizes = dict(self.store.mark("load_sizes", {}))
        entries = []
        for load, current_counts in feed.sizes.items():
            previous_counts = load_sizes.get(load.isoformat(), {})
            increased_counts = {
                name: count
                for name, count in current_counts.items()
                if count > previous_counts.get(name, 0)
            }
            if previous_counts and increased_counts:
                details = (
                    f"{count - previous_counts.get(name, 0)} in {name}"
                    for name, count in increased_counts.items()
                )
                entries.append(
                    dict(load_ts=load, status="late_rows", detail=", ".join(details))
                )
                log.warning(
                    "Load %(load_ts)s is complete, but rows came: %(detail)s",
                    entries[-1],
                )
                load_sizes[load.isoformat()] = previous_counts | increased_counts
        if entries:
            log_df = _build_run_log_df(self.store, entries, datetime.now(timezone.utc))
            self.store.save(RUN_LOG, WriteMode.APPEND, log_df, load_sizes=load_sizes)
