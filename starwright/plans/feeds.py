"""Input feeds for the two supported source types: JSON responses and decoded snapshots."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schema
from starwright.functions.dates import is_in_timestamps
from starwright.operators.unions import union_all
from starwright.plans import staging
from starwright.plans.rules import LoadRules
from starwright.plans.steps import VALIDATE, StepRowCounts, StepTracker
from starwright.schema import API_PAYLOADS, QUARANTINE, STAGING_TABLES, STG_USERS, Table
from starwright.session import JobPool
from starwright.sources.load_folders import LoadFolders, write_by_load
from starwright.sources.payloads import MALFORMED_STATUSES
from starwright.sources.store import Store, read_folders
from starwright.sources.tables import read_tables

RowCountsByLoad = Mapping[datetime, Mapping[str, StepRowCounts]]


@dataclass(frozen=True)
class StagedBatch:
    """Loads that are staged but not yet published.

    ``rows`` holds the accepted loads per staging table. ``count`` takes those rows and returns the
    input and output row counts per load for each step so far. ``staged`` and ``rejected`` are the
    staging and quarantine output folders. ``share`` is the fraction of scanned source records that
    ``rows`` retains.
    """

    rows: Mapping[Table, DataFrame]
    count: Callable[[Mapping[Table, DataFrame]], RowCountsByLoad]
    staged: Sequence[LoadFolders] = ()
    rejected: Sequence[LoadFolders] = ()
    refused: frozenset[datetime] = frozenset()
    share: float = 1


def _count_rows_per_load(
    tables: Mapping[Table, DataFrame], ts_column: str
) -> dict[datetime, dict[str, int]]:
    tagged_dfs = (
        df.selectExpr(ts_column, f"'{table.name}' AS name")
        for table, df in tables.items()
    )
    counts = defaultdict(dict)
    for load, name, count in (
        union_all(tagged_dfs).groupBy(ts_column, "name").count().collect()
    ):
        counts[load][name] = count
    return dict(sorted(counts.items()))


class Feed(ABC):
    """Base class for a set of input tables that contain complete loads."""

    def __init__(self, sources: Mapping[Table, DataFrame]):
        self.sources = sources

    @cached_property
    def sizes(self) -> dict[datetime, dict[str, int]]:
        """Row counts per load, keyed by input table name."""
        return _count_rows_per_load(self.sources, "load_ts")

    def loads(self) -> list[datetime]:
        """Return all load timestamps in ascending order."""
        return list(self.sizes)

    @abstractmethod
    def stage(
        self,
        store: Store,
        loads: Sequence[datetime],
        rules: LoadRules,
        steps: StepTracker,
    ) -> StagedBatch:
        """Stage ``loads`` without publishing anything."""


def collect_load_timestamps(dfs: Iterable[DataFrame]) -> list[datetime]:
    """Collect the sorted distinct ``load_ts`` of ``dfs``: one value per fetch, regardless of size."""
    timestamps = union_all(df.select("load_ts") for df in dfs).distinct()
    return sorted(row.load_ts for row in timestamps.collect())


class ValidationOutput(NamedTuple):
    """Output folders for one endpoint, split by validation outcome."""

    staged: LoadFolders
    rejected: LoadFolders
    empty: LoadFolders


def validate_and_write(
    store: Store, table: Table, payloads: DataFrame, keep_passwords: bool = True
) -> ValidationOutput:
    """Parse and validate the responses for ``table``, then write its staged and rejected rows."""
    validated = staging.VALIDATORS[table](payloads)
    if table is STG_USERS and not keep_passwords:
        validated = staging.redact_passwords(validated)
    base_path = write_by_load(
        store, staging.get_validation_table(table), validated, within=["outcome"]
    )
    return ValidationOutput(
        LoadFolders.under(store.spark, table, f"{base_path}/outcome=staged"),
        LoadFolders.under(store.spark, QUARANTINE, f"{base_path}/outcome=rejected"),
        LoadFolders.under(store.spark, table, f"{base_path}/outcome=empty"),
    )


class ResponseFeed(Feed):
    """Feed of landed API responses. An entire load is rejected if any body is not a JSON array."""

    def __init__(self, payloads: DataFrame):
        super().__init__({API_PAYLOADS: payloads})

    def _flows(
        self, outputs: Sequence[LoadFolders], loads: Sequence[datetime]
    ) -> RowCountsByLoad:
        """Count payloads, records and staged rows in a single scan of the written output."""
        folders = [folder for output in outputs for folder in output.of()]
        written = read_folders(outputs[0].spark, QUARANTINE, folders)
        endpoint_counts = written.groupBy("load_ts", "endpoint").agg(
            F.expr(f"count_if(reason IN {MALFORMED_STATUSES})"),
            F.expr("count_if(record_no IS NOT NULL AND coalesce(line_no, 0) = 0)"),
            F.expr("count_if(reason IS NULL)"),
        )
        step_by_endpoint = {
            endpoint: table.name for table, endpoint in staging.ENDPOINTS.items()
        }
        row_counts = defaultdict(dict)
        malformed_counts = defaultdict(int)
        for (
            load,
            endpoint,
            payload_count,
            record_count,
            staged_count,
        ) in endpoint_counts.collect():
            malformed_counts[load] += payload_count
            if endpoint in step_by_endpoint:
                row_counts[load][step_by_endpoint[endpoint]] = StepRowCounts(
                    record_count, staged_count
                )
        for load in loads:
            payload_count = self.sizes[load][API_PAYLOADS.name]
            row_counts[load][VALIDATE] = StepRowCounts(
                payload_count, payload_count - malformed_counts[load]
            )
        return row_counts

    def stage(
        self,
        store: Store,
        loads: Sequence[datetime],
        rules: LoadRules,
        steps: StepTracker,
    ) -> StagedBatch:
        payloads = self.sources[API_PAYLOADS].filter(is_in_timestamps("load_ts", loads))
        unknown_endpoint_rejects = staging.build_unknown_endpoint_rejects(payloads)
        if not rules.keep_passwords:
            unknown_endpoint_rejects = staging.redact_passwords(
                unknown_endpoint_rejects
            )

        def stage_table(table: Table) -> ValidationOutput:
            with steps.timed(table.name):
                return validate_and_write(store, table, payloads, rules.keep_passwords)

        # Validate and stage in the same pass so that each payload is parsed only once.
        with steps.timed(VALIDATE), JobPool(store.spark) as pool:
            outputs = pool.map(stage_table, STAGING_TABLES)
            unknown_endpoint_output = LoadFolders.write(
                store, QUARANTINE, unknown_endpoint_rejects
            )
            staged, rejected, empty = zip(*outputs)
            row_counts = self._flows(
                [*staged, *rejected, *empty, unknown_endpoint_output], loads
            )
        payload_counts = {load: row_counts[load][VALIDATE] for load in loads}
        accepted_loads = [
            load for load, (total, valid) in payload_counts.items() if total == valid
        ]
        staged_dfs = {output.table: output.read(accepted_loads) for output in staged}
        rejected_loads = frozenset(loads) - set(accepted_loads)
        return StagedBatch(
            staged_dfs,
            lambda _: row_counts,
            staged,
            (*rejected, unknown_endpoint_output),
            rejected_loads,
        )


SNAPSHOT_STAGING = {
    schema.PRODUCT_SNAPSHOTS: (schema.STG_PRODUCTS, staging.snapshot_products),
    schema.USER_SNAPSHOTS: (schema.STG_USERS, staging.snapshot_users),
    schema.CART_SNAPSHOTS: (schema.STG_CARTS, staging.snapshot_lines),
    schema.CATEGORY_SNAPSHOTS: (schema.STG_CATEGORIES, staging.snapshot_categories),
}


class SnapshotFeed(Feed):
    """Feed of decoded records, keyed by snapshot table.

    Staging is only a projection, so its output is not written unless ``write_staging`` is set.
    """

    def __init__(
        self, snapshots: Mapping[Table, DataFrame], write_staging: bool = False
    ):
        super().__init__(snapshots)
        self._write_staging = write_staging

    def _flows(
        self, staged_dfs: Mapping[Table, DataFrame], loads: Sequence[datetime]
    ) -> RowCountsByLoad:
        staged_counts = _count_rows_per_load(staged_dfs, "created_at")
        step_by_source = {
            source.name: SNAPSHOT_STAGING[source][0].name for source in self.sources
        }
        return {
            load: {
                step: StepRowCounts(
                    self.sizes[load].get(source, 0),
                    staged_counts.get(load, {}).get(step, 0),
                )
                for source, step in step_by_source.items()
            }
            for load in loads
        }

    def _share(self, loads: Sequence[datetime]) -> float:
        record_counts = {
            load: sum(counts.values()) for load, counts in self.sizes.items()
        }
        return sum(record_counts.get(load, 0) for load in loads) / max(
            sum(record_counts.values()), 1
        )

    def stage(
        self,
        store: Store,
        loads: Sequence[datetime],
        rules: LoadRules,
        steps: StepTracker,
    ) -> StagedBatch:
        load_filter = is_in_timestamps("load_ts", loads)
        staged_dfs, outputs = {}, []
        for source, records in self.sources.items():
            table, project = SNAPSHOT_STAGING[source]
            staged_dfs[table] = project(records.filter(load_filter))
        if STG_USERS in staged_dfs and not rules.keep_passwords:
            staged_dfs[STG_USERS] = staging.redact_passwords(staged_dfs[STG_USERS])

        def stage_table(table: Table) -> LoadFolders:
            output_table = table.extended(
                **dict(staged_dfs[table].drop(*table.columns).dtypes)
            )
            with steps.timed(table.name):
                return LoadFolders.write(
                    store, output_table, staged_dfs[table], "created_at"
                )

        if self._write_staging:
            with JobPool(store.spark) as pool:
                outputs = list(pool.map(stage_table, staged_dfs))
            staged_dfs = {
                table: output.read() for table, output in zip(staged_dfs, outputs)
            }
        share = 1 if self._write_staging else self._share(loads)
        return StagedBatch(
            staged_dfs, partial(self._flows, loads=loads), outputs, share=share
        )


def build_response_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> ResponseFeed:
    """Build a feed of the API responses in ``data_dir`` that are ready for the warehouse at ``root``."""
    return ResponseFeed(*read_tables(spark, data_dir, API_PAYLOADS, root=root))


def build_archive_feed(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Table],
    root: str | None = None,
    write_staging: bool = False,
) -> SnapshotFeed:
    """Build a feed of the snapshot loads in ``sources`` that are ready for the warehouse at ``root``."""
    snapshots = read_tables(spark, data_dir, *sources, root=root)
    return SnapshotFeed(dict(zip(sources, snapshots)), write_staging)
