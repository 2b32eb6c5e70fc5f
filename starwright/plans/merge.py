"""Computes, writes and validates the changes for a batch of loads, without publishing them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import is_in_timestamps
from starwright.operators.joins import MeasuredTable
from starwright.plans import checks, dimensions, facts
from starwright.plans.feeds import StagedBatch, RowCountsByLoad
from starwright.plans.filled_carts import CARTS_WITH_ITEMS
from starwright.plans.rules import LoadRules
from starwright.plans.steps import StepRowCounts, StepTracker
from starwright.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    QUARANTINE,
    STAGING_TABLES,
    STG_CARTS,
    STG_PRODUCTS,
    STG_USERS,
    TIMESTAMP_TYPE,
    ITEMS_WITH_LINEAGE,
    Table,
)
from starwright.session import JobPool, materialize
from starwright.sources.load_folders import LoadFolders
from starwright.sources.store import Store

# The target tables of a load, in dependency order.
LOADED_TABLES = (DIM_CATEGORY, DIM_CUSTOMER, DIM_PRODUCT, FACT_CART, ITEMS_WITH_LINEAGE)

# The source staging table for each target table.
_STAGING_TABLE_BY_TARGET = dict(
    zip(LOADED_TABLES, (STG_PRODUCTS, STG_USERS, STG_PRODUCTS, STG_CARTS, STG_CARTS))
)

# Materialize a batch that is at most this fraction of its archive, to avoid filtering the archive
# again in every step. For larger batches, materializing costs more than rescanning a few columns.
MAX_COPIED_SHARE = 0.25

# The only columns of the patched dimensions that constraint checks and fact lookups need.
_LOOKUP_COLUMNS = {
    DIM_CUSTOMER: (*DIM_CUSTOMER.key, *DIM_CUSTOMER.unique, "is_current"),
    DIM_PRODUCT: (*DIM_PRODUCT.key, *DIM_PRODUCT.unique, "price"),
}


def change_feed(table: Table) -> Table:
    """Return the change feed table for ``table``, which holds the post-image of each row a load wrote."""
    return Table(
        f"{table.name}_changes",
        dict(table.columns, load_ts=TIMESTAMP_TYPE, is_new="boolean"),
    )


class WriteCounts(NamedTuple):
    """Write metrics for one load and table."""

    inserted: int = 0
    updated: int = 0
    last_key: int | None = None
    overflowed: int = 0


@dataclass(frozen=True)
class WriteResult:
    """A table's unpublished output, with write counts and constraint violations per load."""

    folders: LoadFolders
    tallies: Mapping[datetime, WriteCounts]
    problems: Mapping[datetime, Sequence[str]] = field(default_factory=dict)

    def tally(self, load: datetime) -> WriteCounts:
        return self.tallies.get(load, WriteCounts())


@dataclass(frozen=True)
class MergeResult:
    """The output of a batch: staging and warehouse ``tables``, plus quarantine rows."""

    tables: Mapping[Table, WriteResult]
    rejected: Sequence[LoadFolders]
    refused: frozenset[datetime]
    staging_flows: RowCountsByLoad

    def flows(self, load: datetime) -> dict[str, StepRowCounts]:
        """Return each step's input and output row counts for ``load``."""
        row_counts = dict(self.staging_flows[load])
        for table in self.tables.keys() & _STAGING_TABLE_BY_TARGET.keys():
            staged_counts = row_counts.get(
                _STAGING_TABLE_BY_TARGET[table].name, StepRowCounts()
            )
            write_counts = self.tables[table].tally(load)
            row_counts[table.name] = StepRowCounts(
                staged_counts.rows_out, write_counts.inserted + write_counts.updated
            )
        return row_counts


def _get_staging_results(
    batch: StagedBatch, row_counts: RowCountsByLoad
) -> dict[Table, WriteResult]:
    """Return the output folders and row counts for each staging table that was written."""
    outputs = {output.table.name: output for output in batch.staged}
    return {
        table: WriteResult(
            outputs[table.name],
            {
                load: WriteCounts(
                    row_counts[load].get(table.name, StepRowCounts()).rows_out
                )
                for load in row_counts
            },
        )
        for table in STAGING_TABLES
        if table.name in outputs
    }


class BatchMerge:
    """Merges one staged batch into ``tables``.

    All steps start concurrently and block only on their inputs. Categories and products therefore
    run in parallel with customers, headers run after customers, and items run last. Downstream
    steps read the files written by upstream steps.
    """

    def __init__(
        self,
        store: Store,
        batch: StagedBatch,
        loads: Sequence[datetime],
        tables: Sequence[Table],
        rules: LoadRules,
        last_keys: Mapping[str, int],
        steps: StepTracker,
        after_write: Callable[[Table], None],
    ):
        self._store = store
        self._batch = batch
        self._loads = loads
        self._tables = tables
        self._rules = rules
        self._last_keys = last_keys
        self._steps = steps
        self._after_write = after_write
        self._copies: dict[Table, Future[DataFrame]] = {}
        self._carts: Future[MeasuredTable] | None = None
        self._stored: dict[Table, Future[DataFrame]] = {}
        self._written: dict[Table, Future[LoadFolders]] = {}

    def run(self) -> MergeResult:
        """Run all steps. If one fails, wait for the others to finish and then raise its error."""
        scd_tables = [
            table for table in (DIM_PRODUCT, DIM_CUSTOMER) if table in self._tables
        ]
        with JobPool(self._store.spark) as pool:
            if self._batch.share <= MAX_COPIED_SHARE:
                for source in {
                    _STAGING_TABLE_BY_TARGET[target]
                    for target in self._tables
                    if target is not DIM_CATEGORY
                }:
                    self._copies[source] = pool.submit(
                        materialize, self._batch.rows[source]
                    )
            if FACT_CART in self._tables:
                self._carts = pool.submit(
                    lambda: facts.get_staged_cart_ids(self._rows(STG_CARTS))
                )
            for table in self._tables:
                self._stored[table] = pool.submit(self._read_stored, table)
                self._written[table] = pool.submit(self._as_step, self._write, table)
            reject_futures = [
                pool.submit(self._as_step, self._write_unusable, target)
                for target in scd_tables
            ]
            count_future = pool.submit(self._count)
            check_futures = [pool.submit(self._check, table) for table in self._tables]
        write_results = {
            table: future.result() for table, future in zip(self._tables, check_futures)
        }
        rejected = [
            *self._batch.rejected,
            *(future.result() for future in reject_futures),
        ]
        if any(
            counts.overflowed
            for result in write_results.values()
            for counts in result.tallies.values()
        ):
            overflow_rejects = facts.build_overflow_rejects(self._changes(FACT_CART))
            rejected.append(
                LoadFolders.write(self._store, QUARANTINE, overflow_rejects)
            )
        row_counts = count_future.result()
        return MergeResult(
            _get_staging_results(self._batch, row_counts) | write_results,
            rejected,
            self._batch.refused,
            row_counts,
        )

    def _as_step(
        self, write_fn: Callable[[Table], LoadFolders], table: Table
    ) -> LoadFolders:
        with self._steps.timed(table.name):
            return write_fn(table)

    def _rows(self, source: Table) -> DataFrame:
        return (
            self._copies[source].result()
            if source in self._copies
            else self._batch.rows[source]
        )

    def _count(self) -> RowCountsByLoad:
        return self._batch.count(
            {source: self._rows(source) for source in self._batch.rows}
        )

    def _usable(self, source: Table) -> DataFrame:
        return dimensions.get_valid_records(self._rows(source))

    def _read_stored(self, table: Table) -> DataFrame:
        """Read the stored rows of ``table`` needed for constraint checks and lookups.

        For headers, only the keys of carts in the batch are returned. A dimension's patches are
        applied once, and the result is shared by all checks and lookups.
        """
        stored = self._store.read(table)
        if table is FACT_CART:
            return materialize(
                facts.lookup_stored_headers(self._carts.result(), stored)
            )
        if table in _LOOKUP_COLUMNS and self._store.is_patched(table):
            if any(table in child.parents for child in self._tables):
                return materialize(stored.select(*_LOOKUP_COLUMNS[table]))
        return stored

    def _before(self, table: Table) -> DataFrame:
        return self._stored[table].result()

    def _changes(self, table: Table) -> DataFrame:
        return self._written[table].result().read()

    def _with_inserts(self, table: Table) -> DataFrame:
        stored = self._before(table)
        return stored.union(
            self._changes(table).filter("is_new").select(*stored.columns)
        )

    def _plan_categories(self, last_key: int) -> DataFrame:
        products = self._rows(STG_PRODUCTS)
        return dimensions.build_category_changes(
            self._before(DIM_CATEGORY), products, last_key
        )

    def _plan_customers(self, last_key: int) -> DataFrame:
        stored = self._store.read(DIM_CUSTOMER)
        users = self._usable(STG_USERS)
        return dimensions.build_customer_changes(stored, users, last_key, self._rules)

    def _plan_products(self, last_key: int) -> DataFrame:
        products = self._usable(STG_PRODUCTS)
        get_categories = partial(self._with_inserts, DIM_CATEGORY)
        stored = self._store.read(DIM_PRODUCT)
        return dimensions.build_product_changes(
            stored, products, get_categories, last_key, self._rules
        )

    def _plan_headers(self, last_key: int) -> DataFrame:
        totals = facts.aggregate_cart_totals(
            self._rows(STG_CARTS), self._rows(STG_PRODUCTS)
        )
        new_carts = facts.build_new_carts(totals, self._before(FACT_CART), last_key)
        customer_periods = dimensions.build_customer_periods(
            self._before(DIM_CUSTOMER), self._changes(DIM_CUSTOMER)
        )
        return facts.build_header_changes(new_carts, customer_periods)

    def _plan_items(self, last_key: int) -> DataFrame:
        lines = self._rows(STG_CARTS)
        stored_headers = self._before(FACT_CART)
        if self._rules.new_carts_only:
            carts_with_items = self._store.read(CARTS_WITH_ITEMS)
            lines = facts.filter_new_cart_lines(
                lines, self._carts.result(), carts_with_items
            )
        keyed_lines = facts.assign_item_keys(lines, last_key)
        product_periods = dimensions.build_product_periods(
            self._before(DIM_PRODUCT), self._changes(DIM_PRODUCT)
        )
        return facts.build_item_changes(
            keyed_lines, stored_headers, self._changes(FACT_CART), product_periods
        )

    def _write(self, table: Table) -> LoadFolders:
        build_changes = {
            DIM_CATEGORY: self._plan_categories,
            DIM_CUSTOMER: self._plan_customers,
            DIM_PRODUCT: self._plan_products,
            FACT_CART: self._plan_headers,
            ITEMS_WITH_LINEAGE: self._plan_items,
        }[table]
        output_table = table.extended(**change_feed(table).columns)
        if table is FACT_CART:
            output_table = output_table.extended(excess_items="bigint")
        output = LoadFolders.write(
            self._store, output_table, build_changes(self._last_keys[table.name])
        )
        self._after_write(table)
        return output

    def _write_unusable(self, table: Table) -> LoadFolders:
        rejects = dimensions.get_rejected_records(
            self._rows(_STAGING_TABLE_BY_TARGET[table]), _STAGING_TABLE_BY_TARGET[table]
        )
        return LoadFolders.write(self._store, QUARANTINE, rejects)

    def _check(self, table: Table) -> WriteResult:
        """Count a table's written rows and constraint violations in a single query."""
        changes = self._changes(table)
        stored = self._before(table)
        if (
            table is DIM_CUSTOMER
        ):  # New versions start at these timestamps, so no other rows can conflict
            stored = stored.filter(is_in_timestamps("start_date", self._loads))
        parents = {parent: self._with_inserts(parent) for parent in table.parents}
        violations = checks.find_constraint_violations(
            table, changes, stored, parents, self._last_keys[table.name]
        )
        grouped = changes.unionByName(violations, allowMissingColumns=True).groupBy(
            "load_ts", "rule"
        )
        summary = grouped.agg(
            F.expr("count(*)"),
            F.expr("count_if(is_new)"),
            F.expr("count_if(NOT is_new)"),
            F.expr(f"max({table.surrogate}) FILTER (WHERE is_new)"),
            F.expr("count(excess_items)" if table is FACT_CART else "0"),
        )
        write_counts = {}
        violation_messages = defaultdict(list)
        with self._steps.timed(table.name):
            for load, rule, count, *metrics in summary.collect():
                if rule:
                    violation_messages[load].append(
                        f"{table.name} breaks its {rule} {count} time(s)"
                    )
                else:
                    write_counts[load] = WriteCounts(*metrics)
        return WriteResult(
            self._written[table].result(), write_counts, violation_messages
        )
