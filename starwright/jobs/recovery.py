"""Recovery jobs: reject a load, or run a drill that injects a mid-load failure and restarts."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.unions import union_all
from starwright.plans.feeds import build_archive_feed
from starwright.plans.loader import Loader, reject_load
from starwright.plans.merge import LOADED_TABLES
from starwright.schema import (
    AMOUNT_TYPE,
    DIM_PRODUCT,
    FACT_CART,
    RECORD_SNAPSHOTS,
    RUN_LOG,
    ITEMS_WITH_LINEAGE,
    Table,
)
from starwright.sources.store import Store

_AMOUNT_COLUMNS = {
    DIM_PRODUCT: "price",
    FACT_CART: "total_value",
    ITEMS_WITH_LINEAGE: "total",
}


def refuse(
    spark: SparkSession, data_dir: str, load_ts: datetime, reason: str
) -> DataFrame:
    """Reject a load of the warehouse at ``data_dir`` so that later loads can proceed."""
    store = Store(spark, data_dir)
    if RUN_LOG not in store:
        raise ValueError(f"No load has ever been tried at {data_dir}")
    return reject_load(store, load_ts, reason)


class InjectedFailure(RuntimeError):
    """Raised deliberately to interrupt a load during a recovery drill."""


def _fail_after_headers(table: Table) -> None:
    if table is FACT_CART:
        raise InjectedFailure("stopped on purpose between headers and items")


def _compute_table_totals(table: Table, parts: Iterable[DataFrame]) -> DataFrame:
    amount_sql = f"sum({_AMOUNT_COLUMNS.get(table, 'NULL')}) AS amount"
    subtotals = union_all(
        df.selectExpr("count(*) AS row_count", amount_sql) for df in parts
    )
    return subtotals.selectExpr(
        f"'{table.name}' AS table_name",
        "sum(row_count) AS row_count",
        f"cast(sum(amount) AS {AMOUNT_TYPE}) AS amount",
    )


def compute_control_totals(store: Store, baseline: Store | None = None) -> DataFrame:
    """Return each loaded table's ``row_count`` and, if it has a monetary column, its ``amount``.

    Files shared with an earlier ``baseline`` snapshot are aggregated separately from newer ones,
    so a query over the totals of both snapshots scans them only once.
    """
    return union_all(
        _compute_table_totals(table, store.read_in_parts(table, baseline or store))
        for table in LOADED_TABLES
    )


def warehouse_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Interrupt the last load between its two fact table writes, then run the job twice more.

    Returns the control totals visible to a reader in the 'stopped', 'resumed' and 'rerun' phases.
    Every run and every reader reopens the store, so only persisted state carries over.
    """
    root = Store(spark, root).create(LOADED_TABLES, adopt_from=data_dir).root
    feed = build_archive_feed(spark, data_dir, RECORD_SNAPSHOTS, root)
    loads = feed.loads()

    def get_phase_totals(phase: str, baseline: Store | None = None) -> DataFrame:
        return compute_control_totals(Store(spark, root), baseline).selectExpr(
            f"'{phase}' AS phase", "*"
        )

    if len(loads) > 1:
        Loader(Store(spark, root)).run(feed, through=loads[-2])
    with suppress(InjectedFailure):
        Loader(Store(spark, root), after_write=_fail_after_headers).run(feed)
    phase_totals = [get_phase_totals("stopped")]
    stopped_store = Store(spark, root)
    for phase in ("resumed", "rerun"):
        Loader(Store(spark, root)).run(feed)
        phase_totals.append(get_phase_totals(phase, stopped_store))
    return union_all(phase_totals)
