"""Streaming jobs that apply warehouse loads incrementally as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.dates import is_in_timestamps
from starwright.plans.feeds import ResponseFeed, SnapshotFeed
from starwright.plans.loader import Loader
from starwright.plans.merge import LOADED_TABLES, change_feed
from starwright.plans.rules import DEFAULT_RULES, LoadRules
from starwright.schema import (
    ALL_SNAPSHOTS,
    API_PAYLOADS,
    DIM_CUSTOMER,
    LOAD_NOTICES,
    RUN_LOG,
    USER_SNAPSHOTS,
    WAREHOUSE_TABLES,
    Table,
)
from starwright.sources.arrivals import LANDING_MARKERS, LandingStatus
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_tables
from starwright.streaming.runner import (
    stream_complete_loads,
    for_each_batch,
    read_stream,
)

RECEIVED_NOTICES = Table(
    "received_notices", LANDING_MARKERS.columns, sorted_by=("load_ts",)
)


def _read_warehouse_log(store: Store) -> DataFrame:
    table_names = tuple(table.name for table in LOADED_TABLES)
    log_df = store.read(RUN_LOG).filter(f"table_name IN {table_names}")
    return log_df.select(
        "load_ts", "table_name", "status", "inserted", "updated", "row_count"
    )


def stream_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply each load of API responses once, as it arrives, and return the run log.

    An in-progress load is deferred along with all later loads, and an aborted load is rejected. An
    unseen load older than the last applied one fails the stream.
    """
    store = Store(spark, root).create(WAREHOUSE_TABLES, adopt_from=data_dir)
    loader = Loader(store, rules=rules)

    def process_batch(payloads_df: DataFrame) -> None:
        loader.run(ResponseFeed(payloads_df))

    stream_complete_loads(
        store, data_dir, API_PAYLOADS, API_PAYLOADS.name, process_batch
    )
    return _read_warehouse_log(store)


def refresh_announced_loads(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    notices_dir: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply decoded loads once they are marked complete in ``notices_dir`` (or ``data_dir``).

    A decoded load spans four tables, which cannot be delivered atomically, so the stream reads the
    source's ``load_notices`` and the markers written by ``announce_loads``. An in-progress load
    blocks all later loads until it is complete or rejected.
    """
    store = Store(spark, root).create(WAREHOUSE_TABLES, adopt_from=data_dir)
    loader = Loader(store.create([RECEIVED_NOTICES]), rules=rules)
    attempted_loads = set()

    def apply_ready_loads() -> None:
        status = LandingStatus.of(store.read(RECEIVED_NOTICES), loader.completed())
        ready_loads = set(filter(status.is_ready, status.complete))
        if pending_loads := ready_loads - loader.completed().keys() - attempted_loads:
            snapshots = zip(
                ALL_SNAPSHOTS, read_tables(spark, data_dir, *ALL_SNAPSHOTS, root=root)
            )
            is_pending = is_in_timestamps("load_ts", pending_loads)
            pending_snapshots = {
                table: df.filter(is_pending) for table, df in snapshots
            }
            loader.run(SnapshotFeed(pending_snapshots, write_staging=True))
            attempted_loads.update(pending_loads)

    def process_notices(batch_df: DataFrame) -> None:
        store.save(RECEIVED_NOTICES, WriteMode.APPEND, batch_df)
        apply_ready_loads()

    source_notices_df = read_stream(
        spark, notices_dir or data_dir, LOAD_NOTICES
    ).selectExpr("load_ts", "if(is_complete, 'complete', 'begun') AS state")
    notices_df = source_notices_df.union(
        read_stream(spark, notices_dir or data_dir, LANDING_MARKERS)
    )
    for_each_batch(notices_df, store, RECEIVED_NOTICES.name, process_notices)
    apply_ready_loads()  # Rejecting a load unblocks later loads without a new notice.
    return _read_warehouse_log(store)


def stream_scd2_customer(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension from incoming user snapshots.

    Returns the current state of each version inserted by the stream, along with the start date of
    the version it superseded.
    """
    store = Store(spark, root).create([DIM_CUSTOMER], adopt_from=data_dir)
    loader = Loader(store, [DIM_CUSTOMER], rules)

    def process_batch(users_df: DataFrame) -> None:
        loader.run(SnapshotFeed({USER_SNAPSHOTS: users_df}))

    stream_complete_loads(
        store, data_dir, USER_SNAPSHOTS, USER_SNAPSHOTS.name, process_batch
    )
    # Each load writes the expired version immediately before the new version.
    window_clause = "OVER (PARTITION BY customer_id ORDER BY load_ts, is_new)"
    return (
        store.read(change_feed(DIM_CUSTOMER))
        .selectExpr(
            "*",
            f"lag(start_date) {window_clause} AS previous_start",
            f"lead(end_date) {window_clause} AS closed_at",
        )
        .filter("is_new")
        .selectExpr(
            "customer_sk",
            "customer_id",
            "start_date",
            "closed_at AS end_date",
            "closed_at IS NULL AS is_current",
            "previous_start",
            "full_name",
            "email",
            "phone",
            "full_address",
            "data_hash",
        )
    )
