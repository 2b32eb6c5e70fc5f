"""Jobs that build, rewrite and backfill SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import is_in_timestamps, timestamp_ntz_literal
from starwright.functions.money import to_price
from starwright.operators.joins import lookup, measured
from starwright.operators.numbering import get_max_key, with_consecutive_keys
from starwright.operators.scd import type2_history
from starwright.operators.sequences import OrderedGroups
from starwright.plans import staging
from starwright.plans.dimensions import build_customer_records, get_valid_records
from starwright.plans.feeds import collect_load_timestamps
from starwright.plans.rules import CUSTOMER_ATTRIBUTES
from starwright.schema import (
    DIM_CUSTOMER,
    PRICE_TYPE,
    PRODUCT_SNAPSHOTS,
    TIMESTAMP_TYPE,
    USER_SNAPSHOTS,
    Table,
)
from starwright.session import materialize
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_table


def _customer_columns_except(*excluded: str) -> dict[str, str]:
    return {
        name: sql_type
        for name, sql_type in DIM_CUSTOMER.columns.items()
        if name not in excluded
    }


CUSTOMER_HISTORY = Table(
    "customer_history", _customer_columns_except("data_hash"), key=("customer_sk",)
)
PASSWORDLESS_HISTORY = Table(
    "customer_history_without_password",
    _customer_columns_except("password", "data_hash") | dict(versions="int"),
    key=("customer_sk",),
)
CUSTOMER_KEY_MAP = Table(
    "customer_key_map",
    dict(customer_sk="bigint", surviving_sk="bigint"),
    key=("customer_sk",),
)
PRODUCT_HISTORY = Table(
    "product_history",
    dict(
        product_id="string",
        version_no="int",
        title="string",
        category="string",
        price=PRICE_TYPE,
        valid_from=TIMESTAMP_TYPE,
        valid_to=TIMESTAMP_TYPE,
        is_current="boolean",
    ),
    key=("product_id", "version_no"),
)

_ATTRIBUTES_STRUCT = f"struct({', '.join(CUSTOMER_ATTRIBUTES)})"


def _get_customer_observations(users: DataFrame) -> DataFrame:
    """Return each customer's attributes for every load in which they have a valid record."""
    return build_customer_records(
        get_valid_records(staging.snapshot_users(users))
    ).drop("data_hash")


def build_customer_history(
    store: Store, users: DataFrame, loads: Sequence[datetime]
) -> DataFrame:
    """Rebuild and overwrite the customer history from the given ``loads`` of ``users``."""
    observations = _get_customer_observations(
        users.filter(is_in_timestamps("load_ts", loads))
    )
    versions = type2_history(observations, "customer_id", CUSTOMER_ATTRIBUTES).drop(
        "version_no"
    )
    keyed_versions = with_consecutive_keys(
        versions, "customer_sk", ["start_date", "customer_id"]
    )
    processed_loads = [load.isoformat() for load in loads]
    return store.save(
        CUSTOMER_HISTORY,
        WriteMode.REPLACE,
        keyed_versions,
        history_loads=processed_loads,
    )


def _rebuild_affected_histories(
    history: DataFrame,
    users: DataFrame,
    late_load: datetime,
    later_loads: Sequence[datetime],
) -> DataFrame:
    """Rebuild the history of customers whose ``late_load`` record differs from stored history.

    Each history is derived from the existing versions, the late record, and the next observation,
    which determines how long the late values were valid. A version keeps the surrogate key of the
    existing version it derives from, even if it now starts earlier. New versions have a null key.
    """
    late_ts = timestamp_ntz_literal(late_load)
    as_of_versions = history.filter(
        (F.col("start_date") <= late_ts)
        & (F.col("is_current") | (F.col("end_date") > late_ts))
    )
    late_changes = materialize(
        _get_customer_observations(users.filter(F.col("load_ts") == late_ts))
        .join(
            as_of_versions.selectExpr("customer_id", f"{_ATTRIBUTES_STRUCT} AS known"),
            "customer_id",
            "left",
        )
        .filter(f"NOT ({_ATTRIBUTES_STRUCT} <=> known)")
        .drop("known")
    )
    affected_ids = measured(late_changes.selectExpr("bigint(customer_id) AS id"))
    later_snapshots = lookup(
        users.filter(is_in_timestamps("load_ts", later_loads)),
        affected_ids,
        "id",
        required=True,
    )
    next_observations = (
        _get_customer_observations(later_snapshots)
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"min(struct(load_ts, {', '.join(CUSTOMER_ATTRIBUTES)})) AS sighting"
            )
        )
        .select("customer_id", "sighting.*")
    )
    existing_versions = history.join(late_changes, "customer_id", "left_semi")
    existing_observations = existing_versions.selectExpr(
        "customer_id", *CUSTOMER_ATTRIBUTES, "start_date AS load_ts"
    )
    observations = existing_observations.unionByName(late_changes).unionByName(
        next_observations
    )
    versions = type2_history(observations, "customer_id", CUSTOMER_ATTRIBUTES).drop(
        "version_no"
    )
    existing_keys = existing_versions.selectExpr(
        "customer_id", "customer_sk", "start_date AS old_start"
    )
    contains_old_start = (
        "old_start >= start_date AND (is_current OR old_start < end_date)"
    )
    return lookup(
        versions, existing_keys, "customer_id", where=contains_old_start
    ).drop("old_start")


def merge_late_load(store: Store, users: DataFrame, late_load: datetime) -> None:
    """Merge a late-arriving load of ``users`` into the history, which may contain newer loads.

    Only affected customers are rewritten, and all existing surrogate keys are preserved. Merging
    an already processed load is a no-op.
    """
    processed_loads = store.mark("history_loads", [])
    if late_load.isoformat() in processed_loads:
        return
    history = store.read(CUSTOMER_HISTORY)
    later_loads = [
        load
        for load in map(datetime.fromisoformat, processed_loads)
        if load > late_load
    ]
    keyed_versions = with_consecutive_keys(
        _rebuild_affected_histories(history, users, late_load, later_loads),
        "drawn_sk",
        [F.asc_nulls_first("customer_sk"), "start_date", "customer_id"],
        get_max_key(history, "customer_sk"),
    )
    versions = keyed_versions.selectExpr(
        "coalesce(customer_sk, drawn_sk) AS customer_sk",
        "* EXCEPT (customer_sk, drawn_sk)",
    )
    store.save(
        CUSTOMER_HISTORY,
        WriteMode.PATCH,
        versions,
        history_loads=[*processed_loads, late_load.isoformat()],
    )


def scd2_customer_null_safe(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild customer history from the archive using null-safe change detection."""
    users = read_table(spark, data_dir, USER_SNAPSHOTS)
    return build_customer_history(
        Store(spark, root), users, collect_load_timestamps([users])
    )


def customer_history_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    late_load: datetime | None = None,
) -> DataFrame:
    """Build customer history without ``late_load``, backfill that load, and report the changes.

    ``late_load`` defaults to the second load in the archive.
    """
    store = Store(spark, root)
    users = read_table(spark, data_dir, USER_SNAPSHOTS)
    loads = collect_load_timestamps([users])
    late_loads = [late_load] if late_load else loads[1:2]
    initial_history = build_customer_history(
        store, users, [ts for ts in loads if ts not in late_loads]
    )
    for load in late_loads:
        merge_late_load(store, users, load)
    join_keys = ["customer_id", "start_date"]
    initial_versions = initial_history.selectExpr(
        *join_keys, "true AS existed", "end_date AS earlier_end"
    )
    return (
        store.read(CUSTOMER_HISTORY)
        .join(initial_versions, join_keys, "left")
        .selectExpr(
            "customer_sk",
            *join_keys,
            "end_date",
            "is_current",
            "full_name",
            "email",
            "phone",
            "full_address",
            """CASE WHEN existed IS NULL THEN 'added'
                    WHEN end_date <=> earlier_end THEN 'kept'
                    ELSE 'shortened'
               END AS change""",
        )
    )


def scd2_product_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each product's title, category and price."""
    snapshots = read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    tracked = ["title", "category", "price"]
    records = get_valid_records(staging.snapshot_products(snapshots), tracked).select(
        F.expr("id AS product_id"),
        "title",
        "category",
        to_price("price").alias("price"),
        F.expr("created_at AS load_ts"),
    )
    versions = type2_history(records, "product_id", tracked)
    history = versions.withColumnsRenamed(
        {"start_date": "valid_from", "end_date": "valid_to"}
    )
    return Store(spark, root).save(PRODUCT_HISTORY, WriteMode.REPLACE, history)


def customer_history_without_password(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rewrite customer history without passwords, merging otherwise identical adjacent versions.

    Also publishes ``customer_key_map``, which maps each original surrogate key to its surviving
    key. Versions are never merged across gaps or overlaps.
    """
    attributes = [name for name in CUSTOMER_ATTRIBUTES if name != "password"]
    versions = read_table(spark, data_dir, DIM_CUSTOMER).filter(
        "customer_id IS NOT NULL"
    )
    versions = versions.drop("password", "data_hash")
    customer_groups = OrderedGroups.of(
        versions, "customer_id", ["start_date", "customer_sk"]
    )
    with_previous = customer_groups.with_neighbour(
        versions, "previous", ["end_date", *attributes], -1
    )
    with_run_starts = with_previous.selectExpr(
        "* EXCEPT (previous)",
        f"NOT (previous <=> struct(start_date AS end_date, {', '.join(attributes)})) AS starts_run",
    )
    runs = customer_groups.with_run(with_run_starts, "run", "starts_run")
    merged = runs.groupBy("customer_id", "run", *attributes).agg(
        F.expr("max(customer_sk) FILTER (WHERE starts_run) AS first_sk"),
        F.expr("min(start_date) AS first_start"),
        F.expr("max(struct(start_date, customer_sk, end_date, is_current)) AS last"),
        F.expr("int(count(*)) AS versions"),
    )
    history = merged.selectExpr(
        "first_sk AS customer_sk",
        "customer_id",
        *attributes,
        "first_start AS start_date",
        "last.end_date",
        "last.is_current",
        "versions",
    )
    surviving_keys = runs.filter("starts_run").selectExpr(
        "customer_id", "run", "customer_sk AS surviving_sk"
    )
    key_map = lookup(runs, surviving_keys, ["customer_id", "run"]).select(
        *CUSTOMER_KEY_MAP.columns
    )

    store = Store(spark, root)
    store.save_together(
        [
            (PASSWORDLESS_HISTORY, WriteMode.REPLACE, history),
            (CUSTOMER_KEY_MAP, WriteMode.REPLACE, key_map),
        ]
    )
    return store.read(PASSWORDLESS_HISTORY)
