"""Source-level audits: load timeliness and source-to-warehouse completeness."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_ntz_literal, parse_timestamp_ntz
from starwright.operators.joins import lookup
from starwright.operators.records import deduplicate_records, filter_valid_records
from starwright.operators.unions import union_all
from starwright.plans import dimensions, staging
from starwright.plans.feeds import build_archive_feed
from starwright.plans.loader import Loader
from starwright.plans.merge import LOADED_TABLES
from starwright.plans.rules import (
    CUSTOMER_ATTRIBUTES,
    DEFAULT_RULES,
    PRODUCT_ATTRIBUTES,
    LoadRules,
)
from starwright.schema import (
    ALL_SNAPSHOTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    LOAD_NOTICES,
    RECORD_SNAPSHOTS,
)
from starwright.session import materialize
from starwright.sources.store import Store
from starwright.sources.tables import read_landed_tables

_ROW_COUNT_COLUMNS = ("products", "users", "carts", "categories")


def load_schedule_audit(
    spark: SparkSession, data_dir: str, hours: int = 12
) -> DataFrame:
    """Find the loads that were missed, never finished, came empty or landed late.

    A load is due every ``hours`` from the earliest one on, and has as long to complete. Rows count
    whether or not their load is complete.
    """
    notices, *snapshots = read_landed_tables(
        spark, data_dir, LOAD_NOTICES, *ALL_SNAPSHOTS
    )
    tables = zip(_ROW_COUNT_COLUMNS, snapshots)
    tagged_dfs = (df.selectExpr("load_ts", f"'{name}' AS name") for name, df in tables)
    events = union_all(tagged_dfs).unionByName(notices, allowMissingColumns=True)
    loads = materialize(
        events.groupBy("load_ts").agg(
            F.expr("min(noticed_at) FILTER (WHERE NOT is_complete) AS began_at"),
            F.expr("min(noticed_at) FILTER (WHERE is_complete) AS completed_at"),
            *(
                F.expr(f"count_if(name = '{name}') AS {name}")
                for name in _ROW_COUNT_COLUMNS
            ),
        )
    )
    min_ts, max_ts = loads.selectExpr("min(load_ts)", "max(load_ts)").first()
    interval = F.expr(f"INTERVAL {hours} HOURS")
    schedule = spark.range(
        1 + (max_ts - min_ts) // timedelta(hours=hours) if min_ts else 0
    ).select(
        (timestamp_ntz_literal(min_ts or date.min) + F.col("id") * interval).alias(
            "load_ts"
        ),
        "id",
    )
    return loads.join(schedule, "load_ts", "full").selectExpr(
        "load_ts",
        "id IS NOT NULL AS on_schedule",
        f"""CASE WHEN products IS NULL THEN 'missed'
                 WHEN completed_at IS NULL THEN 'incomplete'
                 WHEN {" + ".join(_ROW_COUNT_COLUMNS)} = 0 THEN 'empty'
                 WHEN completed_at > load_ts + INTERVAL {hours} HOURS THEN 'late'
                 ELSE 'ok'
            END AS status""",
        "began_at",
        "completed_at",
        *(f"coalesce({name}, 0) AS {name}" for name in _ROW_COUNT_COLUMNS),
    )


def _find_discrepancies(
    entity: str, source: DataFrame, target: DataFrame, fields: list[str]
) -> DataFrame:
    """Compare each id's latest source record to its target row with the highest surrogate key."""
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_sk"
    struct_expr = f"struct({', '.join(fields)})"
    latest_source = source.groupBy(natural_key).agg(
        F.expr("max(load_ts) AS source_ts"),
        F.expr(f"max_by({struct_expr}, load_ts) AS sent"),
    )
    latest_target = target.groupBy(natural_key).agg(
        F.expr(f"max_by({struct_expr}, {surrogate_key}) AS held")
    )
    diff_exprs = ", ".join(
        f"if(sent.{name} <=> held.{name}, NULL, '{name}')" for name in fields
    )
    return (
        latest_source.join(latest_target, natural_key, "left")
        .filter("NOT (sent <=> held)")
        .selectExpr(
            f"'{entity}' AS entity",
            f"{natural_key} AS record_id",
            "source_ts",
            "if(held IS NULL, 'missing', 'stale') AS issue",
            f"if(held IS NULL, NULL, concat_ws(',', {diff_exprs})) AS stale_fields",
        )
    )


def source_warehouse_reconciliation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Bring the warehouse up to date, then list records that are missing or differ from the source.

    Each id's source record comes from the latest load in which it has no conflicting records.
    """
    store = Store(spark, root).create(LOADED_TABLES, adopt_from=data_dir)
    feed = build_archive_feed(spark, data_dir, RECORD_SNAPSHOTS, root)
    Loader(store, rules=rules).run(feed)

    products, users, carts = feed.sources.values()
    users = dimensions.get_valid_records(staging.snapshot_users(users))
    products = dimensions.get_valid_records(staging.snapshot_products(products))
    carts = filter_valid_records(
        deduplicate_records(carts, ["id", "load_ts"], keep=["user_id", "date"])
    ).select(
        F.expr("string(id) AS cart_id"),
        F.expr("string(user_id) AS customer_id"),
        parse_timestamp_ntz("date").cast("date").alias("cart_date"),
        "load_ts",
    )
    dim_customer = store.read(DIM_CUSTOMER)
    customer_keys = dim_customer.select("customer_sk", "customer_id")
    comparisons = [
        (
            "customer",
            dimensions.build_customer_records(users, rules),
            dim_customer.filter("is_current"),
            [name for name in CUSTOMER_ATTRIBUTES if name != "password"],
        ),
        (
            "product",
            dimensions.build_product_records(products),
            store.read(DIM_PRODUCT),
            [name for name in PRODUCT_ATTRIBUTES if name != "category_sk"],
        ),
        (
            "cart",
            carts,
            lookup(store.read(FACT_CART), customer_keys, "customer_sk"),
            ["customer_id", "cart_date"],
        ),
    ]
    return union_all(_find_discrepancies(*comparison) for comparison in comparisons)
