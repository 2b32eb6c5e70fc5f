"""Repair data quality issues that loads leave in stored tables and audits detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import normalize_text
from starwright.jobs.loads import cart_totals
from starwright.operators.joins import lookup, measured
from starwright.operators.sequences import OrderedGroups
from starwright.plans.dimensions import build_category_lookup
from starwright.plans.facts import deduplicate_cart_totals, build_overflow_rejects
from starwright.plans.publication import get_last_keys_before_delete
from starwright.schema import (
    CART_SNAPSHOTS,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
    QUARANTINE,
    ITEMS_WITH_LINEAGE,
    Table,
)
from starwright.session import materialize
from starwright.sources.files import Folder
from starwright.sources.store import TableUpdate, WriteMode, Store, read_folders
from starwright.sources.tables import read_tables

REMOVED_ITEMS = Table(
    "removed_cart_items", ITEMS_WITH_LINEAGE.columns, key=ITEMS_WITH_LINEAGE.key
)


def _apply_repairs(
    store: Store,
    table: Table,
    updates: DataFrame,
    flag_column: str,
    rejects: DataFrame | None = None,
) -> DataFrame:
    """Write only the rows in ``updates``, and return the full table with those rows flagged."""
    quarantine_writes = (
        [] if rejects is None else [(QUARANTINE, WriteMode.APPEND, rejects)]
    )
    table_update, *_ = store.save_together(
        [(table, WriteMode.PATCH, updates), *quarantine_writes]
    )
    patch_df = read_folders(store.spark, table, table_update.folders)
    patch_df = patch_df.selectExpr(table.surrogate, "true AS patched")
    flagged_df = store.read(table).join(patch_df, table.surrogate, "left")
    return flagged_df.selectExpr(
        *table.columns, f"patched IS NOT NULL AS {flag_column}"
    )


def late_customer_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill ``customer_sk`` on cart headers with each late-arriving customer's first version."""
    store = Store(spark, root).create([FACT_CART], adopt_from=data_dir)
    carts, versions = read_tables(
        spark, data_dir, CART_SNAPSHOTS, DIM_CUSTOMER, root=root
    )
    cart_customers = (
        carts.filter("user_id IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("min(struct(load_ts, user_id)).user_id AS user_id"))
        .selectExpr("string(id) AS cart_id", "string(user_id) AS customer_id")
    )
    first_versions = versions.groupBy("customer_id").agg(
        F.expr("min(struct(start_date, customer_sk)).customer_sk AS customer_sk")
    )
    orphan_headers = (
        store.read(FACT_CART).filter("customer_sk IS NULL").drop("customer_sk")
    )
    repaired_df = lookup(
        orphan_headers.join(cart_customers, "cart_id"),
        first_versions,
        "customer_id",
        required=True,
    )
    headers = _apply_repairs(
        store, FACT_CART, repaired_df.drop("customer_id"), "repaired"
    )
    return headers.select("cart_sk", "cart_id", "customer_sk", "repaired")


def fact_cart_restate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restate the date and totals of stored cart headers using the latest source values."""
    store = Store(spark, root).create([FACT_CART], adopt_from=data_dir)
    values_sql = "struct(cart_date, total_items, total_value)"
    latest_totals = deduplicate_cart_totals(
        cart_totals(spark, data_dir), from_latest_load=True
    )
    latest_totals = latest_totals.selectExpr(
        "cart_id", "load_ts", "excess_items", f"{values_sql} AS latest"
    )
    restated_df = materialize(
        store.read(FACT_CART)
        .join(latest_totals, "cart_id")
        .filter(f"NOT (latest <=> {values_sql})")
        .select(
            "cart_sk", "cart_id", "customer_sk", "latest.*", "load_ts", "excess_items"
        )
    )
    headers = restated_df.select(*FACT_CART.columns)
    return _apply_repairs(
        store, FACT_CART, headers, "restated", build_overflow_rejects(restated_df)
    )


def fact_item_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Keep the items from each cart's first load; move later ones to ``removed_cart_items``."""
    store = Store(spark, root).create([ITEMS_WITH_LINEAGE], adopt_from=data_dir)
    items = store.read(ITEMS_WITH_LINEAGE)
    reloaded_carts = (
        items.filter("cart_sk IS NOT NULL")
        .groupBy("cart_sk")
        .agg(
            F.expr("min(created_at) AS first_load"),
            F.expr("max(created_at) AS last_load"),
        )
        .filter("first_load < last_load")
        .drop("last_load")
    )
    labelled_items = lookup(items, measured(reloaded_carts), "cart_sk").selectExpr(
        *ITEMS_WITH_LINEAGE.columns,
        "if(created_at > first_load, 'removed', 'kept') AS fate",
    )
    output_folder = Folder(
        spark,
        store.write(
            ITEMS_WITH_LINEAGE.extended(fate="string"), labelled_items, ["fate"]
        ),
    )
    store.publish(
        [
            TableUpdate(
                ITEMS_WITH_LINEAGE,
                WriteMode.REPLACE,
                output_folder.existing("fate=kept"),
            ),
            TableUpdate(
                REMOVED_ITEMS, WriteMode.APPEND, output_folder.existing("fate=removed")
            ),
        ],
        last_keys=get_last_keys_before_delete(store, ITEMS_WITH_LINEAGE),
    )
    return store.read(FACT_CART_ITEM)


def scd2_interval_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Make each customer's SCD2 intervals contiguous, ending in exactly one current row.

    Start dates are trusted because they are load timestamps. Keys and attributes never change.
    """
    store = Store(spark, root).create([DIM_CUSTOMER], adopt_from=data_dir)
    versions = store.read(DIM_CUSTOMER).filter("customer_id IS NOT NULL")
    histories = OrderedGroups.of(versions, "customer_id", ["start_date", "customer_sk"])
    repaired_df = (
        histories.with_neighbour(versions, "next", ["start_date"], 1)
        .filter("NOT (end_date <=> next.start_date AND is_current = (next IS NULL))")
        .withColumns(
            {"end_date": F.col("next.start_date"), "is_current": F.isnull("next")}
        )
        .drop("next")
    )
    return _apply_repairs(store, DIM_CUSTOMER, repaired_df, "repaired").select(
        "customer_sk", "customer_id", "start_date", "end_date", "is_current", "repaired"
    )


def duplicate_category_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge categories that differ only in case or surrounding spaces, so reports group them.

    As in loads, the lowest surrogate key per name is kept. Rows without a name are deleted.
    Returns each product with its category and a ``moved`` flag marking reassigned products.
    """
    store = Store(spark, root).create([DIM_CATEGORY, DIM_PRODUCT], adopt_from=data_dir)
    stored_categories = store.read(DIM_CATEGORY)
    products = store.read(DIM_PRODUCT)
    surviving_keys = build_category_lookup(stored_categories).withColumnRenamed(
        "category_sk", "surviving_sk"
    )
    keyed_categories = stored_categories.withColumn(
        "category_key", normalize_text("category_name")
    )
    categories = keyed_categories.join(surviving_keys, "category_key", "left")
    is_survivor = F.expr("category_sk <=> surviving_sk")
    key_mapping = categories.filter(~is_survivor).select("category_sk", "surviving_sk")
    moved_products = products.join(key_mapping, "category_sk").withColumn(
        "category_sk", F.col("surviving_sk")
    )
    store.save_together(
        [
            (
                DIM_CATEGORY,
                WriteMode.REPLACE,
                categories.filter(is_survivor).select(*stored_categories.columns),
            ),
            (DIM_PRODUCT, WriteMode.PATCH, moved_products.select(*products.columns)),
        ],
        last_keys=get_last_keys_before_delete(store, DIM_CATEGORY),
    )
    return (
        store.read(DIM_PRODUCT)
        .join(
            moved_products.selectExpr("product_sk", "true AS was_moved"),
            "product_sk",
            "left",
        )
        .join(store.read(DIM_CATEGORY), "category_sk", "left")
        .selectExpr(
            "product_sk",
            "product_id",
            "category_sk",
            "category_name",
            "was_moved IS NOT NULL AS moved",
        )
    )
