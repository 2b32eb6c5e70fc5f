"""Jobs that load the whole warehouse or individual dimension and fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.numbering import get_max_key
from starwright.plans import facts, staging
from starwright.plans.feeds import build_archive_feed, build_response_feed
from starwright.plans.loader import Loader
from starwright.plans.merge import LOADED_TABLES
from starwright.plans.rules import DEFAULT_RULES, PRODUCT_ATTRIBUTES, LoadRules
from starwright.schema import (
    ALL_SNAPSHOTS,
    CART_SNAPSHOTS,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
    PRODUCT_SNAPSHOTS,
    RECORD_SNAPSHOTS,
    RUN_LOG,
    STEP_LOG,
    ITEMS_WITH_LINEAGE,
    USER_SNAPSHOTS,
    WAREHOUSE_TABLES,
    Table,
)
from starwright.sources.store import Store
from starwright.sources.tables import read_tables


def _load_snapshots(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    sources: Sequence[Table],
    tables: Sequence[Table],
    rules: LoadRules = DEFAULT_RULES,
) -> Loader:
    store = Store(spark, root).create(tables, adopt_from=data_dir)
    return Loader(store, tables, rules).run(
        build_archive_feed(spark, data_dir, sources, root)
    )


def _read_products_with_category(store: Store) -> DataFrame:
    categories = store.read(DIM_CATEGORY).select("category_sk", "category_name")
    return store.read(DIM_PRODUCT).join(categories, "category_sk", "left")


def _with_customer(headers: DataFrame, store: Store) -> DataFrame:
    customer_versions = store.read(DIM_CUSTOMER).selectExpr(
        "customer_sk", "customer_id", "start_date AS customer_start"
    )
    return headers.join(customer_versions, "customer_sk", "left")


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the scheduled refresh: stage new API responses and load all dimensions and facts.

    Returns the items appended by this run, joined to their header, customer version, product and
    category in the published warehouse.
    """
    store = Store(spark, root).create(WAREHOUSE_TABLES, adopt_from=data_dir)
    loader = Loader(store, rules=rules).run(build_response_feed(spark, data_dir, root))
    headers = store.read(FACT_CART).select(
        "cart_sk", "customer_sk", "cart_date", "total_value"
    )
    products = _read_products_with_category(store).select(
        "product_sk", "title", "category_name"
    )
    items = loader.written(ITEMS_WITH_LINEAGE).join(headers, "cart_sk", "left")
    return (
        _with_customer(items, store)
        .join(products, "product_sk", "left")
        .select(
            "created_at",
            "cart_id",
            "line_no",
            "product_id",
            "quantity",
            "price",
            "total",
            "cart_date",
            "total_value",
            "customer_id",
            "customer_start",
            "title",
            "category_name",
        )
    )


def load_step_log(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the scheduled refresh and return input and output row counts per load and step.

    Only the latest attempt of a retried load is returned. The ``step_log`` table keeps all
    attempts, with the start and end time of each step.
    """
    store = Store(spark, root).create(WAREHOUSE_TABLES, adopt_from=data_dir)
    Loader(store, rules=rules).run(build_response_feed(spark, data_dir, root))
    return (
        store.read(STEP_LOG)
        .selectExpr("*", "max(run_at) OVER (PARTITION BY load_ts) AS last_run")
        .filter("run_at = last_run")
        .select("load_ts", "step", "step_no", "status", "rows_in", "rows_out", "error")
    )


def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the warehouse from scratch by replaying archived loads, and return the run log."""
    store = Store(spark, root).create(WAREHOUSE_TABLES)
    feed = build_archive_feed(spark, data_dir, ALL_SNAPSHOTS, root, write_staging=True)
    Loader(store, rules=rules).run(feed)
    applied = store.read(RUN_LOG).filter("status = 'applied'")
    return applied.select("load_ts", "table_name", "inserted", "updated", "row_count")


def category_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new product categories, ignoring case and leading or trailing spaces."""
    loader = _load_snapshots(spark, data_dir, root, [PRODUCT_SNAPSHOTS], [DIM_CATEGORY])
    inserted = loader.written(DIM_CATEGORY).selectExpr(
        "category_sk", "true AS was_added"
    )
    categories = loader.store.read(DIM_CATEGORY).join(inserted, "category_sk", "left")
    return categories.selectExpr(
        *DIM_CATEGORY.columns, "was_added IS NOT NULL AS is_new"
    )


def scd1_product(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert products, updating a row only when its title, category or price changes."""
    tables = [DIM_CATEGORY, DIM_PRODUCT]
    loader = _load_snapshots(spark, data_dir, root, [PRODUCT_SNAPSHOTS], tables, rules)
    return (
        _read_products_with_category(loader.store)
        .filter("product_id IS NOT NULL")
        .select(
            "product_sk",
            "product_id",
            "title",
            "price",
            "description",
            "image_url",
            "rating_rate",
            "rating_count",
            "category_name",
            "data_hash",
            "created_at",
            "updated_at",
        )
    )


def scd1_product_all_columns(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tracked: tuple[str, ...] = PRODUCT_ATTRIBUTES,
) -> DataFrame:
    """Upsert products when any ``tracked`` column changes, including descriptions and ratings."""
    rules = LoadRules(tracked_product_columns=tracked)
    return scd1_product(spark, data_dir, root, rules).drop("data_hash")


def scd2_customer(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Load customers as SCD Type 2: on a change, close the current version and insert a new one."""
    loader = _load_snapshots(
        spark, data_dir, root, [USER_SNAPSHOTS], [DIM_CUSTOMER], rules
    )
    return loader.store.read(DIM_CUSTOMER).filter("customer_id IS NOT NULL")


def fact_cart_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert a header for each new cart, referencing the customer version as of its load."""
    tables = [DIM_CUSTOMER, FACT_CART]
    loader = _load_snapshots(spark, data_dir, root, RECORD_SNAPSHOTS, tables, rules)
    return _with_customer(loader.written(FACT_CART), loader.store).select(
        "cart_sk",
        "cart_id",
        "customer_id",
        "customer_start",
        "cart_date",
        "total_items",
        "total_value",
    )


def fact_cart_item_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Append every cart line of every load, with its header, product and dimension price."""
    loader = _load_snapshots(
        spark, data_dir, root, RECORD_SNAPSHOTS, LOADED_TABLES, rules
    )
    return loader.written(ITEMS_WITH_LINEAGE).selectExpr(
        "cart_item_sk",
        "created_at",
        "cart_id",
        "line_no",
        "product_id",
        "cart_sk IS NOT NULL AS has_header",
        "product_sk IS NOT NULL AS has_product",
        "quantity",
        "price",
        "total",
    )


def fact_cart_item_new_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append items only for carts that have none yet, so resent carts are not double-counted."""
    return fact_cart_item_load(spark, data_dir, root, LoadRules(new_carts_only=True))


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total items and value per cart and load, using that load's prices."""
    carts, products = read_tables(spark, data_dir, CART_SNAPSHOTS, PRODUCT_SNAPSHOTS)
    return facts.aggregate_cart_totals(
        staging.snapshot_lines(carts), staging.snapshot_products(products)
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to all incoming cart lines.

    Keys start after the maximum key in the item fact.
    """
    carts, items = read_tables(spark, data_dir, CART_SNAPSHOTS, FACT_CART_ITEM)
    return facts.assign_item_keys(
        staging.snapshot_lines(carts), get_max_key(items, "cart_item_sk")
    )
