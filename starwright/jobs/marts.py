"""A daily sales mart, refreshed incrementally from newly loaded items."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_or_zero
from starwright.functions.dates import timestamp_ntz_literal
from starwright.operators.joins import measured, prefilter_by_keys
from starwright.periods import LAST_MONTH_START
from starwright.schema import AMOUNT_TYPE, DIM_PRODUCT, FACT_CART, FACT_CART_ITEM, Table
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_tables

SALES_MART = Table(
    "sales_mart",
    dict(
        cart_date="date",
        category_sk="bigint",
        line_count="bigint",
        cart_count="bigint",
        units="bigint",
        revenue=AMOUNT_TYPE,
    ),
    key=("cart_date", "category_sk"),
)

_WATERMARK_KEY = "sales_mart_covers"


def _aggregate_first_load_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by cart and category, using only each cart's earliest load in ``items``."""
    return (
        items.filter("cart_sk IS NOT NULL")
        .join(products.select("product_sk", "category_sk"), "product_sk", "left")
        .groupBy("cart_sk", "created_at", "category_sk")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(total) AS revenue"),
        )
        .selectExpr(
            "*", "rank() OVER (PARTITION BY cart_sk ORDER BY created_at) AS load_no"
        )
        .filter("load_no = 1")
    )


def compute_sales_delta(
    new_items: DataFrame,
    processed_items: DataFrame,
    headers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Aggregate ``new_items`` by date and category, excluding carts in ``processed_items``.

    Processed items and headers are prefiltered to the carts in ``new_items`` before any shuffle.
    """
    cart_sales = measured(
        _aggregate_first_load_sales(new_items, products), ranged=["cart_sk"]
    )
    processed_carts = prefilter_by_keys(
        processed_items.select("cart_sk"), cart_sales, ["cart_sk"]
    ).distinct()
    cart_dates = prefilter_by_keys(
        headers.select("cart_sk", "cart_date").dropna(), cart_sales, ["cart_sk"]
    )
    sales = cart_sales.rows.join(processed_carts, "cart_sk", "left_anti").join(
        cart_dates, "cart_sk"
    )
    return _aggregate_sales(sales.selectExpr("*", "1L AS cart_count"))


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    measures = (name for name in SALES_MART.columns if name not in SALES_MART.key)
    return sales.groupBy(*SALES_MART.key).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


def refresh_sales_mart(store: Store, data_dir: str, before: date | None = None) -> None:
    """Merge items loaded after the watermark, up to the optional exclusive cutoff ``before``.

    Each cart is counted only in the refresh that covers its first load, so all measures are
    additive. Only the affected dates are written, together with the new watermark.
    """
    items, headers, products = read_tables(
        store.spark, data_dir, FACT_CART_ITEM, FACT_CART, DIM_PRODUCT, root=store.root
    )
    store.create([SALES_MART])
    watermark = store.mark(_WATERMARK_KEY)
    loaded_at = F.col("created_at")
    is_processed = (
        loaded_at <= timestamp_ntz_literal(datetime.fromisoformat(watermark))
        if watermark
        else F.lit(False)
    )
    new_items = items.filter(~is_processed)
    if before:
        new_items = new_items.filter(loaded_at < timestamp_ntz_literal(before))
    new_watermark = new_items.agg(F.max("created_at")).first()[0]
    if new_watermark is None:
        return
    sales_delta = measured(
        compute_sales_delta(new_items, items.filter(is_processed), headers, products),
        ["cart_date"],
    )
    existing_sales = prefilter_by_keys(
        store.read(SALES_MART), sales_delta, ["cart_date"]
    )
    updated_sales = _aggregate_sales(sales_delta.rows.unionByName(existing_sales))
    store.save(
        SALES_MART,
        WriteMode.PATCH,
        updated_sales,
        **{_WATERMARK_KEY: new_watermark.isoformat()},
    )


def sales_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_build_before: date = LAST_MONTH_START,
) -> DataFrame:
    """Incrementally refresh daily sales by category.

    Late-arriving carts count toward their cart date, and re-appended lines are ignored. A new
    mart is initialized from the items loaded before ``first_build_before``.
    """
    store = Store(spark, root)
    if SALES_MART not in store:
        refresh_sales_mart(store, data_dir, first_build_before)
    refresh_sales_mart(store, data_dir)
    return store.read(SALES_MART)
