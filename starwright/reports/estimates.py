"""Approximate reports using mergeable sketches, which have a fixed size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.reports.star import read_customer_carts
from starwright.schema import (
    CART_SNAPSHOTS,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
    Table,
)
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_table, read_tables

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_CUSTOMER_SKETCH = "hll_sketch_agg(customer_id, 14)"
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# The frequent-items sketch tracks this many ids, which bounds its error to 0.1% of the total.
_TRACKED_IDS = 3000

DAILY_CUSTOMERS = Table(
    "daily_customer_sketches", dict(cart_date="date", customers="binary")
)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per category and month."""
    items, products = read_tables(spark, data_dir, FACT_CART_ITEM, DIM_PRODUCT)
    carts = read_customer_carts(spark, data_dir).selectExpr(
        "cart_sk", "customer_id", "trunc(cart_date, 'month') AS cart_month"
    )
    return (
        items.join(products.filter("category_sk IS NOT NULL"), "product_sk")
        .join(carts, "cart_sk")
        .groupBy("category_sk", "cart_month")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"hll_sketch_estimate({_CUSTOMER_SKETCH}) AS buyers"),
        )
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate trailing 7-day and 30-day active customers for each calendar day.

    Writes one sketch per day to ``daily_customer_sketches``; these can be merged for any period.
    """
    daily = read_customer_carts(spark, data_dir).groupBy("cart_date")
    sketches = Store(spark, root).save(
        DAILY_CUSTOMERS,
        WriteMode.REPLACE,
        daily.agg(F.expr(f"{_CUSTOMER_SKETCH} AS customers")),
    )
    rolling = (
        sketches.selectExpr("*", "explode(sequence(0, 29)) AS age")
        .groupBy(F.expr("date_add(cart_date, age) AS date_id"))
        .agg(
            F.expr(
                "hll_sketch_estimate(hll_union_agg(if(age < 7, customers, NULL))) AS active_7d"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS active_30d"),
        )
    )
    days = read_table(spark, data_dir, DIM_DATE).select("date_id")
    return days.join(rolling, "date_id", "left").fillna(0)


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of cart value per month."""
    headers = read_table(spark, data_dir, FACT_CART)
    monthly = (
        headers.filter("cart_date IS NOT NULL AND total_value IS NOT NULL")
        .groupBy(F.expr("trunc(cart_date, 'month') AS cart_month"))
        .agg(
            F.expr("count(*) AS carts"),
            F.expr("min(total_value) AS min_value"),
            F.expr("max(total_value) AS max_value"),
            F.percentile_approx(
                "total_value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    # Clamp to the exact min and max: the sketch's doubles can round a large amount past them.
    quantiles = (
        f"least(greatest(found[{index}], min_value), max_value) AS {name}"
        for index, name in enumerate(["p50", "p90", "p99"])
    )
    return monthly.selectExpr("* EXCEPT (found)", *quantiles)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that make up 1% or more of a load's carts or lines.

    The threshold is 0.75% to allow for sketch error, so every id at or above 1% is included and
    every id below 0.5% is excluded.
    """
    carts = read_table(spark, data_dir, CART_SNAPSHOTS)
    entity_ids = carts.selectExpr("load_ts", "'user' AS entity", "user_id AS id").union(
        carts.selectExpr("load_ts", "'product'", "explode(products.product_id)")
    )
    return (
        entity_ids.filter("id IS NOT NULL")
        .groupBy("load_ts", "entity")
        .agg(
            F.expr(f"approx_top_k(id, 200, {_TRACKED_IDS}) AS top"),
            F.expr("count(*) AS total"),
        )
        .selectExpr(
            "load_ts", "entity", "inline(top) AS (hot_id, occurrences)", "total"
        )
        .filter("occurrences >= 0.0075 * total")
    )
