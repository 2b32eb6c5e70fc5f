"""Sales reports by category, date and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_or_zero
from starwright.functions.geography import to_grid_cell
from starwright.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
)
from starwright.sources.tables import read_tables


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category, year and month, with subtotals and a grand total.

    A cart belongs to one month, so cart counts are additive within a category and the rollup runs
    over monthly aggregates. Only the grand total needs a distinct cart count across categories.
    """
    items, headers, products, categories = read_tables(
        spark, data_dir, FACT_CART_ITEM, FACT_CART, DIM_PRODUCT, DIM_CATEGORY
    )
    cart_months = headers.selectExpr(
        "cart_sk", "year(cart_date) AS year", "month(cart_date) AS month"
    )
    per_cart = (
        items.join(products.select("product_sk", "category_sk"), "product_sk", "left")
        .join(categories, "category_sk", "left")
        .groupBy("cart_sk", "category_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("int(cart_sk IS NOT NULL) AS cart_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(total) AS revenue"),
        )
    )
    group_keys = ("category_name", "year", "month")
    measures = [
        sum_or_zero(name).alias(name)
        for name in ("line_count", "cart_count", "units", "revenue")
    ]
    monthly = (
        per_cart.join(cart_months, "cart_sk", "left")
        .groupBy(*group_keys)
        .agg(*measures)
    )
    level = (
        "decode(grouping_id(), 0, 'month', 1, 'year', 3, 'category', 'all') AS level"
    )
    total_carts = items.select(F.count_distinct("cart_sk")).scalar()
    return (
        monthly.rollup(*group_keys)
        .agg(F.expr(level), *measures)
        .withColumn(
            "cart_count",
            F.when(F.col("level") == "all", total_carts).otherwise(F.col("cart_count")),
        )
        .select("level", *group_keys, "line_count", "cart_count", "units", "revenue")
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for each calendar day, with trailing 7-day and year-to-date revenue."""
    headers, calendar = read_tables(spark, data_dir, FACT_CART, DIM_DATE)
    daily = (
        headers.filter("cart_date IS NOT NULL")
        .groupBy("cart_date")
        .agg(
            F.expr("count(*) AS carts"),
            F.expr("sum(total_items) AS units"),
            F.expr("sum(total_value) AS revenue"),
        )
    )
    exploded = daily.selectExpr(
        "*", "explode(sequence(0, 6)) AS days_later"
    ).selectExpr("*", "date_add(cart_date, days_later) AS date_id")
    days = calendar.selectExpr("date_id", "true AS in_calendar")
    same_day_measures = (
        sum_or_zero(f"if(days_later = 0, {name}, 0)").alias(name)
        for name in ("carts", "units", "revenue")
    )
    return (
        exploded.unionByName(days, allowMissingColumns=True)
        .groupBy("date_id")
        .agg(
            *same_day_measures,
            sum_or_zero("revenue").alias("revenue_7d"),
            F.expr("bool_or(in_calendar) AS in_calendar"),
        )
        .selectExpr(
            "*",
            "sum(revenue) OVER (PARTITION BY year(date_id) ORDER BY date_id) AS revenue_ytd",
        )
        .filter("in_calendar")
        .drop("in_calendar")
    )


def weekend_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales per quarter, as defined by the date dimension."""
    headers, calendar, versions = read_tables(
        spark, data_dir, FACT_CART, DIM_DATE, DIM_CUSTOMER
    )
    group_keys = ["year", "quarter", "is_weekend"]
    sales = (
        headers.join(calendar.withColumnRenamed("date_id", "cart_date"), "cart_date")
        .join(versions.select("customer_sk", "customer_id"), "customer_sk", "left")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS carts"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("sum(total_value) AS revenue"),
            F.expr("count(total_value) AS valued_carts"),
        )
    )
    day_counts = calendar.groupBy(*group_keys).agg(F.expr("count(*) AS days"))
    return day_counts.join(sales, group_keys, "left").selectExpr(
        *group_keys,
        "days",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("carts", "customers", "revenue")
        ),
        "coalesce(carts, 0) / days AS carts_per_day",
        "try_divide(double(revenue), valued_carts) AS avg_cart_value",
    )


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per one-degree grid cell, by historical and current customer location."""
    headers, versions = read_tables(spark, data_dir, FACT_CART, DIM_CUSTOMER)
    per_version = headers.groupBy("customer_sk").agg(
        F.expr("count(*) AS carts"), F.expr("sum(total_value) AS revenue")
    )
    sales_with_cell = (
        versions.filter("customer_id IS NOT NULL")
        .select(
            "customer_sk",
            "customer_id",
            "start_date",
            to_grid_cell("geolocation").alias("cell"),
        )
        .join(per_version, "customer_sk", "left")
    )
    # Grouping sets aggregate the versions by grid cell and by customer in a single pass.
    grouped = sales_with_cell.groupingSets(
        [["cell"], ["customer_id"]], "cell", "customer_id"
    ).agg(
        F.expr("max(struct(start_date, customer_sk, cell)).cell AS latest_cell"),
        F.expr("sum(carts) AS carts"),
        F.expr("sum(revenue) AS revenue"),
    )
    measures = (
        sum_or_zero(f"if({condition}, {name}, 0)").alias(f"{name}_{suffix}")
        for suffix, condition in (
            ("then", "customer_id IS NULL"),
            ("now", "customer_id IS NOT NULL"),
        )
        for name in ("carts", "revenue")
    )
    groups_with_sales = grouped.filter("carts > 0")
    return groups_with_sales.groupBy(
        "latest_cell.lat_cell", "latest_cell.long_cell"
    ).agg(*measures)
