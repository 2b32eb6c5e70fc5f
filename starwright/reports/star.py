"""Star schema joins shared by reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.schema import DIM_CUSTOMER, FACT_CART, WAREHOUSE_TABLES
from starwright.sources.tables import read_tables


def with_customer_id(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace ``customer_sk`` with ``customer_id``, dropping unmatched rows and null ids."""
    customer_keys = versions.filter("customer_id IS NOT NULL").select(
        "customer_sk", "customer_id"
    )
    return df.join(customer_keys, "customer_sk").drop("customer_sk")


def read_customer_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cart headers with a date and a known customer, keyed by the stable ``customer_id``."""
    headers, versions = read_tables(spark, data_dir, FACT_CART, DIM_CUSTOMER)
    return with_customer_id(headers.filter("cart_date IS NOT NULL"), versions)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cart item to its header, customer version, product, category and calendar day.

    All joins are left joins, so an item with a null or unmatched foreign key is kept with nulls.
    """
    calendar, categories, versions, products, headers, items = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES
    )
    customers = versions.select(
        "customer_sk", "customer_id", "full_name", "full_address"
    )
    catalog = products.select("product_sk", "product_id", "title", "category_sk")
    return (
        items.join(headers.join(customers, "customer_sk", "left"), "cart_sk", "left")
        .join(catalog, "product_sk", "left")
        .join(categories, "category_sk", "left")
        .join(calendar.withColumnRenamed("date_id", "cart_date"), "cart_date", "left")
        .select(
            "cart_item_sk",
            "quantity",
            "price",
            "total",
            "cart_id",
            "cart_date",
            "customer_id",
            "full_name",
            "full_address",
            "product_id",
            "title",
            "category_name",
            "year",
            "quarter",
            "is_weekend",
        )
    )
