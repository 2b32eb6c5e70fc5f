"""Export the warehouse as a star schema in which both facts reference their dimensions directly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.schema import (
    AMOUNT_TYPE,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
    WAREHOUSE_TABLES,
    Table,
)
from starwright.session import JobPool
from starwright.sources.store import TableUpdate, WriteMode, Store
from starwright.sources.tables import read_tables

STAR_FACT = Table(
    "star_fact",
    dict(
        cart_item_sk="bigint",
        cart_sk="bigint",
        product_sk="bigint",
        customer_sk="bigint",
        category_sk="bigint",
        date_sk="int",
        cart_month="date",
        quantity="int",
        line_total=AMOUNT_TYPE,
    ),
    key=("cart_item_sk",),
)
STAR_HEADERS = Table(
    "star_headers",
    dict(
        cart_sk="bigint",
        customer_sk="bigint",
        date_sk="int",
        cart_total=AMOUNT_TYPE,
        total_items="int",
    ),
    key=("cart_sk",),
)
STAR_CALENDAR = Table(
    "star_calendar",
    dict(
        date_sk="int",
        calendar_date="date",
        day="int",
        month="int",
        year="int",
        week="int",
    ),
    key=("date_sk",),
)
# Exclude the hash too, since it could be used to brute-force the password.
_EXCLUDED_COLUMNS = ("password", "data_hash", "start_date", "end_date")
STAR_CUSTOMERS = Table(
    "star_customers",
    {
        name: sql_type
        for name, sql_type in DIM_CUSTOMER.columns.items()
        if name not in _EXCLUDED_COLUMNS
    },
    key=DIM_CUSTOMER.key,
).extended(valid_from="date", valid_to="date")
STAR_PRODUCTS = Table("star_products", DIM_PRODUCT.columns, key=DIM_PRODUCT.key)
STAR_CATEGORIES = Table("star_categories", DIM_CATEGORY.columns, key=DIM_CATEGORY.key)


def _date_key(column: str) -> str:
    return f"year({column}) * 10000 + month({column}) * 100 + day({column}) AS date_sk"


def _build_item_fact(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the item fact, rebalanced by month.

    Rebalancing scales each month's file count with its size and splits skewed partitions.
    """
    header_keys = headers.selectExpr(
        "cart_sk",
        "customer_sk",
        _date_key("cart_date"),
        "trunc(cart_date, 'month') AS cart_month",
    )
    return (
        items.withColumnRenamed("total", "line_total")
        .join(products.select("product_sk", "category_sk"), "product_sk", "left")
        .join(header_keys, "cart_sk", "left")
        .select(*STAR_FACT.columns)
        .hint("rebalance", "cart_month")
    )


def _replace_tables_atomically(store: Store, tables: Mapping[Table, DataFrame]) -> None:
    """Write the tables concurrently, then atomically replace any previous export."""

    def write_table(table: Table) -> TableUpdate:
        df = tables[table].select(*table.columns)
        partition_columns = {"cart_month"} & {*table.columns}
        return TableUpdate(
            table, WriteMode.REPLACE, [store.write(table, df, list(partition_columns))]
        )

    with JobPool(store.spark) as pool:
        store.publish(list(pool.map(write_table, tables)))


def star_fact_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the item fact with foreign keys to all four dimensions, partitioned by month."""
    store = Store(spark, root)
    sources = read_tables(
        spark, data_dir, FACT_CART_ITEM, FACT_CART, DIM_PRODUCT, root=root
    )
    _replace_tables_atomically(store, {STAR_FACT: _build_item_fact(*sources)})
    return store.read(STAR_FACT)


def star_schema_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish both facts, a calendar with date keys and weeks, and dimensions without passwords.

    The calendar covers the date dimension plus all cart dates. Returns each exported header with
    its date, customer version and line count, plus one row for each date without a header.
    """
    dim_date, categories, customers, products, headers, items = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES, root=root
    )
    dates = (
        dim_date.select("date_id")
        .union(headers.select("cart_date"))
        .dropna()
        .distinct()
    )
    date_parts = (f"{part}(date_id) AS {part}" for part in ("day", "month", "year"))
    validity_exprs = ("date(start_date) AS valid_from", "date(end_date) AS valid_to")
    store = Store(spark, root)
    star_tables = {
        STAR_FACT: _build_item_fact(items, headers, products),
        STAR_HEADERS: headers.selectExpr(
            "*", _date_key("cart_date"), "total_value AS cart_total"
        ),
        STAR_CALENDAR: dates.selectExpr(
            _date_key("date_id"),
            "date_id AS calendar_date",
            *date_parts,
            "weekofyear(date_id) AS week",
        ),
        STAR_CUSTOMERS: customers.selectExpr("*", *validity_exprs),
        STAR_PRODUCTS: products,
        STAR_CATEGORIES: categories,
    }
    _replace_tables_atomically(store, star_tables)

    line_counts = (
        store.read(STAR_FACT).groupBy("cart_sk").agg(F.expr("count(*) AS line_count"))
    )
    carts = (
        store.read(STAR_HEADERS)
        .join(store.read(STAR_CALENDAR), "date_sk", "left")
        .join(store.read(STAR_CUSTOMERS), "customer_sk", "left")
        .join(line_counts, "cart_sk", "left")
        .fillna(0, ["line_count"])
    )
    cart_dates = store.read(STAR_HEADERS).select("date_sk").distinct()
    dates_without_carts = store.read(STAR_CALENDAR).join(
        cart_dates, "date_sk", "left_anti"
    )
    return carts.unionByName(dates_without_carts, allowMissingColumns=True).select(
        "cart_sk",
        *STAR_CALENDAR.columns,
        "customer_sk",
        "customer_id",
        "is_current",
        "valid_from",
        "valid_to",
        "cart_total",
        "total_items",
        "line_count",
    )
