"""Product reports: top sellers, ABC classification, price variance and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_or_zero
from starwright.operators.itemsets import frequent_itemsets
from starwright.operators.joins import lookup, measured
from starwright.operators.numbering import with_running_total
from starwright.schema import AMOUNT_TYPE, DIM_PRODUCT, FACT_CART, FACT_CART_ITEM
from starwright.sources.tables import read_table, read_tables


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue in each category and month.

    Spark also applies the rank limit on the map side, so a large category is pruned before the
    shuffle.
    """
    items, headers, products = read_tables(
        spark, data_dir, FACT_CART_ITEM, FACT_CART, DIM_PRODUCT
    )
    cart_months = headers.filter("cart_date IS NOT NULL").selectExpr(
        "cart_sk", "trunc(cart_date, 'month') AS cart_month"
    )
    monthly = (
        items.join(cart_months, "cart_sk")
        .groupBy("cart_month", "product_sk")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("total").alias("revenue"),
        )
    )
    ranked = monthly.join(
        products.filter("category_sk IS NOT NULL"), "product_sk"
    ).selectExpr(
        "cart_month",
        "category_sk",
        """row_number() OVER (PARTITION BY cart_month, category_sk
                              ORDER BY revenue DESC, product_sk) AS sales_rank""",
        "product_sk",
        "product_id",
        "title",
        "units",
        "revenue",
    )
    return ranked.filter(f"sales_rank <= {top}")


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A is the first 80%, B the next 15%, C the rest."""
    items, products = read_tables(spark, data_dir, FACT_CART_ITEM, DIM_PRODUCT)
    product_sales = items.groupBy("product_sk").agg(F.expr("sum(total) AS revenue"))
    catalog = products.join(product_sales, "product_sk", "left").selectExpr(
        "product_sk", "product_id", "coalesce(revenue, 0) AS revenue"
    )
    ranked = with_running_total(
        catalog, "greatest(revenue, 0)", [F.desc("revenue"), "product_sk"]
    )
    return ranked.selectExpr(
        "product_sk",
        "product_id",
        "revenue",
        "if(revenue > 0, double(running_total) / double(grand_total), NULL) AS cumulative_share",
        """CASE WHEN revenue <= 0 THEN 'none'
                WHEN (running_total - revenue) * 100 < grand_total * 80 THEN 'A'
                WHEN (running_total - revenue) * 100 < grand_total * 95 THEN 'B'
                ELSE 'C'
           END AS abc_class""",
    )


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's historical selling prices with its current price."""
    items, products = read_tables(spark, data_dir, FACT_CART_ITEM, DIM_PRODUCT)
    product_sales = (
        items.filter("quantity IS NOT NULL AND price IS NOT NULL")
        .groupBy("product_sk", "price")
        .agg(F.expr("sum(quantity) AS quantity"))
        .groupBy("product_sk")
        .agg(
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("count(*) AS price_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(quantity * price) AS booked_value"),
        )
    )
    current_prices = products.selectExpr(
        "product_sk", "product_id", "price AS current_price"
    )
    return current_prices.join(product_sales, "product_sk").selectExpr(
        "*", f"cast(units * current_price - booked_value AS {AMOUNT_TYPE}) AS variance"
    )


def product_pairs(spark: SparkSession, data_dir: str, min_carts: int = 5) -> DataFrame:
    """Find product pairs that occur in at least ``min_carts`` carts and compute their lift."""
    items = read_table(spark, data_dir, FACT_CART_ITEM)
    itemsets = frequent_itemsets(items, "cart_sk", "product_sk", min_carts, max_size=2)
    pairs = itemsets.larger.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS pair_carts"
    )
    support = measured(itemsets.singles)
    for side in "ab":
        renamed = support._replace(
            rows=support.rows.toDF(f"product_{side}", f"carts_{side}")
        )
        pairs = lookup(pairs, renamed, f"product_{side}")
    lift = f"double(pair_carts) * {itemsets.basket_count} / (double(carts_a) * carts_b) AS lift"
    return pairs.selectExpr("*", lift)


def product_bundles(
    spark: SparkSession, data_dir: str, min_carts: int = 20
) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least ``min_carts`` carts."""
    items = read_table(spark, data_dir, FACT_CART_ITEM)
    return frequent_itemsets(
        items, "cart_sk", "product_sk", min_carts
    ).larger.selectExpr(
        "array_join(cast(items AS array<string>), ',') AS itemset",
        "size(items) AS set_size",
        "baskets AS carts",
    )
