"""Builds inserts for the cart header and cart item fact tables from staged loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.aggregates import min_struct
from starwright.functions.money import to_price
from starwright.operators.joins import (
    MeasuredTable,
    lookup,
    lookup_as_of,
    measured,
    prefilter_by_keys,
)
from starwright.operators.numbering import with_consecutive_keys
from starwright.operators.scd import type0_inserts
from starwright.plans.dimensions import get_valid_records
from starwright.plans.staging import to_quarantine_schema
from starwright.schema import AMOUNT_TYPE


def get_prices_by_load(products: DataFrame) -> DataFrame:
    """Return the ``price`` per load and ``product_id``, excluding products with conflicting records."""
    return get_valid_records(products, ["price"]).select(
        "created_at", F.expr("id AS product_id"), to_price("price").alias("price")
    )


def aggregate_cart_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate staged ``lines`` by load, cart, user and time, using prices from the same load.

    Lines with no matching product in ``get_prices_by_load(products)`` are excluded.
    """
    prices = get_prices_by_load(products)
    cast_lines = lines.withColumn("product_id", F.expr("string(product_id)"))
    return (
        lookup(cast_lines, prices, ["created_at", "product_id"], required=True)
        .withColumnsRenamed({"created_at": "load_ts", "date": "cart_time"})
        .groupBy("load_ts", "cart_id", "user_id", "cart_time")
        .agg(
            F.expr("sum(quantity) AS total_items"),
            F.expr("sum(quantity * price) AS total_value"),
        )
    )


def deduplicate_cart_totals(
    totals: DataFrame, from_latest_load: bool = False
) -> DataFrame:
    """Return one header row per cart, from its earliest load (latest if ``from_latest_load``).

    Ties within a load are broken by the lowest date, user, value and item count. Ids are cast to
    strings. An item count that overflows a 32-bit integer is moved to ``excess_items``.
    """
    candidates = totals.filter("cart_id IS NOT NULL").selectExpr(
        "*",
        "date(cart_time) AS cart_date",
        f"{'-' if from_latest_load else ''}(load_ts - timestamp_ntz'1970-01-01') AS load_order",
    )
    first_candidate = min_struct(
        "load_order", "cart_date", "user_id", "total_value", "total_items", "load_ts"
    )
    return (
        candidates.groupBy("cart_id")
        .agg(first_candidate.alias("chosen"))
        .selectExpr(
            "string(cart_id) AS cart_id",
            "string(chosen.user_id) AS customer_id",
            "chosen.cart_date",
            "try_cast(chosen.total_items AS int) AS total_items",
            "nullif(chosen.total_items, try_cast(chosen.total_items AS int)) AS excess_items",
            "chosen.total_value",
            "chosen.load_ts",
        )
    )


def build_overflow_rejects(headers: DataFrame) -> DataFrame:
    """Build quarantine rows with the actual item count of headers whose ``total_items`` overflowed."""
    return to_quarantine_schema(
        headers.filter("excess_items IS NOT NULL"),
        endpoint="'carts'",
        reason="'total_items_overflow'",
        content="to_json(struct(cart_id, excess_items AS total_items))",
    )


def get_staged_cart_ids(lines: DataFrame) -> MeasuredTable:
    """Return each distinct ``cart_id`` in staged ``lines`` as a string, with its earliest load."""
    first_loads = lines.filter("cart_id IS NOT NULL").groupBy("cart_id")
    first_loads = first_loads.agg(F.expr("min(created_at) AS created_at"))
    return measured(
        first_loads.withColumn("cart_id", F.expr("string(cart_id)")), ["cart_id"]
    )


def lookup_stored_headers(staged_carts: MeasuredTable, headers: DataFrame) -> DataFrame:
    """Return the ``cart_id`` and ``cart_sk`` of the stored headers that match ``staged_carts``.

    A load needs nothing else from the header fact table, which is scanned once and not shuffled.
    """
    matched_headers = prefilter_by_keys(headers, staged_carts, ["cart_id"])
    if not staged_carts.is_small:
        matched_headers = matched_headers.join(
            staged_carts.rows, "cart_id", "left_semi"
        )
    return matched_headers.groupBy("cart_id").agg(F.expr("min(cart_sk) AS cart_sk"))


def build_new_carts(
    totals: DataFrame, stored_headers: DataFrame, last_key: int
) -> DataFrame:
    """Build header values and assign a ``cart_sk`` for each cart in ``totals`` with no stored header."""
    new_carts = type0_inserts(
        stored_headers, deduplicate_cart_totals(totals), ["cart_id"]
    )
    return with_consecutive_keys(new_carts, "cart_sk", ["load_ts", "cart_id"], last_key)


def build_header_changes(
    new_carts: DataFrame, customer_periods: DataFrame
) -> DataFrame:
    """Build header inserts for ``new_carts``, with the customer version as of each cart's load."""
    headers = lookup_as_of(new_carts, customer_periods, "customer_id", "load_ts")
    return headers.selectExpr("* EXCEPT (customer_id)", "true AS is_new")


def filter_new_cart_lines(
    lines: DataFrame, staged_carts: MeasuredTable, carts_with_items: DataFrame
) -> DataFrame:
    """Keep the lines of ``staged_carts`` that have no stored items, from each cart's earliest load."""
    new_carts = staged_carts.rows.join(
        prefilter_by_keys(carts_with_items, staged_carts, ["cart_id"]),
        "cart_id",
        "left_anti",
    )
    first_loads = new_carts.withColumn("cart_id", F.expr("bigint(cart_id)"))
    return lookup(lines, first_loads, ["cart_id", "created_at"], required=True)


def assign_item_keys(lines: DataFrame, last_key: int) -> DataFrame:
    """Assign consecutive ``cart_item_sk`` values to staged ``lines``, ordered by the other columns."""
    items = lines.selectExpr(
        "created_at AS load_ts",
        "string(cart_id) AS cart_id",
        "line_no",
        "product_id",
        "quantity",
    )
    sort_order = [F.asc_nulls_last(name) for name in items.columns]
    return with_consecutive_keys(items, "cart_item_sk", sort_order, last_key)


def build_item_changes(
    keyed_lines: DataFrame,
    stored_headers: DataFrame,
    new_headers: DataFrame,
    product_periods: DataFrame,
) -> DataFrame:
    """Build item inserts from ``assign_item_keys`` output, with the header and price as of each load.

    Items with no lookup match are kept with a null foreign key.
    """
    header_periods = new_headers.selectExpr(
        "cart_id",
        "cart_sk",
        "load_ts AS valid_from",
        "cast(NULL AS timestamp_ntz) AS valid_to",
    ).unionByName(stored_headers, allowMissingColumns=True)
    items = keyed_lines.withColumn("product_id", F.expr("string(product_id)"))
    items = lookup_as_of(items, product_periods, "product_id", "load_ts")
    return lookup_as_of(items, header_periods, "cart_id", "load_ts").selectExpr(
        "*",
        f"cast(quantity * price AS {AMOUNT_TYPE}) AS total",
        "load_ts AS created_at",
        "true AS is_new",
    )
