"""Change history and point-in-time reports on the SCD Type 2 customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.operators.sequences import OrderedGroups
from starwright.plans.rules import CUSTOMER_ATTRIBUTES
from starwright.schema import DIM_CUSTOMER, DIM_DATE, FACT_CART
from starwright.sources.tables import read_table, read_tables


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timestamped row per customer attribute change, with password values redacted."""
    versions = read_table(spark, data_dir, DIM_CUSTOMER).filter(
        "customer_id IS NOT NULL"
    )
    histories = OrderedGroups.of(versions, "customer_id", ["start_date", "customer_sk"])
    with_previous = histories.with_neighbour(
        versions, "previous", CUSTOMER_ATTRIBUTES, -1
    )
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in CUSTOMER_ATTRIBUTES
    )
    return (
        with_previous.filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(CUSTOMER_ATTRIBUTES)}, {stack_args}) AS (attribute, old, new)",
        )
        .filter("NOT (old <=> new)")
        .selectExpr(
            "customer_id",
            "start_date AS changed_at",
            "attribute",
            "if(attribute = 'password', NULL, old) AS old_value",
            "if(attribute = 'password', NULL, new) AS new_value",
        )
    )


def _month_number(column: str) -> str:
    return f"12 * year({column}) + month({column})"


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the customer dimension at the start of each month in the calendar.

    Each version is exploded into the months it overlaps, then equi-joined to the month starts.
    """
    versions, calendar = read_tables(spark, data_dir, DIM_CUSTOMER, DIM_DATE)
    month_starts = calendar.filter("day = 1").selectExpr(
        "date_id AS as_of", f"{_month_number('date_id')} AS month"
    )
    min_month, max_month = month_starts.selectExpr(
        "coalesce(min(month), 1)", "coalesce(max(month), 0)"
    ).first()
    midnight = "cast(as_of AS timestamp_ntz)"
    valid_versions = (
        versions.filter("customer_id IS NOT NULL")
        .selectExpr(
            "*",
            f"greatest({_month_number('start_date')}, {min_month}) AS first_month",
            f"least({_month_number('end_date')}, {max_month}) AS last_month",
        )
        .filter("first_month <= last_month")
        .selectExpr("*", "explode(sequence(first_month, last_month)) AS month")
        .join(month_starts.selectExpr("*", f"{midnight} AS midnight"), "month")
        .filter("start_date <= midnight AND (end_date IS NULL OR end_date > midnight)")
        .groupBy("as_of", "customer_id")
        .agg(F.expr("max_by(customer_sk, start_date) AS customer_sk"))
    )
    customer_columns = ("customer_sk", "full_name", "email", "full_address")
    enriched = valid_versions.join(
        versions.select(*customer_columns), "customer_sk", "left"
    )
    return enriched.select("as_of", "customer_id", *customer_columns)


def cart_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cart to the customer version that was valid at the end of its cart date.

    Before the join, carts are deduplicated by customer and date, and versions by date range, so
    the work per customer is bounded by the calendar regardless of their cart or version count.
    """
    headers, versions = read_tables(spark, data_dir, FACT_CART, DIM_CUSTOMER)
    customer_keys = versions.select("customer_sk", "customer_id")
    carts = headers.join(customer_keys, "customer_sk", "left").selectExpr(
        "cart_sk", "cart_date", "customer_id", "customer_sk AS loaded_sk"
    )
    date_ranges = (
        versions.selectExpr(
            "*", "date(start_date) AS first_day", "date(end_date) AS day_after"
        )
        .filter("day_after IS NULL OR first_day < day_after")
        .groupBy("customer_id", "first_day", "day_after")
        .agg(
            F.expr("max_by(customer_sk, start_date) AS sk"),
            F.expr("max(start_date) AS start"),
        )
    )
    join_keys = ["customer_id", "cart_date"]
    in_range = "first_day <= cart_date AND (day_after IS NULL OR cart_date < day_after)"
    valid_versions = (
        lookup(
            carts.select(*join_keys).distinct(),
            date_ranges,
            "customer_id",
            where=in_range,
        )
        .groupBy(*join_keys)
        .agg(F.expr("max_by(sk, start) AS as_of_sk"))
    )
    return lookup(carts, valid_versions, join_keys).selectExpr(
        "*", "coalesce(as_of_sk != loaded_sk, false) AS rebound"
    )
