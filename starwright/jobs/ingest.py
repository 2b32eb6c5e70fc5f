"""Jobs that parse API responses and nested records into flat, typed rows and staging tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schema
from starwright.functions.hashing import fingerprint
from starwright.functions.json_values import json_type
from starwright.operators.flatten import flatten
from starwright.plans import staging
from starwright.plans.dimensions import build_customer_records
from starwright.plans.feeds import build_response_feed, validate_and_write
from starwright.plans.loader import Loader
from starwright.schema import API_PAYLOADS, QUARANTINE, RUN_LOG, Table
from starwright.sources.store import TableUpdate, WriteMode, Store
from starwright.sources.tables import read_table

log = logging.getLogger(__name__)


def _stage_all_loads(
    spark: SparkSession, data_dir: str, root: str | None, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Publish and return ``<table>_by_load`` and ``<table>_rejects``, partitioned by load."""
    store = Store(spark, root)
    payloads = read_table(spark, data_dir, API_PAYLOADS, root)
    staged, rejected, _ = validate_and_write(store, table, payloads)
    columns_with_lineage = dict(payload_id="bigint", record_no="int", **table.columns)
    staged_table = Table(f"{table.name}_by_load", columns_with_lineage)
    rejects_table = Table(f"{table.name}_rejects", QUARANTINE.columns)
    store.publish(
        [
            TableUpdate(staged_table, WriteMode.REPLACE, staged.of()),
            TableUpdate(rejects_table, WriteMode.REPLACE, rejected.of()),
        ]
    )
    return store.read(staged_table), store.read(rejects_table)


def stage_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage products from all loads as flat, typed rows and quarantine invalid records."""
    products, _ = _stage_all_loads(spark, data_dir, root, schema.STG_PRODUCTS)
    return products.select(*schema.STG_PRODUCTS.columns)


def stage_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage users from all loads as flat, typed rows and quarantine invalid records."""
    users, _ = _stage_all_loads(spark, data_dir, root, schema.STG_USERS)
    return users.select(*schema.STG_USERS.columns)


def stage_categories(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the source category lists unchanged, with each name's position in its list."""
    categories, _ = _stage_all_loads(spark, data_dir, root, schema.STG_CATEGORIES)
    return categories


def _stage_and_report_carts(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[DataFrame, DataFrame]:
    """Stage all carts, log row counts per load, and return the staged lines and rejects."""
    lines, rejects = _stage_all_loads(spark, data_dir, root, schema.STG_CARTS)
    outcomes = lines.selectExpr("created_at AS load_ts", "'staged' AS reason").union(
        rejects.select("load_ts", "reason")
    )
    count_exprs = (
        f"count_if(reason = '{reason}')"
        for reason in ("staged", "bad_value", "malformed_cart")
    )
    for row in sorted(
        outcomes.groupBy("load_ts").agg(*map(F.expr, count_exprs)).collect()
    ):
        log.info(
            "Load %s: staged %d line(s), rejected %d line(s) and %d malformed cart(s)",
            *row,
        )
    return lines, rejects


def stage_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage carts from all loads as one typed row per line and quarantine invalid records."""
    lines, _ = _stage_and_report_carts(spark, data_dir, root)
    return lines.select(*schema.STG_CARTS.columns)


def malformed_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return carts rejected because ``products`` is not an array, with its actual JSON type."""
    _, rejects = _stage_and_report_carts(spark, data_dir, root)
    carts = rejects.filter("reason = 'malformed_cart'")
    actual_type = json_type("variant_get(cart, '$.products')")
    return carts.selectExpr("*", "try_parse_json(content) AS cart").selectExpr(
        "payload_id",
        "record_no",
        "load_ts",
        "variant_get(cart, '$.id', 'string') AS cart_id",
        f"replace({actual_type}, 'null', 'missing') AS found",
    )


def staging_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the four staging tables on each load, skipping loads with a malformed response.

    Returns each table's row count and load timestamp after each load.
    """
    store = Store(spark, root)
    Loader(store, tables=()).run(build_response_feed(spark, data_dir, root))
    last_accepted = """max(if(status = 'applied', load_ts, NULL))
                       OVER (PARTITION BY table_name ORDER BY load_ts)"""
    return (
        store.read(RUN_LOG)
        .filter("table_name IS NOT NULL")
        .selectExpr(
            "load_ts",
            "table_name",
            "status = 'applied' AS accepted",
            "row_count",
            f"if(row_count > 0, {last_accepted}, NULL) AS created_at",
        )
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested user records into columns named after their paths."""
    return flatten(read_table(spark, data_dir, schema.USER_SNAPSHOTS))


def explode_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parsed carts into one row per line, keeping each line's position."""
    return staging.snapshot_lines(read_table(spark, data_dir, schema.CART_SNAPSHOTS))


def customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, address, location and change hash derived from each user record."""
    users = staging.snapshot_users(read_table(spark, data_dir, schema.USER_SNAPSHOTS))
    return build_customer_records(users).drop("password")


def row_fingerprint(
    spark: SparkSession,
    data_dir: str,
    tracked: tuple[str, ...] = ("title", "category", "price"),
) -> DataFrame:
    """Fingerprint each product's ``tracked`` columns. Nulls and delimiters cannot mask a change."""
    products = read_table(spark, data_dir, schema.PRODUCT_SNAPSHOTS)
    row_hash = fingerprint(products.schema, tracked)
    return products.select("id", "load_ts", *tracked, row_hash.alias("fingerprint"))
