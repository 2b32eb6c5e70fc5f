"""Maintain the latest state of each product from late, duplicate and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import measured, prefilter_by_keys
from starwright.schema import PRODUCT_SNAPSHOTS, TIMESTAMP_TYPE, Table
from starwright.sources.store import WriteMode, Store
from starwright.streaming.runner import for_each_batch, read_stream

LATEST_PRODUCTS = Table(
    "latest_products",
    dict(
        product_id="string",
        title="string",
        category="string",
        price="double",
        first_seen=TIMESTAMP_TYPE,
        last_seen=TIMESTAMP_TYPE,
    ),
    key=("product_id",),
)

# Records for the same product are compared by these fields, in order, and the greatest is kept.
_RECORD = "struct(last_seen, price, title, category)"


def upsert_latest(store: Store, records_df: DataFrame) -> None:
    """Upsert ``records_df`` into ``latest_products``, writing only new or changed products.

    The merge uses only max and min, so it is idempotent and independent of arrival order.
    """
    incoming = measured(
        records_df.filter("id IS NOT NULL")
        .withColumnsRenamed({"id": "product_id", "load_ts": "last_seen"})
        .groupBy("product_id")
        .agg(F.expr(f"max({_RECORD}) AS newest"), F.expr("min(last_seen) AS earliest"))
    )
    existing_df = prefilter_by_keys(
        store.read(LATEST_PRODUCTS), incoming, LATEST_PRODUCTS.key
    ).selectExpr("product_id", "first_seen", f"{_RECORD} AS held")
    changed_df = (
        incoming.rows.join(existing_df, "product_id", "left")
        .filter("held IS NULL OR newest > held OR earliest < first_seen")
        .selectExpr(
            "product_id",
            "greatest(newest, held) AS winner",
            "least(earliest, first_seen) AS first_seen",
        )
    )
    store.save(
        LATEST_PRODUCTS,
        WriteMode.PATCH,
        changed_df.select("product_id", "winner.*", "first_seen"),
    )


def stream_latest_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the latest record for each product, with its first and last seen timestamps."""
    store = Store(spark, root).create([LATEST_PRODUCTS])
    stream_df = read_stream(spark, data_dir, PRODUCT_SNAPSHOTS, whole_deliveries=False)
    for_each_batch(
        stream_df,
        store,
        "latest_products",
        lambda batch_df: upsert_latest(store, batch_df),
    )
    return store.read(LATEST_PRODUCTS)
