"""Streaming jobs that stage cart lines, deduplicate carts and aggregate daily demand."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import min_struct
from starwright.functions.dates import parse_timestamp_ntz
from starwright.operators.joins import lookup, measured, prefilter_by_keys
from starwright.plans import staging
from starwright.schema import (
    API_PAYLOADS,
    CART_SNAPSHOTS,
    FACT_CART,
    STG_CARTS,
    TIMESTAMP_TYPE,
    Table,
)
from starwright.sources.store import WriteMode, Store, read_folders
from starwright.sources.tables import read_table
from starwright.streaming.runner import (
    run_available_now,
    stream_complete_loads,
    read_stream,
)

NEW_CARTS = Table(
    "new_carts",
    dict(
        cart_id="bigint",
        load_ts=TIMESTAMP_TYPE,
        user_id="bigint",
        line_count="int",
        units="bigint",
    ),
    key=("cart_id",),
    sorted_by=("cart_id",),
)
COUNTED_CARTS = Table(
    "counted_carts",
    dict(id="bigint", load_ts=TIMESTAMP_TYPE),
    key=("id",),
    sorted_by=("id",),
)
DAILY_DEMAND = Table(
    "daily_demand",
    dict(cart_date="date", product_id="bigint", carts="bigint", units="bigint"),
    key=("cart_date", "product_id"),
    sorted_by=("cart_date", "product_id"),
)

_HAS_ID_AND_LINES = "id IS NOT NULL AND size(products) > 0"


def stream_stage_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage cart lines as responses land, processing each response exactly once.

    Valid lines go to ``streamed_cart_lines/outcome=staged``, empty carts to ``outcome=empty`` and
    invalid records to ``outcome=rejected``. A single file sink commits all three partitions, so a
    restart causes no data loss or duplicates.
    """
    store = Store(spark, root)
    output_path = f"{store.root}/streamed_cart_lines"
    validated_df = staging.screen_carts(
        read_stream(spark, data_dir, API_PAYLOADS, whole_deliveries=False)
    )
    writer = (
        validated_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", output_path)
    )
    run_available_now(writer, store, "cart_lines")
    output_df = read_folders(
        spark, staging.get_validation_table(STG_CARTS), [output_path]
    )
    return output_df.filter("outcome = 'staged'").select(
        "payload_id",
        "record_no",
        "line_no",
        "cart_id",
        "user_id",
        "date",
        "product_id",
        "quantity",
        "created_at",
    )


def pass_on_new_carts(store: Store, carts: DataFrame, headers: DataFrame) -> None:
    """Append the carts that are not already in ``headers`` or ``NEW_CARTS``.

    The output table also serves as the deduplication state, so retries are idempotent.
    """
    first_seen = measured(
        carts.filter(_HAS_ID_AND_LINES)
        .selectExpr(
            "id AS cart_id",
            "load_ts",
            "user_id",
            "size(products) AS line_count",
            "aggregate(products.quantity, 0L, (total, n) -> total + coalesce(n, 0)) AS units",
        )
        .groupBy("cart_id")
        .agg(min_struct("load_ts", "user_id", "line_count", "units").alias("first"))
        .selectExpr("*", "string(cart_id) AS text_id"),
        ranged=["cart_id", "text_id"],
    )
    emitted_df = prefilter_by_keys(store.read(NEW_CARTS), first_seen, ["cart_id"])
    fact_ids_df = prefilter_by_keys(
        headers.selectExpr("cart_id AS text_id"), first_seen, ["text_id"]
    )
    new_carts_df = first_seen.rows.join(emitted_df, "cart_id", "left_anti").join(
        fact_ids_df, "text_id", "left_anti"
    )
    output_df = new_carts_df.select("cart_id", "first.*").select(*NEW_CARTS.columns)
    store.save(NEW_CARTS, WriteMode.APPEND, output_df)


def stream_new_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit the first non-empty occurrence of each cart that is not already in ``fact_cart``."""
    store = Store(spark, root).create([NEW_CARTS])
    headers_df = read_table(spark, data_dir, FACT_CART, root)
    process_batch = partial(pass_on_new_carts, store, headers=headers_df)
    stream_complete_loads(
        store, data_dir, CART_SNAPSHOTS, NEW_CARTS.name, process_batch
    )
    return store.read(NEW_CARTS)


def add_demand(store: Store, carts: DataFrame) -> None:
    """Add uncounted carts to the demand totals for their cart date, however late they arrive.

    The updated totals and counted cart ids are committed atomically, so retries are idempotent.
    """
    valid_df = (
        carts.filter(_HAS_ID_AND_LINES)
        .withColumn("cart_date", parse_timestamp_ntz("date").cast("date"))
        .filter("cart_date IS NOT NULL")
    )
    first_seen = measured(
        valid_df.groupBy("id").agg(F.expr("min(load_ts) AS load_ts")), ranged=["id"]
    )
    counted_df = prefilter_by_keys(store.read(COUNTED_CARTS), first_seen, ["id"])
    uncounted_df = first_seen.rows.join(counted_df, "id", "left_anti")
    increments = measured(
        lookup(valid_df, uncounted_df, ["id", "load_ts"], required=True)
        .distinct()
        .selectExpr("id", "cart_date", "inline(products)")
        .filter("product_id IS NOT NULL")
        .groupBy(*DAILY_DEMAND.key)
        .agg(
            F.count_distinct("id").alias("more_carts"),
            F.sum("quantity").alias("more_units"),
        ),
        ranged=["cart_date"],
    )
    current_totals_df = prefilter_by_keys(
        store.read(DAILY_DEMAND), increments, DAILY_DEMAND.key
    )
    updated_totals_df = increments.rows.join(
        current_totals_df, list(DAILY_DEMAND.key), "left"
    ).selectExpr(
        *DAILY_DEMAND.key,
        "coalesce(carts, 0) + more_carts AS carts",
        "coalesce(units, 0) + coalesce(more_units, 0) AS units",
    )
    store.save_together(
        [
            (COUNTED_CARTS, WriteMode.APPEND, uncounted_df),
            (DAILY_DEMAND, WriteMode.PATCH, updated_totals_df),
        ]
    )


def stream_daily_demand(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate demand by product and cart date, including late carts and ignoring duplicates."""
    store = Store(spark, root).create([COUNTED_CARTS, DAILY_DEMAND])
    stream_complete_loads(
        store, data_dir, CART_SNAPSHOTS, DAILY_DEMAND.name, partial(add_demand, store)
    )
    return store.read(DAILY_DEMAND)
