"""Helpers for reading streams and running streaming queries over all available data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.dates import is_in_timestamps
from starwright.plans.feeds import collect_load_timestamps
from starwright.schema import Table
from starwright.sources.arrivals import LandingStatus, get_processed_loads
from starwright.sources.store import Store, read_folders
from starwright.sources.tables import read_table

# Micro-batch size limit for backlogs that can be split at any point. Each batch is checkpointed.
MAX_BATCH_BYTES = 2**40


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, whole_deliveries: bool = True
) -> DataFrame:
    """Read the Parquet files of ``table`` as a stream, using its declared schema.

    With ``whole_deliveries``, micro-batches have no size limit, so files that arrived together,
    such as those of one load, are processed together.
    """
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", "true")
    if not whole_deliveries:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # Use a glob so the path can be a single file or a directory, and need not exist yet.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def run_available_now(writer: DataStreamWriter, store: Store, name: str) -> None:
    """Run a streaming query over all data that arrived since its checkpoint, then stop it."""
    query = (
        writer.option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Run ``process_batch`` on each available micro-batch. It must be idempotent under retries."""
    run_available_now(
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        store,
        name,
    )


def stream_complete_loads(
    store: Store,
    data_dir: str,
    table: Table,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Stream ``table`` through ``process_batch``, passing only complete loads, in load order.

    A load delivered all at once falls within a single micro-batch. Loads are deferred if they
    arrive in parts, are blocked by such a load, or receive late rows after being applied. Deferred
    loads are tracked in the store. Once ready, they are re-read in full and unioned with the
    current micro-batch.
    """
    spark, state_key = store.spark, f"{name}_put_off"

    def get_deferred_loads() -> set[datetime]:
        return set(map(datetime.fromisoformat, store.mark(state_key, [])))

    def save_deferred_loads(loads: set[datetime]) -> None:
        if loads != get_deferred_loads():
            store.publish(
                [], **{state_key: sorted(load_ts.isoformat() for load_ts in loads)}
            )

    def process_ready_loads(batch_df: DataFrame) -> None:
        processed_loads = get_processed_loads(store)
        deferred_loads = get_deferred_loads()
        status = LandingStatus.at(spark, data_dir, processed_loads)
        if known_loads := status.announced | processed_loads.keys():
            batch_loads = collect_load_timestamps([batch_df])
            deferred_loads |= {
                load_ts
                for load_ts in batch_loads
                if load_ts in known_loads or not status.is_ready(load_ts)
            }
        save_deferred_loads(deferred_loads)
        batch_df = batch_df.filter(~is_in_timestamps("load_ts", deferred_loads))
        if ready_loads := set(filter(status.is_ready, deferred_loads)):
            source_df = read_table(spark, data_dir, table, store.root)
            batch_df = batch_df.unionByName(
                source_df.filter(is_in_timestamps("load_ts", ready_loads))
            )
        process_batch(batch_df)
        save_deferred_loads(deferred_loads - ready_loads - status.given_up)

    for_each_batch(
        read_stream(spark, data_dir, table), store, name, process_ready_loads
    )
    if (
        get_deferred_loads()
    ):  # The last load notice may have arrived without any new rows.
        process_ready_loads(read_folders(spark, table, []))
