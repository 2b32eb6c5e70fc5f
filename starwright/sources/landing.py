"""The landing zone, where a fetcher writes data for the jobs to ingest.

A load must not be applied until it has fully landed. A fetcher either writes it with one call to
``deliver``, or marks it as begun, writes it in parts and then marks it as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwright.schema import API_PAYLOADS, TIMESTAMP_TYPE, Table
from starwright.sources.arrivals import LANDING_MARKERS
from starwright.sources.files import Folder
from starwright.sources.load_folders import LOAD_COLUMN
from starwright.sources.store import read_folders
from starwright.sources.tables import create_small_df, table_path

# Partition columns derived from the ``endpoint=<name>/load=<time>`` folder layout.
FOLDER_COLUMNS = f"endpoint string, {LOAD_COLUMN} {TIMESTAMP_TYPE}"


def land_responses(payloads: DataFrame, folder: str) -> None:
    """Write responses as JSON Lines files under ``endpoint=<name>/load=<time>``.

    Each line holds the ``payload_id`` and the ``body`` as a string, so files remain valid JSON
    and splittable even when they contain malformed or multi-line responses.
    """
    output_df = payloads.withColumnRenamed("load_ts", LOAD_COLUMN)
    output_df.write.partitionBy("endpoint", LOAD_COLUMN).json(folder)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed JSON files with the ``api_payloads`` schema.

    Files named ``part-*`` come from ``land_responses``. Any other file is read as a single,
    possibly multi-line, response with a null ``payload_id``.
    """
    if not any(name.startswith("endpoint=") for name in Folder(spark, folder).names()):
        return read_folders(spark, API_PAYLOADS, [])
    is_jsonl = "startswith(_metadata.file_name, 'part-')"
    reader = spark.read.schema(f"payload_id bigint, body string, {FOLDER_COLUMNS}")
    jsonl_df = reader.option("maxStringLen", 2**31 - 1).json(folder).filter(is_jsonl)
    text_df = spark.read.schema(f"body string, {FOLDER_COLUMNS}").text(
        folder, wholetext=True
    )
    responses_df = jsonl_df.unionByName(
        text_df.filter(f"NOT {is_jsonl}"), allowMissingColumns=True
    )
    return responses_df.withColumnRenamed(LOAD_COLUMN, "load_ts").select(
        *API_PAYLOADS.columns
    )


def deliver(df: DataFrame, data_dir: str, table: Table) -> None:
    """Atomically append ``df`` to an input table.

    Rows are written to a hidden folder that Spark's file listing skips, which is then renamed.
    """
    table_folder = Folder(df.sparkSession, table_path(data_dir, table))
    delivery_id = uuid.uuid4().hex
    df.write.parquet(f"{table_folder.uri}/_{delivery_id}")
    table_folder.reveal(f"_{delivery_id}", f"delivery={delivery_id}")


def _write_landing_markers(
    spark: SparkSession, data_dir: str, loads: Iterable[datetime], state: str
) -> None:
    markers = [dict(load_ts=load_ts, state=state) for load_ts in loads]
    deliver(
        create_small_df(spark, LANDING_MARKERS, markers).coalesce(1),
        data_dir,
        LANDING_MARKERS,
    )


def announce_loads(
    spark: SparkSession, data_dir: str, loads: Iterable[datetime], complete: bool
) -> None:
    """Mark ``loads`` in ``data_dir`` as begun, or as complete if ``complete`` is true.

    While a load is in progress, no job processes it or any later load.
    """
    _write_landing_markers(spark, data_dir, loads, "complete" if complete else "begun")


def abandon_loads(
    spark: SparkSession, data_dir: str, loads: Iterable[datetime]
) -> None:
    """Mark ``loads`` as abandoned, so that jobs skip them and continue with later loads."""
    _write_landing_markers(spark, data_dir, loads, "abandoned")
