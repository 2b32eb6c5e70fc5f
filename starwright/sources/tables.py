"""Read input tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.schema import SOURCE_TABLES, Table
from starwright.sources.arrivals import LandingStatus, get_processed_loads
from starwright.sources.store import Store, read_folders


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_landed_tables(
    spark: SparkSession, data_dir: str, *tables: Table, root: str | None = None
) -> list[DataFrame]:
    """Read all rows of ``tables`` with their declared schemas.

    ``data_dir`` is either a store root, whose tables are all read from the same snapshot, or a
    plain folder with a ``<name>.parquet`` file or folder per table. Tables that exist in the live
    warehouse at ``root`` are read from there instead.
    """
    stores = [Store(spark, folder) for folder in (root, data_dir) if folder]

    def read(table: Table) -> DataFrame:
        for store in stores:
            if table in store:
                return store.read(table)
        return read_folders(spark, table, [table_path(data_dir, table)])

    return list(map(read, tables))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, root: str | None = None
) -> list[DataFrame]:
    """Like ``read_landed_tables``, but filter source tables to the loads that are ready."""
    if set(tables).isdisjoint(SOURCE_TABLES):
        return read_landed_tables(spark, data_dir, *tables, root=root)
    # Treat a load as complete only if it was marked complete before its files were listed.
    complete_loads = LandingStatus.at(spark, data_dir).complete
    landed_dfs = read_landed_tables(spark, data_dir, *tables, root=root)
    processed_loads = get_processed_loads(Store(spark, root)) if root else ()
    landing_status = replace(
        LandingStatus.at(spark, data_dir, processed_loads), complete=complete_loads
    )
    return [
        landing_status.ready_rows(df) if table in SOURCE_TABLES else df
        for table, df in zip(tables, landed_dfs)
    ]


def read_table(
    spark: SparkSession, data_dir: str, table: Table, root: str | None = None
) -> DataFrame:
    """Read one table; see ``read_tables``."""
    return read_tables(spark, data_dir, table, root=root)[0]


def create_small_df(
    spark: SparkSession, table: Table, rows: Sequence[dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Missing columns default to null."""
    schema = StructType.fromDDL(table.ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
