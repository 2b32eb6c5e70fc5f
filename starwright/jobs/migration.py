"""Migrate an existing warehouse into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.profile import profile
from starwright.operators.unions import union_all
from starwright.schema import WAREHOUSE_TABLES, Table
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import create_small_df, table_path

_COLUMN_LIST = Table("column_list", dict(table_name="string", column_name="string"))


def import_tables(store: Store, data_dir: str) -> None:
    """Copy the six warehouse tables from ``data_dir`` into the store, skipping non-empty targets.

    The tables are published atomically. If any input's columns or types differ from the declared
    schema, ``SchemaMismatchError`` is raised and nothing is published.
    """
    store.create(WAREHOUSE_TABLES)
    store.save_together(
        [
            (
                table,
                WriteMode.APPEND,
                store.spark.read.parquet(table_path(data_dir, table)),
            )
            for table in WAREHOUSE_TABLES
            if store.row_count(table) == 0
        ]
    )


def warehouse_table_io(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create and import the warehouse tables; return row, null and distinct counts per column."""
    store = Store(spark, root)
    import_tables(store, data_dir)
    reopened_store = Store(spark, store.root).create(WAREHOUSE_TABLES)
    metric_columns = ["row_count", "null_count", "distinct_count"]
    profiles = union_all(
        profile(reopened_store.read(table)).selectExpr(
            f"'{table.name}' AS table_name", "field AS column_name", *metric_columns
        )
        for table in WAREHOUSE_TABLES
    )
    declared_columns = [
        dict(table_name=table.name, column_name=name)
        for table in WAREHOUSE_TABLES
        for name in table.columns
    ]
    columns_df = create_small_df(spark, _COLUMN_LIST, declared_columns)
    return columns_df.join(profiles, list(_COLUMN_LIST.columns), "left").fillna(
        0, metric_columns
    )
