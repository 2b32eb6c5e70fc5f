"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright import schema

INPUT_TABLES = {
    table.name: table
    for table in (
        schema.API_PAYLOADS,
        schema.PRODUCT_SNAPSHOTS,
        schema.USER_SNAPSHOTS,
        schema.CART_SNAPSHOTS,
        schema.CATEGORY_SNAPSHOTS,
        schema.LOAD_NOTICES,
        *schema.WAREHOUSE_TABLES,
    )
}


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Tables not in ``rows`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    assert set(rows) <= set(INPUT_TABLES)
    for name, table in INPUT_TABLES.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        arrow_table = pa.Table.from_pylist(list(rows.get(name, [])), arrow_schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def frozen(value):
    """Convert a row or value to a hashable form in which NaNs compare equal."""
    if isinstance(value, Mapping):
        return tuple((name, frozen(value[name])) for name in sorted(value))
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return "NaN" if value != value else value


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two results have exactly the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            map(frozen, collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not (unexpected or missing), (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns).toDF(*map(str, range(len(columns))))
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in selected_df.sort(*selected_df.columns).collect()
    ]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df)
