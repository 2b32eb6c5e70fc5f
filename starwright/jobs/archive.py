"""Archive API responses into the four snapshot tables used by history rebuilds and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starwright.functions.dates import is_in_timestamps
from starwright.functions.json_values import json_number
from starwright.operators.unions import union_all
from starwright.plans.feeds import SNAPSHOT_STAGING, ResponseFeed, build_response_feed
from starwright.plans.rules import DEFAULT_RULES
from starwright.plans.staging import FIELD_PATHS, to_quarantine_schema
from starwright.plans.steps import StepTracker
from starwright.schema import (
    ALL_SNAPSHOTS,
    API_PAYLOADS,
    CART_SNAPSHOTS,
    QUARANTINE,
    Table,
)
from starwright.session import JobPool, materialize
from starwright.sources.load_folders import LoadFolders
from starwright.sources.payloads import explode_records, extract_field_sql
from starwright.sources.store import TableUpdate, WriteMode, Store

_ARCHIVED_LOADS_KEY = "archived_loads"


def _unflatten(staged: DataFrame, staging_table: Table, snapshot: Table) -> DataFrame:
    """Restore the nested schema of staged rows. A struct is null if all its fields are null."""
    column_by_path = {
        path: name for name, path in FIELD_PATHS.get(staging_table, {}).items()
    }
    column_by_path["load_ts"] = "created_at"

    def build_field_sql(field: StructField, prefix: str = "") -> str:
        path = prefix + field.name
        if not isinstance(field.dataType, StructType):
            return column_by_path.get(path, path)
        children = {
            child.name: build_field_sql(child, f"{path}.") for child in field.dataType
        }
        all_null = " AND ".join(f"{child} IS NULL" for child in children.values())
        fields = ", ".join(f"{child} AS {name}" for name, child in children.items())
        return f"if({all_null}, NULL, struct({fields}))"

    snapshot_schema = StructType.fromDDL(snapshot.ddl)
    return staged.selectExpr(
        *(f"{build_field_sql(field)} AS {field.name}" for field in snapshot_schema)
    )


def _is_castable(sql_types: dict[str, str]) -> str:
    """Build a SQL predicate checking that each expression is null or casts to its numeric type."""
    return " AND ".join(
        f"({expr} IS NULL) = ({json_number(expr, sql_type)} IS NULL)"
        for expr, sql_type in sql_types.items()
    )


def _build_nested_carts(payloads: DataFrame) -> DataFrame:
    """Parse carts, keeping only the lines that pass staging validation.

    ``content`` holds the record's JSON if its cart or user ID is invalid, and is null otherwise.
    """
    is_valid_line = _is_castable({"line.productId": "bigint", "line.quantity": "int"})
    typed_line = f"""named_struct('product_id', {json_number("line.productId", "bigint")},
                             'quantity', {json_number("line.quantity", "int")})"""
    has_valid_ids = _is_castable({"sent.id": "bigint", "sent.userId": "bigint"})
    carts = explode_records(payloads, "carts").filter("sent IS NOT NULL")
    return carts.selectExpr(
        f"{extract_field_sql('id', 'bigint')} AS id",
        f"{extract_field_sql('userId', 'bigint')} AS user_id",
        f"{extract_field_sql('date', 'string')} AS date",
        f"transform(filter(sent.products, line -> {is_valid_line}), line -> {typed_line}) AS products",
        f"if({has_valid_ids}, NULL, to_json(record)) AS content",
        "load_ts",
        "endpoint",
        "payload_id",
        "record_no",
    )


def archive_responses(store: Store, feed: ResponseFeed) -> None:
    """Archive new loads. A load with a malformed response body only appends to quarantine."""
    archived = store.mark(_ARCHIVED_LOADS_KEY, [])
    loads = [load for load in feed.loads() if load.isoformat() not in archived]
    if not loads:
        return
    batch = feed.stage(store, loads, DEFAULT_RULES, StepTracker())
    is_accepted = is_in_timestamps("load_ts", set(loads) - batch.refused)
    carts = materialize(
        _build_nested_carts(feed.sources[API_PAYLOADS].filter(is_accepted))
    )
    tables = {
        snapshot: _unflatten(batch.rows[staging_table], staging_table, snapshot)
        for snapshot, (staging_table, _) in SNAPSHOT_STAGING.items()
        if snapshot is not CART_SNAPSHOTS
    }
    tables[CART_SNAPSHOTS] = carts.filter("content IS NULL").select(
        *CART_SNAPSHOTS.columns
    )
    # Staging rejects invalid carts line by line, so it misses those with no lines.
    invalid_empty_carts = carts.filter("content IS NOT NULL AND size(products) = 0")
    tables[QUARANTINE] = to_quarantine_schema(invalid_empty_carts, reason="'bad_value'")
    with JobPool(store.spark) as pool:
        written = list(
            pool.map(lambda item: LoadFolders.write(store, *item), tables.items())
        )
    updates = [
        TableUpdate(folders.table, WriteMode.APPEND, folders.of())
        for folders in (*written, *batch.rejected)
    ]
    store.publish(
        updates,
        **{_ARCHIVED_LOADS_KEY: [*archived, *(load.isoformat() for load in loads)]},
    )
    store.compact_if_due(QUARANTINE)


def snapshot_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally load accepted API responses into the four snapshot tables.

    ``root`` can then be used as the ``data_dir`` of any batch job that reads snapshots. Returns
    the union of all four tables, with IDs cast to strings.
    """
    store = Store(spark, root).create([*ALL_SNAPSHOTS, QUARANTINE])
    archive_responses(store, build_response_feed(spark, data_dir, root))

    def read_with_table_name(table: Table) -> DataFrame:
        id_exprs = ["string(id) AS id"] if "id" in table.columns else []
        other_columns = [
            name for name in table.columns if name not in ("load_ts", "id")
        ]
        return store.read(table).selectExpr(
            f"'{table.name}' table_name", "load_ts", *id_exprs, *other_columns
        )

    return union_all(
        map(read_with_table_name, ALL_SNAPSHOTS), allow_missing_columns=True
    )
