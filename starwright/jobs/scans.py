"""Read landed JSON files as typed records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from starwright.functions.json_values import json_number
from starwright.plans import staging
from starwright.schema import (
    API_PAYLOADS,
    CART_SNAPSHOTS,
    PRODUCT_SNAPSHOTS,
    QUARANTINE,
    USER_SNAPSHOTS,
    Table,
)
from starwright.sources.landing import land_responses, read_responses
from starwright.sources.payloads import (
    filter_malformed_responses,
    explode_records,
    extract_field_sql,
)
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_table

log = logging.getLogger(__name__)

UNDECODABLE_RESPONSES = Table("undecodable_responses", QUARANTINE.columns)

# Maps field names to source JSON keys where the two differ.
_JSON_KEYS = {"user_id": "userId", "product_id": "productId"}


def _cast_field(parent_path: str, field: StructField) -> str:
    path = f"{parent_path}.{_JSON_KEYS.get(field.name, field.name)}"
    return f"{_cast_value(path, field.dataType)} AS {field.name}"


def _cast_value(path: str, data_type: DataType) -> str:
    """Build SQL that casts the raw scalar or nested value at ``path`` to ``data_type``."""
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(_cast_field(path, field) for field in data_type)
        return f"if({path} IS NULL, NULL, struct({fields_sql}))"
    if isinstance(data_type, ArrayType):
        return f"transform({path}, element -> {_cast_value('element', data_type.elementType)})"
    if isinstance(data_type, StringType):
        return extract_field_sql(path.removeprefix("sent."), "string")
    return json_number(path, data_type.simpleString())


def _read_entity(responses: DataFrame, endpoint: str, table: Table) -> DataFrame:
    """Parse the JSON objects from ``endpoint`` using the schema of ``table``, with string ids."""
    schema = StructType.fromDDL(table.extended(id="string").ddl)
    field_exprs = (
        _cast_field("sent", field) for field in schema if field.name != "load_ts"
    )
    records = explode_records(responses, endpoint).filter("sent IS NOT NULL")
    return records.selectExpr("load_ts", "endpoint", *field_exprs)


def read_entities(responses: DataFrame) -> DataFrame:
    """Return one typed, nested row per product, user or cart in ``responses``.

    Each entity is parsed with its declared schema, leaving other entities' columns null. A field
    with the wrong structure or type becomes null without affecting the rest of the record.
    """
    return (
        _read_entity(responses, "products", PRODUCT_SNAPSHOTS)
        .unionByName(
            _read_entity(responses, "users", USER_SNAPSHOTS), allowMissingColumns=True
        )
        .unionByName(
            _read_entity(responses, "carts", CART_SNAPSHOTS), allowMissingColumns=True
        )
    )


def _land_and_read_responses(store: Store, data_dir: str, *endpoints: str) -> DataFrame:
    """Land the responses of ``endpoints`` as JSON files in the store's root and read them back.

    Malformed responses are written to ``undecodable_responses`` and their count is logged.
    """
    folder = store.new_folder("landed_responses")
    payloads = read_table(store.spark, data_dir, API_PAYLOADS)
    land_responses(payloads.filter(F.col("endpoint").isin(*endpoints)), folder)
    responses = read_responses(store.spark, folder)
    malformed_df = staging.to_quarantine_schema(
        filter_malformed_responses(responses), reason="status", content="body"
    )
    report = store.save(UNDECODABLE_RESPONSES, WriteMode.REPLACE, malformed_df)
    if count := report.count():
        log.warning(
            "%d response(s) cannot be decoded; see %s",
            count,
            UNDECODABLE_RESPONSES.name,
        )
    return responses


def json_entity_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land product, user and cart responses as JSON files and read them as nested records."""
    return read_entities(
        _land_and_read_responses(
            Store(spark, root), data_dir, "products", "users", "carts"
        )
    )


def json_list_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land category lists (top-level JSON string arrays) as files and read the category names."""
    categories = staging.screen_categories(
        _land_and_read_responses(Store(spark, root), data_dir, "categories")
    )
    return categories.filter("outcome = 'staged'").select(
        "load_ts", "record_no", "category_name"
    )
