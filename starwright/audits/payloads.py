"""Audits of landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_timestamp_ntz
from starwright.operators.joins import lookup
from starwright.operators.json_paths import count_json_paths
from starwright.operators.unions import union_all
from starwright.plans import staging
from starwright.schema import API_PAYLOADS, STG_CARTS, TIMESTAMP_TYPE, Table
from starwright.sources.files import Folder
from starwright.sources.payloads import (
    decode,
    explode_lines,
    explode_records,
    extract_field_sql,
)
from starwright.sources.store import TableUpdate, WriteMode, Store
from starwright.sources.tables import read_table

_VALIDATION_COLUMNS = dict(
    payload_id="bigint", load_ts=TIMESTAMP_TYPE, endpoint="string", status="string"
)
RESPONSE_VERDICTS = Table(
    "response_verdicts", _VALIDATION_COLUMNS | dict(record_count="int")
)
FAILED_RESPONSES = Table("failed_responses", _VALIDATION_COLUMNS | dict(body="string"))
CAST_ERRORS = Table(
    "cast_errors",
    dict(
        payload_id="bigint",
        record_no="int",
        field="string",
        line_no="int",
        endpoint="string",
        raw_value="string",
    ),
)


def payload_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate every response, so an invalid one is never mistaken for an empty batch.

    Invalid responses are quarantined with their bodies in ``failed_responses``.
    """
    validated = decode(read_table(spark, data_dir, API_PAYLOADS)).selectExpr(
        *_VALIDATION_COLUMNS,
        "array_size(records) AS record_count",
        "if(status = 'ok', NULL, body) AS body",
        "if(status = 'ok', 'passed', 'failed') AS outcome",
    )
    store = Store(spark, root)
    output_table = RESPONSE_VERDICTS.extended(body="string", outcome="string")
    output_dir = Folder(spark, store.write(output_table, validated, ["outcome"]))
    passed = output_dir.existing("outcome=passed")
    failed = output_dir.existing("outcome=failed")
    store.publish(
        [
            TableUpdate(RESPONSE_VERDICTS, WriteMode.REPLACE, passed + failed),
            TableUpdate(FAILED_RESPONSES, WriteMode.REPLACE, failed),
        ]
    )
    rejected_loads = (
        store.read(FAILED_RESPONSES).selectExpr("load_ts", "true AS refused").distinct()
    )
    return lookup(store.read(RESPONSE_VERDICTS), rejected_loads, "load_ts").selectExpr(
        *RESPONSE_VERDICTS.columns, "refused IS NULL AS load_accepted"
    )


def _find_cast_errors(payloads: DataFrame, table: Table) -> DataFrame:
    """Return source values that fail to cast to the numeric or timestamp types of ``table``."""
    records = explode_records(payloads, staging.ENDPOINTS[table])
    cast_exprs = {
        path: extract_field_sql(path, table.columns[name])
        for name, path in staging.FIELD_PATHS[table].items()
        if table.columns[name] != "string"
    }
    if table is STG_CARTS:
        records = explode_lines(
            records.withColumn("time", parse_timestamp_ntz("sent.date"))
        )
        cast_exprs["date"] = "time"
    else:
        records = records.selectExpr("*", "int(NULL) AS line_no")
    stack_args = ", ".join(
        f"'{path}', if({expr} IS NULL, sent.{path}, NULL)"
        for path, expr in cast_exprs.items()
    )
    is_line_field = "startswith(field, 'products.')"
    return (
        records.selectExpr(
            "*", f"stack({len(cast_exprs)}, {stack_args}) AS (field, raw_value)"
        )
        .filter(
            f"raw_value IS NOT NULL AND ({is_line_field} OR coalesce(line_no, 0) = 0)"
        )
        .withColumn("line_no", F.expr(f"if({is_line_field}, line_no, -1)"))
        .select(*CAST_ERRORS.columns)
    )


def staging_cast_errors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List each source value that fails to cast to its staging type, with its location.

    ``line_no`` is -1 unless the value belongs to a cart line. Cart-level values are reported once.
    """
    payloads = read_table(spark, data_dir, API_PAYLOADS)
    errors = union_all(
        _find_cast_errors(payloads, table) for table in staging.FIELD_PATHS
    )
    return Store(spark, root).save(CAST_ERRORS, WriteMode.REPLACE, errors)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each load, and when each was first seen."""
    decoded = decode(read_table(spark, data_dir, API_PAYLOADS), to_any_depth=True)
    records = decoded.selectExpr(
        "load_ts", "endpoint", "explode_outer(records) AS record"
    )
    return count_json_paths(records, "record", by=["load_ts", "endpoint"]).selectExpr(
        "*", "min(load_ts) OVER (PARTITION BY endpoint, path, kind) AS first_seen"
    )
