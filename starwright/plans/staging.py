"""Converts JSON responses or nested snapshots to flat, typed staging rows.

All transformations are shuffle-free and support streaming. The ``screen_*`` functions return valid
and rejected rows together, distinguished by ``outcome``, so each body is parsed only once.
Rejected rows include the quarantine table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import parse_timestamp_ntz
from starwright.functions.json_syntax import parse_strict_json
from starwright.operators.flatten import flatten
from starwright.schema import (
    QUARANTINE,
    STG_CARTS,
    STG_CATEGORIES,
    STG_PRODUCTS,
    STG_USERS,
    Table,
)
from starwright.sources.payloads import (
    decode,
    explode_lines,
    explode_records,
    extract_field_sql,
)

ENDPOINTS = {
    STG_PRODUCTS: "products",
    STG_USERS: "users",
    STG_CARTS: "carts",
    STG_CATEGORIES: "categories",
}

# The path of each staging column in the source JSON.
FIELD_PATHS = {
    STG_PRODUCTS: {
        "id": "id",
        "title": "title",
        "price": "price",
        "description": "description",
        "category": "category",
        "image": "image",
        "rating_rate": "rating.rate",
        "rating_count": "rating.count",
    },
    STG_USERS: {
        "id": "id",
        "email": "email",
        "username": "username",
        "password": "password",
        "name_first": "name.firstname",
        "name_last": "name.lastname",
        "address_city": "address.city",
        "address_street": "address.street",
        "address_number": "address.number",
        "address_zipcode": "address.zipcode",
        "address_geolocation_lat": "address.geolocation.lat",
        "address_geolocation_long": "address.geolocation.long",
        "phone": "phone",
    },
    STG_CARTS: {
        "cart_id": "id",
        "user_id": "userId",
        "product_id": "products.productId",
        "quantity": "products.quantity",
    },
}

_INVALID_RECORD_CASES = (
    "WHEN status != 'ok' THEN status WHEN sent IS NULL THEN 'not_an_object'"
)
_REJECT_CONTENT_SQL = (
    "if(reason IS NULL, NULL, coalesce(body, to_json(record))) AS content"
)


def get_validation_table(table: Table) -> Table:
    """Return ``table`` extended with the quarantine columns and ``outcome``."""
    return table.extended(**QUARANTINE.columns, outcome="string")


def _project_to_schema(rows: DataFrame, table: Table, **columns: str) -> DataFrame:
    """Select each ``table`` column from the SQL in ``columns``, else ``rows``, else as null."""
    column_exprs = {name: name for name in rows.columns} | columns
    return rows.selectExpr(
        *(
            f"cast({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )


def _to_validation_schema(rows: DataFrame, table: Table) -> DataFrame:
    outcome = (
        "if(reason IS NULL, 'staged', if(reason = 'no_lines', 'empty', 'rejected'))"
    )
    return _project_to_schema(
        rows, get_validation_table(table), created_at="load_ts", outcome=outcome
    )


def to_quarantine_schema(rows: DataFrame, **columns: str) -> DataFrame:
    """Project to the quarantine schema. ``columns`` are SQL overrides; missing columns are null."""
    return _project_to_schema(rows, QUARANTINE, **columns)


def _extract_records(payloads: DataFrame, table: Table) -> DataFrame:
    """Return one row per record in the responses for ``table``, plus one per malformed body."""
    records = explode_records(payloads, ENDPOINTS[table])
    return records.filter("record_no IS NOT NULL OR status != 'ok'")


def _cast_staging_columns(records: DataFrame, table: Table) -> DataFrame:
    """Add the staging columns and ``is_bad``, which flags failed numeric casts of non-nulls."""
    paths, dtypes = FIELD_PATHS[table], table.columns
    exprs = (
        f"{extract_field_sql(path, dtypes[name])} AS {name}"
        for name, path in paths.items()
    )
    cast_failure_checks = (
        f"({name} IS NULL AND sent.{path} IS NOT NULL)"
        for name, path in paths.items()
        if dtypes[name] != "string"
    )
    typed = records.selectExpr("*", *exprs)
    return typed.selectExpr("*", f"{' OR '.join(cast_failure_checks)} AS is_bad")


def _validate_objects(payloads: DataFrame, table: Table) -> DataFrame:
    reason = f"CASE {_INVALID_RECORD_CASES} WHEN is_bad THEN 'bad_value' END AS reason"
    rows = _cast_staging_columns(_extract_records(payloads, table), table).selectExpr(
        "*", reason
    )
    return _to_validation_schema(rows.selectExpr("*", _REJECT_CONTENT_SQL), table)


def screen_products(payloads: DataFrame) -> DataFrame:
    """Validate products, returning one row each. A failed numeric cast rejects the product."""
    return _validate_objects(payloads, STG_PRODUCTS)


def screen_users(payloads: DataFrame) -> DataFrame:
    """Validate users, returning one row each. A failed id or house number cast rejects the user."""
    return _validate_objects(payloads, STG_USERS)


def screen_carts(payloads: DataFrame) -> DataFrame:
    """Validate carts, returning one row per cart line.

    A cart whose ``products`` is not an array is rejected as 'malformed_cart'. A line is rejected
    if an integer field on it or its cart fails to cast. An unparseable date just becomes null. A
    cart without lines produces one row with the outcome 'empty', so that it can still be counted.
    """
    reason = f"CASE {_INVALID_RECORD_CASES} WHEN sent.products IS NULL THEN 'malformed_cart' END"
    carts = (
        _extract_records(payloads, STG_CARTS)
        .withColumn("date", parse_timestamp_ntz("sent.date"))
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr("*", _REJECT_CONTENT_SQL)
    )
    rows = _cast_staging_columns(explode_lines(carts), STG_CARTS).selectExpr(
        "* EXCEPT (reason, content)",
        "coalesce(reason, if(line_no IS NULL, 'no_lines', if(is_bad, 'bad_value', NULL))) reason",
        "coalesce(content, if(is_bad, to_json(sent), NULL)) AS content",
    )
    return _to_validation_schema(rows, STG_CARTS)


def screen_categories(payloads: DataFrame) -> DataFrame:
    """Validate categories, returning one unmodified name per row. Non-strings become JSON text."""
    raw_names_sql = parse_strict_json("body", "array<string>")
    names = decode(
        payloads.filter(f"endpoint = '{ENDPOINTS[STG_CATEGORIES]}'")
    ).selectExpr(
        "*",
        "nullif(status, 'ok') AS reason",
        "if(status = 'ok', NULL, body) AS content",
        f"if(status = 'ok', coalesce({raw_names_sql}, cast(records AS array<string>)), NULL) AS names",
    )
    rows = names.selectExpr(
        "*", "posexplode_outer(names) AS (record_no, category_name)"
    )
    return _to_validation_schema(
        rows.filter("record_no IS NOT NULL OR reason IS NOT NULL"), STG_CATEGORIES
    )


VALIDATORS = {
    STG_PRODUCTS: screen_products,
    STG_USERS: screen_users,
    STG_CARTS: screen_carts,
    STG_CATEGORIES: screen_categories,
}


def build_unknown_endpoint_rejects(payloads: DataFrame) -> DataFrame:
    """Build quarantine rows for responses from endpoints that have no staging table."""
    unmatched = decode(payloads.filter(f"endpoint NOT IN {tuple(ENDPOINTS.values())}"))
    reason = "if(status = 'ok', 'unknown_endpoint', status)"
    return to_quarantine_schema(unmatched, reason=reason, content="body")


def redact_passwords(rows: DataFrame) -> DataFrame:
    """Null out passwords and rejected rows' raw content, which may hold a password in any form."""
    sensitive_columns = {"password", "content"} & set(rows.columns)
    return rows.withColumns(
        {name: F.lit(None).cast("string") for name in sensitive_columns}
    )


# Flattening makes a null struct look like a struct of nulls. The ``null_structs`` bitmask
# distinguishes the two, so records that differ in a snapshot still differ once staged.


def snapshot_products(snapshots: DataFrame) -> DataFrame:
    """Flatten already decoded product records into staging rows."""
    flagged = snapshots.selectExpr("*", "int(rating IS NULL) AS null_structs")
    return flatten(flagged).withColumnRenamed("load_ts", "created_at")


def snapshot_users(snapshots: DataFrame) -> DataFrame:
    """Flatten already decoded user records into staging rows."""
    flagged = snapshots.selectExpr(
        "*",
        """int(name IS NULL) + 2 * int(address IS NULL) + 4 * int(address.geolocation IS NULL)
           AS null_structs""",
    )
    return flatten(flagged).withColumnsRenamed(
        {
            "name_firstname": "name_first",
            "name_lastname": "name_last",
            "load_ts": "created_at",
        }
    )


def snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """Explode decoded carts into one staging row per line. Null or empty arrays yield no rows."""
    carts = snapshots.withColumn("date", parse_timestamp_ntz("date"))
    return carts.selectExpr("*", "posexplode(products) AS (line_no, line)").selectExpr(
        "id AS cart_id", "user_id", "date", "line_no", "line.*", "load_ts AS created_at"
    )


def snapshot_categories(snapshots: DataFrame) -> DataFrame:
    """Convert an already decoded category list into staging rows."""
    return snapshots.withColumnRenamed("load_ts", "created_at")
