"""Strict parsing of response bodies, each expected to be a single JSON array.

Bodies are parsed to ``variant``, which preserves each value's JSON type. This distinguishes an
array from a string that looks like one, and isolates a type mismatch to the affected field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.json_syntax import (
    is_json,
    parse_strict_json,
    quote_long_integers,
    truncate_to_max_depth,
)
from starwright.functions.json_values import json_number, json_text
from starwright.session import allow_duplicate_json_keys

MALFORMED_STATUSES = ("not_array", "blank", "not_json")

# Larger bodies are parsed element by element, with the same result.
MAX_WHOLE_BYTES = 8 * 2**20

# Record schema for each endpoint. Leaf fields are read as strings and cast later.
RECORD_SCHEMAS = {
    "products": """struct<id string, title string, price string, description string,
        category string, image string, rating struct<rate string, count string>>""",
    "users": """struct<id string, email string, username string, password string, phone string,
        name struct<firstname string, lastname string>,
        address struct<city string, street string, number string, zipcode string,
            geolocation struct<lat string, long string>>>""",
    "carts": """struct<id string, userId string, date string,
        products array<struct<productId string, quantity string>>>""",
}


def decode(payloads: DataFrame, to_any_depth: bool = False) -> DataFrame:
    """Add each body's parse ``status`` and, if it is 'ok', the array elements as ``records``.

    The other statuses are 'not_array' for any other JSON value, 'blank' for whitespace only
    and 'not_json'. The status depends only on syntax, never on size.

    Values nested about a thousand levels deep are truncated, or raise an error if
    ``to_any_depth`` is set. A single element that is too large for a variant also raises an error.
    """
    allow_duplicate_json_keys(payloads.sparkSession)
    # Fast path: parse the whole body at once. The parser ignores anything after the first value,
    # so wrap the body as [body, hash] and use the hash as a sentinel to detect trailing content.
    parse_wrapped_sql = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    wrapped_df = payloads.selectExpr(
        "*",
        f"if(octet_length(body) <= {MAX_WHOLE_BYTES}, {parse_wrapped_sql}, NULL) AS _pair",
    )
    sentinel_matches = (
        "try_variant_get(_pair, '$[1]', 'string') <=> string(xxhash64(body))"
    )
    classified_df = wrapped_df.selectExpr(
        "* EXCEPT (_pair)",
        rf"""CASE WHEN {sentinel_matches} OR {is_json("body")}
                      THEN if(startswith(ltrim(' \t\r\n', body), '['), 'ok', 'not_array')
                  WHEN body RLIKE r'[^ \t\r\n]' THEN 'not_json'
                  ELSE 'blank'
             END AS status""",
        "try_variant_get(_pair, '$[0]', 'array<variant>') AS _elements",
    )
    body_exprs = ["body"] if to_any_depth else ["body", truncate_to_max_depth("body")]
    fallback_sql = ", ".join(
        parse_strict_json(expr, "array<variant>") for expr in body_exprs
    )
    limit_error_sql = (
        "raise_error('A record of a sound response is too large or deep to decode')"
    )
    return classified_df.selectExpr(
        "* EXCEPT (_elements)",
        f"if(status = 'ok', coalesce(_elements, {fallback_sql}, {limit_error_sql}), NULL) AS records",
    )


def filter_malformed_responses(payloads: DataFrame) -> DataFrame:
    """Return the payloads whose ``status`` is not 'ok'."""
    # A plain filter would be pushed below the parse and repeat it for each use of its result.
    malformed_status_sql = "explode(array_remove(array(status), 'ok')) AS status"
    return decode(payloads).selectExpr(
        "* EXCEPT (status, records)", malformed_status_sql
    )


def explode_records(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Explode each body from ``endpoint`` into one row per element, with the body's ``status``.

    ``record_no`` is the element's index, ``record`` is the element itself, and ``sent`` is the
    element cast to the endpoint's record schema (null for non-objects). A body with no elements
    yields one row with a null index, and ``body`` is retained only for malformed responses. Valid
    and rejected records therefore come from a single parse.
    """
    endpoint_df = payloads.filter(f"endpoint = '{endpoint}'").withColumnRenamed(
        "body", "_as_sent"
    )
    return (
        decode(endpoint_df.withColumn("body", F.expr(quote_long_integers("_as_sent"))))
        .selectExpr(
            "* EXCEPT (body, _as_sent)", "if(status = 'ok', NULL, _as_sent) AS body"
        )
        .selectExpr(
            "*", f"try_cast(records AS array<{RECORD_SCHEMAS[endpoint]}>) AS sent"
        )
        .selectExpr(
            "* EXCEPT (records, sent)",
            "posexplode_outer(arrays_zip(records, sent)) AS (record_no, _both)",
        )
        .selectExpr("* EXCEPT (_both)", "_both.records AS record", "_both.sent")
    )


def explode_lines(carts: DataFrame) -> DataFrame:
    """Explode cart records into one row per line item, with that item in ``sent.products``.

    A cart with no line items yields one row with a null ``line_no``.
    """
    lines_df = carts.selectExpr(
        "*", "posexplode_outer(sent.products) AS (line_no, _line)"
    )
    return lines_df.selectExpr(
        "* EXCEPT (sent, _line)",
        "struct(sent.id, sent.userId, sent.date, _line AS products) sent",
    )


def extract_field_sql(path: str, sql_type: str) -> str:
    """Return SQL to extract a dotted ``path`` from an exploded record; failed casts yield null."""
    if sql_type == "string":
        return json_text(f"sent.{path}", f"variant_get(record, '$.{path}')")
    return json_number(f"sent.{path}", sql_type)
