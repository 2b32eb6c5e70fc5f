"""Split unpaged responses, each a whole collection in one JSON file, into loadable pages."""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.json_syntax import parse_strict_json
from starwright.functions.json_values import json_type
from starwright.operators.json_pages import split_json_arrays
from starwright.operators.numbering import with_consecutive_keys
from starwright.schema import API_PAYLOADS
from starwright.session import materialize
from starwright.sources.files import Folder
from starwright.sources.landing import FOLDER_COLUMNS
from starwright.sources.load_folders import LOAD_COLUMN, LoadFolders
from starwright.sources.payloads import decode
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import create_small_df

log = logging.getLogger(__name__)

# first_record is the offset of a page's first element within its response.
PAGES = API_PAYLOADS.extended(first_record="bigint")
_RESPONSE_KEY = ["load_ts", "endpoint"]
_MALFORMED_BODY = "This response is not one JSON array."


def _list_landed_responses(spark: SparkSession, folder: str) -> list[dict]:
    """List responses by partition folder, since a scan would miss those with an empty file."""
    return [
        dict(load_ts=load_ts, endpoint=unquote(name.removeprefix("endpoint=")))
        for name in Folder(spark, folder).names()
        if name.startswith("endpoint=")
        for load_ts in LoadFolders.under(spark, PAGES, f"{folder}/{name}").folders
    ]


def _read_valid_pages(
    spark: SparkSession, folder: str, commas_per_page: int
) -> DataFrame:
    """Read responses that are a single JSON array as pages, each with its ``first_record``."""
    fragments = spark.read.schema(f"value string, {FOLDER_COLUMNS}").text(
        folder, lineSep=","
    )
    pages = split_json_arrays(fragments, [LOAD_COLUMN, "endpoint"], commas_per_page)
    pages = materialize(
        decode(pages.withColumnRenamed(LOAD_COLUMN, "load_ts")).selectExpr(
            "* EXCEPT (records)", "array_size(records) AS record_count"
        )
    )
    # An empty page in a multi-page response means two consecutive commas, which is invalid JSON.
    is_valid = "status = 'ok' AND (record_count > 0 OR pages = 1)"
    response_window = f"PARTITION BY {', '.join(_RESPONSE_KEY)}"
    running_window = f"{response_window} ORDER BY file, page_no"
    page_offsets = pages.selectExpr(
        "file",
        "page_no",
        f"bool_and({is_valid}) OVER ({response_window}) AS is_sound",
        f"sum(record_count) OVER ({running_window}) - record_count AS first_record",
    )
    return pages.join(page_offsets.filter("is_sound"), ["file", "page_no"])


def _explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per element; an empty or malformed response yields one row."""
    # Both forms are needed: variants round very long integers, and strings round long fractions.
    texts_sql = (
        f"coalesce({parse_strict_json('body', 'array<string>')}, array()) AS texts"
    )
    elements = (
        decode(pages)
        .selectExpr("*", texts_sql)
        .selectExpr(
            "*", "posexplode_outer(arrays_zip(records, texts)) AS (place, element)"
        )
        .selectExpr("*", "element.records AS record", "element.texts AS text")
    )
    return elements.selectExpr(
        *_RESPONSE_KEY,
        "coalesce(first_record + place, -1) AS record_no",
        "if(status = 'ok', if(place IS NULL, 'empty', 'ok'), 'not_json') AS status",
        f"""CASE {json_type("try_variant_get(record, '$.id')")}
                WHEN 'string' THEN try_variant_get(record, '$.id', 'string')
                WHEN 'number' THEN regexp_substr(get_json_object(text, '$.id'), '^-?[0-9]+$')
            END AS record_id""",
        f"""if(text RLIKE '[0-9]{{39}}' AND {json_type("record")} != 'string',
               text, to_json(record)) AS record_json""",
    )


def split_unpaged_responses(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    commas_per_page: int = 4096,
) -> DataFrame:
    """Split responses of any size into pages and publish them as ``api_payloads``.

    ``data_dir`` has one JSON file in each ``endpoint=<name>/load=<time>`` folder, and ``root``
    then serves as the ``data_dir`` of the load jobs. A malformed response becomes a single page
    of invalid JSON, so its load is rejected. Returns the elements of the written pages.
    """
    responses = _list_landed_responses(spark, data_dir)
    pages = create_small_df(spark, PAGES, responses).drop("payload_id")
    if responses:
        valid_pages = _read_valid_pages(spark, data_dir, commas_per_page).select(
            *pages.columns
        )
        valid_keys = valid_pages.select(*_RESPONSE_KEY).distinct()
        malformed_pages = pages.join(valid_keys, _RESPONSE_KEY, "left_anti").withColumn(
            "body", F.lit(_MALFORMED_BODY)
        )
        pages = valid_pages.unionByName(malformed_pages)
    numbered_pages = with_consecutive_keys(
        pages, "payload_id", [*_RESPONSE_KEY, "first_record"]
    )
    saved_pages = Store(spark, root).save(PAGES, WriteMode.REPLACE, numbered_pages)
    for response in (
        saved_pages.filter("first_record IS NULL").select(*_RESPONSE_KEY).collect()
    ):
        log.warning("Load %s: the response of %s is not one JSON array", *response)
    return _explode_page_records(saved_pages)
