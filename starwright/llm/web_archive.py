"""Archive web pages as WARC records with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.warc import read_warc
from starwright.operators.joins import lookup, measured

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = F.md5(F.concat(F.lit(date), F.col("digest"), F.to_json(page)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Append one WARC record per row of ``page_id``, ``url`` and ``html`` to ``archive_dir``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id is
    written as a response and the rest as revisit records. Only digests are shuffled to find
    duplicates; pages are shuffled only if there are too many duplicate digests to broadcast.
    ``fetched_at`` is in UTC. Requires ``register_warc``.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Duplicate rows
    produce duplicate records, and a page with a null id is always a response. Other columns are
    ignored. Empty input creates an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit("about:blank"))
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("bigint").alias("id"), url.alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("size"),
    )
    originals = (
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = F.col("page.id") < F.col("original.id")
    revisit_headers = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.lit(date),
        "Refers-To-Page-ID": F.col("original.id").cast("string"),
    }
    headers = {
        name: F.when(is_revisit, value) for name, value in revisit_headers.items()
    }
    headers["Page-ID"] = F.col("page.id").cast("string")
    records = lookup(hashed_pages, measured(originals), ["digest", "size"]).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page"), date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("page.url").alias("target_uri"),
        F.when(is_revisit, _record_id(F.col("original"), date)).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.col("size").cast("string")).alias(
            "http_headers"
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(archive_dir)


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read one row per page that ``archive_pages`` wrote to ``archive_dir``.

    Returns ``page_id``, ``url``, ``html``, the ``payload_bytes`` and SHA-1 ``payload_digest`` of
    the full payload, ``record_type``, and ``refers_to``. A response's size and digest are computed
    from its stored payload. A revisit has null html and refers to the id of the original page.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(spark, archive_dir).filter(
            F.col("record_type") == record_type
        )
        return records.selectExpr(
            "bigint(headers['Page-ID']) AS page_id",
            "target_uri AS url",
            *columns,
            "record_type",
            "bigint(headers['Refers-To-Page-ID']) AS refers_to",
        )

    responses = read_records(
        "response",
        "string(payload) AS html",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    revisits = read_records(
        "revisit",
        "string(NULL) AS html",
        "bigint(regexp_extract(http_headers, 'Content-Length: ([0-9]+)')) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
    )
    return responses.unionByName(revisits)
