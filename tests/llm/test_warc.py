"""Test WARC reads, writes and round trips. All pages and corrupt files are synthetic test data."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    In,
    IsNull,
    Not,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from starwright.equivalent_sql import get_equivalent_sql
from starwright.llm import warc
from starwright.llm.queries import archived_pages
from starwright.llm.warc import WarcReader, read_warc, register_warc
from starwright.llm.web_archive import archive_pages, read_pages
from tests.llm.samples import with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_values,
)

NOON = datetime(2024, 5, 1, 12)
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\ncontent-length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def read_payloads(archive_dir, *filters) -> list[bytes]:
    reader = WarcReader(
        {"path": str(archive_dir)}, StructType.fromDDL("payload binary")
    )
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


def make_pages_df(spark, rows):
    register_warc(spark)
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_clashing_columns(df.coalesce(2))


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_decodes_only_matching_blocks_in_third_party_archives(
    spark, tmp_path, monkeypatch, store
):
    (tmp_path / "a.warc").write_bytes(b"".join(map(store, THIRD_PARTY_RECORDS)))
    uri_column = ("target_uri",)
    assert read_payloads(tmp_path) == [b"info", b"body"]
    assert read_payloads(tmp_path, IsNull(uri_column)) == [b"info"]
    assert read_payloads(tmp_path, Not(StringStartsWith(uri_column, "ftp"))) == [
        b"body"
    ]
    assert read_payloads(tmp_path, GreaterThan(("content_length",), 4)) == [b"body"]
    monkeypatch.setattr(warc, "_read_block", None)
    assert read_payloads(tmp_path, Not(In(uri_column, ("x", None)))) == []
    assert read_payloads(tmp_path, EqualTo(("record_type",), "request")) == []


@pytest.mark.parametrize("content", [THIRD_PARTY_RECORDS[1][:-9], b"<html>"])
@pytest.mark.parametrize("wanted", ["response", "request"])
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content, wanted):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc is damaged"):
        read_payloads(tmp_path, EqualTo(("record_type",), wanted))


def test_files_roll_over_and_filters_are_pushed_down(spark, tmp_path):
    register_warc(spark)
    records_df = spark.range(30, numPartitions=1).selectExpr(
        "if(id < 10, 'resource', 'metadata') AS record_type",
        "binary(string(id)) AS payload",
    )
    writer = records_df.write.format("warc").options(compression="none", file_bytes=300)
    writer.mode("append").save(str(tmp_path))
    assert len(list(tmp_path.glob("*.warc"))) == len(list(tmp_path.iterdir())) == 5
    (tmp_path / "of-a-lost-task.draft").write_bytes(THIRD_PARTY_RECORDS[0])
    scan_df = read_warc(spark, str(tmp_path), payloads=False, min_partitions=2)
    filtered_df = scan_df.filter("record_type != 'metadata'")
    assert "payload" not in scan_df.columns and "Filter (" not in get_physical_plan(
        filtered_df
    )
    assert collect_sorted_values(filtered_df, "content_length") == [1] * 10
    assert scan_df.count() == 30


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    edge_case_html = "a\r\n\r\nWARC/1.1\r\n\x00" + "😀" * 2_000_000
    html_by_id = {
        1: large_html,
        5: large_html,
        3: large_html,
        4: small_html,
        2: small_html,
        6: None,
        7: edge_case_html,
        None: large_html,
    }
    rows = [
        (page_id, html and "http://a/\r\nb: c", html)
        for page_id, html in html_by_id.items()
    ]
    archive_pages(make_pages_df(spark, [*rows, rows[0]]), str(tmp_path), NOON)
    actual_rows = read_pages(spark, str(tmp_path)).collect()
    assert len(actual_rows) == len(rows) + 1
    for row in actual_rows:
        payload = (html_by_id[row.page_id] or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        is_duplicate = row.page_id in (1, 3)
        expected = (
            ("revisit", 5, None)
            if is_duplicate
            else ("response", None, payload.decode())
        )
        assert (row.record_type, row.refers_to, row.html) == expected
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"), NOON)
    assert read_pages(spark, str(tmp_path / "new")).count() == 0


def test_query_matches_equivalent_sql(spark, small_dir):
    expected = run_sql(small_dir, get_equivalent_sql("archived_pages"))
    assert_same_rows(archived_pages(spark, small_dir), expected)
