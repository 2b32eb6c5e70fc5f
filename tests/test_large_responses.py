"""Test that valid JSON responses parse regardless of size. All response bodies are synthetic."""

from __future__ import annotations

import json

import pytest

from starwright import audits, jobs
from starwright.operators import json_pages
from starwright.plans.feeds import ResponseFeed
from starwright.plans.loader import Loader
from starwright.schema import STG_PRODUCTS
from starwright.session import materialize
from starwright.sources import payloads
from starwright.sources.store import Store
from tests.samples import load, make_payload
from tests.support import settings, collect_sorted_values, write_tables
from tests.test_responses import EXPECTED_PARSE_RESULTS


def test_per_element_parsing_matches_whole_body_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(payloads, "MAX_WHOLE_BYTES", -1)
    expected = EXPECTED_PARSE_RESULTS | dict.fromkeys(
        ['[1],"x":2', '[1]],"x":[[2]', "[1]}"], ("not_json", None)
    )
    data_dir = write_tables(
        tmp_path, api_payloads=[make_payload("x", body) for body in expected]
    )
    validation_df = audits.payload_validation(spark, data_dir)
    rows = collect_sorted_values(validation_df, "payload_id", "status", "record_count")
    assert {body: row[1:] for body, row in zip(expected, rows)} == expected


def test_loads_150_mb_json_array(spark):
    record_expr = (
        """concat('{"id": ', id, ', "unused": "', repeat('x', 10000), '"},')"""
    )
    responses_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS payload_id",
        f"timestamp_ntz'{load(1)}' AS load_ts",
        "'products' AS endpoint",
        f"concat('[', repeat({record_expr}, 15000), '{{}}]') AS body",
    )
    loader = Loader(Store(spark), tables=()).run(ResponseFeed(responses_df))
    assert loader.completed() == {load(1): "applied"}
    assert loader.store.read(STG_PRODUCTS).count() == 15001


def test_staging_handles_large_or_deeply_nested_values_and_preserves_long_ids(
    spark, tmp_path
):
    ignored_values = [
        '"' + "x" * 20_000_001 + '"',
        '[{"]":' * 5000 + "1" + "}]" * 5000,
        "1." + "1" * 1001,
    ]
    bodies = [
        f'[{{"x": {value}, "id": {n}}}]' for n, value in enumerate(ignored_values)
    ]
    bodies.append(f'[{{"title": "\\" {"9" * 40},", "price": 1e1, "id": {"7" * 40} }}]')
    data_dir = write_tables(
        tmp_path, api_payloads=[make_payload("products", body) for body in bodies]
    )
    staged_rows = collect_sorted_values(
        jobs.stage_products(spark, data_dir), "id", "title"
    )
    assert staged_rows == [
        ("0", None),
        ("1", None),
        ("2", None),
        ("7" * 40, f'" {"9" * 40},'),
    ]


def test_unpaged_files_are_split_only_at_element_boundaries(cluster, tmp_path):
    special_chars = 'a,"],[\\'
    records = [
        {"id": n, "s": special_chars * (n % 4), "l": [[n, {}], "é"] * (n % 7)}
        for n in range(60)
    ]
    records += [
        {"id": "017"},
        {"id": 1.0},
        {"id": 10**45},
        {"id": [1]},
        '{"id": 1}',
        None,
        5,
    ]
    invalid_bodies = [
        "",
        "[1,2",
        "[1,2],",
        "[1,,2]",
        "[1,2,3,]",
        "[1],[2]",
        '{"a":1,"b":2}',
        '["a,b,c,d]',
    ]
    bodies = [
        json.dumps(records),
        json.dumps(records, indent=2),
        " [ ]\n",
        *invalid_bodies,
    ]
    for index, body in enumerate(bodies):
        partition_dir = tmp_path / "in" / "endpoint=x" / f"load=2024-03-{index + 1:02d}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "response.json").write_text(body)

    root = str(tmp_path / "out")
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result_df = jobs.split_unpaged_responses(
            cluster, str(tmp_path / "in"), root, commas_per_page=3
        )
    rows = collect_sorted_values(
        result_df, "day(load_ts)", "record_no", "status", "record_id", "record_json"
    )
    valid_rows = rows[: 2 * len(records)]
    remaining_rows = rows[2 * len(records) :]
    assert [(row[1], json.loads(row[4])) for row in valid_rows] == list(
        enumerate(records)
    ) * 2
    assert [row[3] for row in valid_rows[-8:]] == [
        "59",
        "017",
        None,
        str(10**45),
        *[None] * 4,
    ]
    assert [row[1:3] for row in remaining_rows] == [
        (-1, "empty"),
        *[(-1, "not_json")] * len(invalid_bodies),
    ]
    validation_df = audits.payload_validation(cluster, root)
    assert (
        max(
            collect_sorted_values(validation_df.filter("status = 'ok'"), "record_count")
        )
        <= 3
    )
    assert set(
        collect_sorted_values(validation_df.filter("load_accepted"), "day(load_ts)")
    ) == {1, 2, 3}


@pytest.mark.parametrize("chosen", [None, "64m"])
def test_input_split_size_is_capped_for_unpaged_files(spark, tmp_path, chosen):
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    if chosen:
        session.conf.set(split_size_key, chosen)
    body = json.dumps(["x" * 1000] * 10_000)
    (tmp_path / "response.json").write_text(body)
    fragments_df = session.read.text(str(tmp_path), lineSep=",")
    with_split_size_df = fragments_df.selectExpr(
        "*", "_metadata", "_metadata.file_block_length AS scanned"
    )
    pages_df = json_pages.split_json_arrays(with_split_size_df, ["scanned"], 100)
    assert max(collect_sorted_values(pages_df, "scanned")) < len(body) / 2
    assert session.conf.get(split_size_key, None) == chosen


def test_chunks_are_not_materialized_as_string_arrays(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        json_pages,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    (tmp_path / "response.json").write_text("[1,2,3]")
    json_pages.split_json_arrays(spark.read.text(str(tmp_path), lineSep=","), [], 2)
    assert materialized_dfs and "array<string>" not in {
        dtype for df in materialized_dfs for _, dtype in df.dtypes
    }


@pytest.mark.parametrize("commas", [1, 2, 3])
def test_pages_preserve_bytes_of_empty_duplicate_and_malformed_fragments(
    cluster, tmp_path, commas
):
    # The last four files are intentionally malformed.
    file_contents = [
        '[",,,é,",null,[],{"id":1},{"id":1},",",[1,[2,3],4]]'.encode(),
        b"[]",
    ]
    file_contents += [
        b'["\xe2,\xff",1,"\xf0,",2]',
        b"[[1,2],,,3,[4,5],]",
        b",[1,2]",
        b"[1,[2,3],",
    ]
    for index, content in enumerate(file_contents):
        (tmp_path / f"{index}.json").write_bytes(content)
    pages_df = json_pages.split_json_arrays(
        cluster.read.text(str(tmp_path), lineSep=","), [], commas
    )
    reassembled = {}
    for file, page_no, body in collect_sorted_values(
        pages_df, "file", "page_no", "binary(body)"
    ):
        reassembled[file] = (
            reassembled[file][:-1] + b"," + body[1:] if page_no else body
        )
    assert list(reassembled.values()) == file_contents
