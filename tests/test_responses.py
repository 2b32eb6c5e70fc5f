"""Tests for JSON parsing and staging. The malformed and invalid response bodies are synthetic."""

from __future__ import annotations

import json
import logging
from datetime import datetime

import pytest

from starwright import audits, jobs
from starwright.audits.payloads import FAILED_RESPONSES
from starwright.jobs.scans import UNDECODABLE_RESPONSES, read_entities
from starwright.schema import QUARANTINE, STG_PRODUCTS, STG_USERS
from starwright.sources.landing import read_responses
from starwright.sources.store import Store
from tests.samples import load, make_payload
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    collect_sorted_values,
    write_tables,
)

EXPECTED_PARSE_RESULTS = {
    "[]": ("ok", 0),
    ' \n[ 1, "a",\r\n null, [], {} ]\t': ("ok", 5),
    '[{"id": 1, "id": 2}]': ("ok", 1),
    "[1e999, 123456789012345678901234567890123456789012]": ("ok", 2),
    '{"error": "busy"}': ("not_array", None),
    '"[]"': ("not_array", None),
    "null": ("not_array", None),
    "-1.5": ("not_array", None),
    "": ("blank", None),
    " \t\r\n": ("blank", None),
    " ": ("not_json", None),
    '[{"id": 1}': ("not_json", None),
    "<html></html>": ("not_json", None),
    "[1] trailing": ("not_json", None),
    "[1][2]": ("not_json", None),
    "[1],[2]": ("not_json", None),
    "[1]]": ("not_json", None),
    "[1],0] [": ("not_json", None),
    "[1,]": ("not_json", None),
    "['a']": ("not_json", None),
    "[NaN]": ("not_json", None),
    "[01]": ("not_json", None),
    '["a\tb"]': ("not_json", None),
    "[1 /* note */]": ("not_json", None),
}


@pytest.fixture
def landed(spark, tmp_path):
    return lambda *payloads: write_tables(tmp_path / "in", api_payloads=payloads)


def test_validation_accepts_only_a_single_strict_json_array(spark, landed, tmp_path):
    payloads = [
        make_payload("products", body, at=n)
        for n, body in enumerate(EXPECTED_PARSE_RESULTS)
    ]
    validation_df = audits.payload_validation(spark, landed(*payloads), str(tmp_path))
    results = collect_sorted_values(
        validation_df, "payload_id", "status", "record_count", "load_accepted"
    )
    assert {
        body: row[1:3] for body, row in zip(EXPECTED_PARSE_RESULTS, results)
    } == EXPECTED_PARSE_RESULTS
    assert all(accepted == (status == "ok") for _, status, _, accepted in results)
    failed_bodies = collect_sorted_values(
        Store(spark, str(tmp_path)).read(FAILED_RESPONSES), "body"
    )
    assert failed_bodies == sorted(
        body for body, (status, _) in EXPECTED_PARSE_RESULTS.items() if status != "ok"
    )


def test_rejects_only_products_with_invalid_numeric_values(spark, landed):
    valid_prices = {
        "12.5": 12.5,
        '"12.5"': 12.5,
        "7": 7.0,
        '"-1e2"': -100.0,
        "1E-2": 0.01,
        "null": None,
    }
    invalid_prices = [
        '"n/a"',
        '"12,50"',
        '""',
        '"NaN"',
        '"Infinity"',
        '"1d"',
        "1e999",
        "true",
        "[1]",
        "{}",
    ]
    price_records = [
        f'{{"id": {n}, "price": {raw}}}'
        for n, raw in enumerate([*valid_prices, *invalid_prices])
    ]
    count_records = [
        f'{{"rating": {{"count": {raw}}}}}' for raw in ("2147483648", "1.5", '"many"')
    ]
    body = f"[{','.join(price_records + count_records)}]"
    staged_df = jobs.stage_products(spark, landed(make_payload("products", body)))
    assert [
        price for _, price in collect_sorted_values(staged_df, "id", "price")
    ] == list(valid_prices.values())


def test_staging_preserves_string_values(spark, landed):
    records = [
        {"id": "017", "title": ' É\n"|🎒 ', "rating": "unrated"},
        {"id": 12345678901234567890123, "title": "[not a list]", "Title": "ignored"},
        {"id": "2", "title": {"en": "nested"}},
        {"id": "3", "title": "null"},
        {},
        "not an object",
        '{"id": "4"}',
        None,
    ]
    staged_df = jobs.stage_products(spark, landed(make_payload("products", records)))
    assert collect_sorted_values(staged_df, "id", "title") == [
        (None, None),
        ("017", ' É\n"|🎒 '),
        ("12345678901234567890123", "[not a list]"),
        ("2", None),
        ("3", "null"),
    ]


CARTS = [
    {
        "id": "1",
        "date": "2024-02-30",
        "products": [{"quantity": "two"}, {"productId": "7"}, 5],
    },
    {"id": 2, "userId": "guest", "products": [{"productId": 1}, {"quantity": 2**31}]},
    {"id": 2**63, "date": "", "products": []},
    {"id": "x", "products": "[]"},
    {"products": {"productId": 1}},
    {"id": 6, "products": None},
    {"id": 7, "products": 1.5},
    {"id": 8, "products": False},
    "not a cart",
]


def test_rejected_cart_line_does_not_shift_line_numbers(spark, landed, caplog):
    with caplog.at_level(logging.INFO, "starwright"):
        staged_df = jobs.stage_carts(spark, landed(make_payload("carts", CARTS)))
    assert collect_sorted_values(
        staged_df, "cart_id", "line_no", "product_id", "date"
    ) == [
        (1, 1, 7, None),
        (1, 2, None, None),
    ]
    assert "staged 2 line(s), rejected 3 line(s) and 5 malformed cart(s)" in caplog.text


def test_malformed_carts_report_products_field_type(spark, landed):
    malformed_df = jobs.malformed_carts(spark, landed(make_payload("carts", CARTS)))
    assert collect_sorted_values(malformed_df, "record_no", "cart_id", "found") == [
        (3, "x", "string"),
        (4, None, "object"),
        (5, "6", "missing"),
        (6, "7", "number"),
        (7, "8", "boolean"),
    ]


def test_cart_level_cast_errors_are_reported_once_even_without_lines(spark, landed):
    errors_df = audits.staging_cast_errors(spark, landed(make_payload("carts", CARTS)))
    assert collect_sorted_values(
        errors_df, "record_no", "line_no", "field", "raw_value"
    ) == [
        (0, -1, "date", "2024-02-30"),
        (0, 0, "products.quantity", "two"),
        (1, -1, "userId", "guest"),
        (1, 1, "products.quantity", "2147483648"),
        (2, -1, "date", ""),
        (2, -1, "id", "9223372036854775808"),
        (3, -1, "id", "x"),
    ]


def test_categories_are_staged_unchanged(spark, landed):
    body = '[" Toys ", "", null, "null", 5, true, {"b": 1, "a": [2]}]'
    staged_df = jobs.stage_categories(spark, landed(make_payload("categories", body)))
    names = [
        name
        for _, name in collect_sorted_values(staged_df, "record_no", "category_name")
    ]
    assert names == [" Toys ", "", None, "null", "5", "true", '{"b":1,"a":[2]}']


def test_malformed_response_from_any_endpoint_leaves_staging_unchanged(
    spark, landed, tmp_path
):
    data_dir = landed(
        make_payload("products", "", at=1),
        make_payload("products", [{"id": 1}, {"id": 1}], at=2),
        make_payload("reviews", [], at=2),
        make_payload("users", [{"id": 3}, {"id": "12b"}], at=3),
        make_payload("users", [{"id": 4}], at=4),
        make_payload("reviews", "[", at=4),
    )
    states_df = jobs.staging_full_refresh(spark, data_dir, str(tmp_path))
    product_states_df = states_df.filter("table_name = 'stg_products'")
    assert collect_sorted_values(
        product_states_df, "load_ts", "accepted", "row_count", "created_at"
    ) == [
        (load(1), False, 0, None),
        (load(2), True, 2, load(2)),
        (load(3), True, 0, None),
        (load(4), False, 0, None),
    ]
    store = Store(spark, str(tmp_path))
    assert store.read(STG_PRODUCTS).isEmpty()
    assert collect_sorted_values(store.read(STG_USERS), "id", "created_at") == [
        (3, load(3))
    ]
    assert collect_sorted_values(
        store.read(QUARANTINE), "load_ts", "reason", "content"
    ) == [
        (load(1), "blank", ""),
        (load(2), "unknown_endpoint", "[]"),
        (load(3), "bad_value", '{"id":"12b"}'),
        (load(4), "not_json", "["),
    ]


def test_schema_drift_traverses_deeply_nested_objects(spark, landed):
    nested_record = {"k": None}
    for _ in range(40):
        nested_record = {"k": nested_record}
    data_dir = landed(
        make_payload(
            "x",
            [
                {"a": [{"b": "1"}, 3, [{"unseen": 1}], {"b": 1.5}], "A": True},
                [{"no": 1}],
            ],
        ),
        make_payload("x", [{"a": [{"b": 2}, {"b": 3}]}], at=2),
        make_payload("x", '[{"a": NaN}]', at=2),
        make_payload("deep", [nested_record]),
    )
    drift_df = audits.payload_schema_drift(spark, data_dir)
    columns = ("load_ts", "path", "kind", "occurrences", "first_seen")
    assert collect_sorted_values(drift_df.filter("endpoint = 'x'"), *columns) == [
        (load(1), "A", "boolean", 1, load(1)),
        (load(1), "a", "array", 1, load(1)),
        (load(1), "a[].b", "number", 1, load(1)),
        (load(1), "a[].b", "string", 1, load(1)),
        (load(2), "a", "array", 1, load(1)),
        (load(2), "a[].b", "number", 2, load(1)),
    ]
    assert collect_sorted_values(drift_df.filter("kind = 'null'"), "path") == [
        ".".join("k" * 41)
    ]


def as_text(value):
    return None if value is None or isinstance(value, (dict, list)) else str(value)


def make_number_parser(convert, limit):
    def parse(value):
        try:
            number = convert(as_text(value))
        except (TypeError, ValueError):
            return None
        return number if -limit <= number < limit else None

    return parse


def make_struct_parser(**field_parsers):
    json_keys = dict(user_id="userId", product_id="productId")

    def parse(value):
        if not isinstance(value, dict):
            return None
        return {
            name: parser(value.get(json_keys.get(name, name)))
            for name, parser in field_parsers.items()
        }

    return parse


def make_list_parser(element_parser):
    return lambda value: (
        list(map(element_parser, value)) if isinstance(value, list) else None
    )


def make_text_parsers(*names):
    return dict.fromkeys(names, as_text)


DOUBLE = make_number_parser(float, 1e308)
INT = make_number_parser(int, 2**31)
BIGINT = make_number_parser(int, 2**63)
PARSERS = dict(
    products=make_struct_parser(
        **make_text_parsers("id", "title", "description", "category", "image"),
        price=DOUBLE,
        rating=make_struct_parser(rate=DOUBLE, count=INT),
    ),
    users=make_struct_parser(
        **make_text_parsers("id", "email", "username", "password", "phone"),
        name=make_struct_parser(**make_text_parsers("firstname", "lastname")),
        address=make_struct_parser(
            **make_text_parsers("city", "street", "zipcode"),
            number=INT,
            geolocation=make_struct_parser(**make_text_parsers("lat", "long")),
        ),
    ),
    carts=make_struct_parser(
        **make_text_parsers("id", "date"),
        user_id=BIGINT,
        products=make_list_parser(make_struct_parser(product_id=BIGINT, quantity=INT)),
    ),
)


@pytest.mark.parametrize("data", ["small_dir", "rough_dir"])
def test_entity_scan_matches_python_json_parsing(spark, request, data, caplog):
    data_dir = request.getfixturevalue(data)
    null_row = {name: None for parser in PARSERS.values() for name in parser({})}
    expected = []
    for response in read_rows(data_dir, "api_payloads"):
        try:
            records = json.loads(response["body"])
        except ValueError:
            continue
        if response["endpoint"] in PARSERS and isinstance(records, list):
            metadata = dict(load_ts=response["load_ts"], endpoint=response["endpoint"])
            parsed_records = filter(None, map(PARSERS[response["endpoint"]], records))
            expected += [null_row | metadata | record for record in parsed_records]
    assert_same_rows(jobs.json_entity_scan(spark, data_dir), expected)
    assert "response(s) cannot be decoded" in caplog.text


def test_record_separator_does_not_split_malformed_body(spark, landed):
    data_dir = landed(
        make_payload("users", '[{"id": 1}]\x1e[{"id": 2}]'),
        make_payload("users", [{"id": 3}]),
    )
    assert collect_sorted_values(jobs.json_entity_scan(spark, data_dir), "id") == ["3"]


def test_reads_plain_json_files(spark, tmp_path):
    partition_dir = tmp_path / "endpoint=carts" / "load=2024-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page.json").write_text(json.dumps(CARTS[:1], indent=2))
    (record,) = collect_rows(read_entities(read_responses(spark, str(tmp_path))))
    assert (record["load_ts"], record["id"]) == (datetime(2024, 3, 1), "1")
    assert record["products"] == [
        dict(product_id=None, quantity=None),
        dict(product_id=7, quantity=None),
        None,
    ]


def test_landed_files_are_json_lines_and_malformed_response_keeps_payload_id(
    spark, landed, tmp_path
):
    malformed_payload = make_payload("users", '[{"id":\n')
    root = tmp_path / "out"
    jobs.json_entity_scan(spark, landed(malformed_payload), str(root))
    (file,) = root.glob("landed_responses/*/endpoint=users/load=*/*.json")
    assert json.loads(file.read_text()) == {
        name: malformed_payload[name] for name in ("payload_id", "body")
    }
    undecodable_df = Store(spark, str(root)).read(UNDECODABLE_RESPONSES)
    assert collect_sorted_values(undecodable_df, "payload_id", "reason") == [
        (malformed_payload["payload_id"], "not_json")
    ]


def test_timestamp_without_seconds_is_reported_and_staged_as_null(spark, landed):
    dates = ["2024-03-01T10:30Z", "2024-03-01T10:30:00Z"]
    data_dir = landed(
        make_payload("carts", [dict(date=date, products=[{}]) for date in dates])
    )
    assert (
        collect_sorted_values(audits.staging_cast_errors(spark, data_dir), "raw_value")
        == dates[:1]
    )
    staged_df = jobs.stage_carts(spark, data_dir)
    assert collect_sorted_values(staged_df, "date") == [
        None,
        datetime(2024, 3, 1, 10, 30),
    ]


def test_archive_keeps_nested_carts_and_skips_malformed_load(spark, landed, tmp_path):
    data_dir = landed(
        make_payload("carts", [*CARTS, {"id": 9, "products": []}]),
        make_payload(
            "products", [{"id": 1, "rating": {}}, {"id": 2, "rating": {"count": "3"}}]
        ),
        make_payload("carts", CARTS, at=2),
        make_payload("users", "[", at=2),
    )
    archived_df = jobs.snapshot_archive(spark, data_dir, str(tmp_path))
    carts_df = archived_df.filter("table_name = 'cart_snapshots'")
    assert collect_sorted_values(carts_df, "id", "date", "products") == [
        (None, None, None),
        ("1", "2024-02-30", [(7, None), (None, None)]),
        *[(cart_id, None, None) for cart_id in "678"],
        ("9", None, []),
    ]
    assert collect_sorted_values(
        archived_df.filter("table_name LIKE 'product%'"), "rating"
    ) == [None, (None, 3)]
    rejected_df = (
        Store(spark, str(tmp_path)).read(QUARANTINE).filter(f"load_ts = '{load(1)}'")
    )
    assert set(collect_sorted_values(rejected_df, "record_no")) == set(
        range(len(CARTS))
    )
