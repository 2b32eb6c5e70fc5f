"""Test audits and reports against manually computed results for a small synthetic shop dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from starwright import schema
from starwright.cli import COMMANDS
from starwright.session import JobPool
from tests.samples import (
    calendar_day,
    make_cart,
    load,
    make_notice,
    make_payload,
    make_product,
    make_user,
    make_customer_version,
)
from tests.support import collect_sorted_values, write_tables

DEC_31 = date(2023, 12, 31)
JAN_1 = date(2024, 1, 1)
JAN_6 = date(2024, 1, 6)
FEB_1 = date(2024, 2, 1)
EARLY = datetime(2023, 12, 1)
MOVED = datetime(2024, 1, 6, 12)
LATE = datetime(2024, 2, 1)


def rows(
    table: schema.Table, columns: str, *values: tuple, **common_fields
) -> list[dict]:
    def cast_field(name: str, value):
        is_decimal = value is not None and table.columns[name].startswith("decimal")
        return name, Decimal(value) if is_decimal else value

    return [
        dict(map(cast_field, columns.split(), row), **common_fields) for row in values
    ]


SHOP = dict(
    dim_date=list(map(calendar_day, (JAN_1, JAN_6, FEB_1))),
    dim_category=[dict(category_sk=1, category_name="Toys", created_at=EARLY)],
    dim_customer=[
        make_customer_version(
            1, "1", EARLY, MOVED, email="a", password="dummy", geolocation="1.5, -2.5"
        ),
        make_customer_version(
            2,
            "1",
            MOVED,
            email=None,
            password="other",
            geolocation="40,50",
            data_hash="old",
        ),
        make_customer_version(3, "2", EARLY, LATE, email="b", geolocation="91, 0"),
        make_customer_version(4, "03", LATE),
    ],
    dim_product=rows(
        schema.DIM_PRODUCT,
        "product_sk product_id price category_sk",
        *[(1, "1", 10, 1), (2, "2", None, 1), (3, "8", 1, 9), (4, "9", 1, None)],
        created_at=EARLY,
        updated_at=EARLY,
    ),
    fact_cart=rows(
        schema.FACT_CART,
        "cart_sk cart_id customer_sk cart_date total_items total_value",
        (1, "1", 1, DEC_31, 5, 40),
        (2, "2", 1, JAN_6, 3, 15),
        (3, "3", 3, JAN_6, 2, 5),
        (4, "4", 9, FEB_1, None, None),
    ),
    fact_cart_item=rows(
        schema.FACT_CART_ITEM,
        "cart_item_sk cart_sk product_sk quantity price total created_at",
        (1, 1, 1, 5, 8, 40, EARLY),
        (2, 1, 1, 4, 10, 40, LATE),
        (3, 2, 2, 3, 5, 15, MOVED),
        (4, 3, 3, 1, 5, 5, MOVED),
        (5, 7, 7, None, None, None, MOVED),
    ),
    product_snapshots=[
        *[
            make_product("1", category=" toys"),
            make_product("2", category="TOYS"),
            make_product("3", title=" "),
        ],
        *[
            make_product("1", at=2, category=" toys", price=12.0, rating=None),
            make_product("3", at=2),
        ],
        *[make_product("3", at=2, title=None), make_product("4", at=2)],
    ],
    user_snapshots=[make_user(1), make_user(3, at=2)],
    cart_snapshots=[
        make_cart(1, (1, 1), date="2023-12-31"),
        make_cart(
            10, (1, 1), (4, 2), (4, 2), user_id=3, date="2024-02-29T23:00:00-05:00"
        ),
        make_cart(10, (4, 2), (1, 3), at=2, user_id=2),
        make_cart(11, at=2, user_id=None, date="2024-02-22"),
        make_cart(12, at=2, user_id=None, date="soon"),
    ],
    category_snapshots=[
        dict(category_name=name, load_ts=load(1)) for name in ("Toys", "", None)
    ],
    load_notices=[
        *[
            make_notice(1, False),
            make_notice(1, True, hours=13),
            make_notice(2, True, hours=12),
        ],
        *[
            make_notice(2, True, hours=30),
            make_notice(3.5, True),
            make_notice(4, False),
        ],
    ],
    api_payloads=[
        make_payload("categories", ["b", None, "b"]),
        make_payload("categories", '["cut'),
        make_payload(
            "users",
            [{"id": "7", "name": {"firstname": " Al"}, "address": {"zipcode": 123}}],
        ),
        make_payload(
            "users", [{"name": "flat", "address": {"geolocation": {"lat": "1.5"}}}, 3]
        ),
        make_payload("users", [{"id": "12b"}, {"id": 8, "address": {"number": ""}}]),
    ],
)

# Maps each job to (selected columns, optional filter condition, expected rows in sorted order).
EXPECTED = {
    "warehouse_restart": (
        "table_name phase row_count amount",
        "table_name IN ('dim_customer', 'fact_cart')",
        [
            *[("dim_customer", phase, 6, None) for phase in ("rerun", "resumed")],
            ("dim_customer", "stopped", 5, None),
            *[("fact_cart", phase, 5, 70) for phase in ("rerun", "resumed", "stopped")],
        ],
    ),
    "calendar_of_cart_days": (
        "date_id is_weekend is_new",
        [
            (DEC_31, True, True),
            (JAN_1, False, False),
            (JAN_6, True, False),
            (FEB_1, False, False),
        ],
    ),
    "json_list_scan": ("record_no category_name", [(0, "b"), (1, None), (2, "b")]),
    "stage_users": (
        "id name_first address_zipcode address_geolocation_lat created_at",
        [(None, None, None, "1.5", load(1)), (7, " Al", "123", None, load(1))],
    ),
    "snapshot_orphans": (
        "load_ts entity missing_id mentions in_warehouse arrives_at",
        [
            (load(1), "product", "4", 2, False, load(2)),
            (load(1), "user", "3", 1, False, load(2)),
            (load(2), "user", "2", 1, True, None),
        ],
    ),
    "category_list_reconciliation": (
        "category_key listed products spellings in_warehouse",
        f"load_ts = '{load(1)}'",
        [
            ("", True, 0, 0, False),
            ("bags", False, 1, 1, False),
            ("toys", True, 2, 2, True),
        ],
    ),
    "absent_members": (
        "entity member_id last_seen loads_missed",
        [
            *[("customer", "03", None, 2), ("customer", "1", load(1), 1)],
            *[
                ("product", "2", load(1), 1),
                ("product", "8", None, 2),
                ("product", "9", None, 2),
            ],
        ],
    ),
    "snapshot_column_profile": (
        "field load_ts row_count null_count distinct_count blank_count max_length",
        "field IN ('title', 'rating.rate')",
        [
            ("rating.rate", load(1), 3, 0, 1, None, None),
            ("rating.rate", load(2), 4, 1, 1, None, None),
            ("title", load(1), 3, 0, 2, 1, 3),
            ("title", load(2), 4, 1, 1, 0, 3),
        ],
    ),
    "late_cart_report": (
        "load_ts delay_band carts max_delay_days",
        [
            (load(1), "on_time", 1, 1),
            (load(2), "month", 1, 8),
            (load(2), "undated", 1, None),
        ],
    ),
    "product_snapshot_diff": (
        "product_id change changed_fields old_price new_price",
        [
            ("1", "update", "price,rating.count,rating.rate", 10, 12),
            ("2", "delete", None, 10, None),
            ("4", "insert", None, None, 10),
        ],
    ),
    "cart_revisions": (
        "cart_id load_ts previous_load_ts user_changed lines_added lines_removed",
        [(10, load(2), load(1), True, 1, 2)],
    ),
    "foreign_key_violations": (
        "table_name column_name row_sk missing_sk",
        [
            *[("dim_product", "category_sk", 3, 9), ("fact_cart", "customer_sk", 4, 9)],
            *[
                ("fact_cart_item", "cart_sk", 5, 7),
                ("fact_cart_item", "product_sk", 5, 7),
            ],
        ],
    ),
    "header_line_reconciliation": (
        "cart_sk line_count loads line_items line_value status",
        [
            (1, 2, 2, 9, 80, "reappended"),
            (3, 1, 1, 1, 5, "mismatch"),
            (4, 0, 0, 0, 0, "no_items"),
        ],
    ),
    "scd2_product_history": (
        "product_id version_no price valid_from valid_to is_current",
        [
            *[("1", 1, 10, load(1), load(2), False), ("1", 2, 12, load(2), None, True)],
            *[("2", 1, 10, load(1), None, True), ("3", 1, 10, load(1), None, True)],
            ("4", 1, 10, load(2), None, True),
        ],
    ),
    "customer_change_log": (
        "customer_id changed_at attribute old_value new_value",
        [
            ("1", MOVED, "email", "a", None),
            ("1", MOVED, "geolocation", "1.5, -2.5", "40,50"),
            ("1", MOVED, "password", None, None),
        ],
    ),
    "customers_as_of": (
        "as_of customer_sk",
        [(JAN_1, 1), (JAN_1, 3), (FEB_1, 2), (FEB_1, 4)],
    ),
    "cart_customer_as_of": (
        "cart_sk loaded_sk as_of_sk rebound",
        [(1, 1, 1, False), (2, 1, 2, True), (3, 3, 3, False), (4, 9, None, False)],
    ),
    "category_revenue_rollup": (
        "level category_name year month line_count cart_count units revenue",
        "level != 'year'",
        [
            ("all", None, None, None, 5, 4, 13, 100),
            ("category", None, None, None, 2, 2, 1, 5),
            ("category", "Toys", None, None, 3, 2, 12, 95),
            *[
                ("month", None, None, None, 1, 1, 0, 0),
                ("month", None, 2024, 1, 1, 1, 1, 5),
            ],
            *[
                ("month", "Toys", 2023, 12, 2, 1, 9, 80),
                ("month", "Toys", 2024, 1, 1, 1, 3, 15),
            ],
        ],
    ),
    "daily_sales": (
        "date_id carts units revenue revenue_7d revenue_ytd",
        [(JAN_1, 0, 0, 0, 40, 0), (JAN_6, 2, 5, 20, 60, 20), (FEB_1, 1, 0, 0, 0, 20)],
    ),
    "weekend_sales": (
        "is_weekend days carts customers revenue carts_per_day avg_cart_value",
        [(False, 2, 1, 0, 0, 0.5, None), (True, 1, 2, 2, 20, 2, 10)],
    ),
    "sales_by_location": (
        "lat_cell long_cell carts_then revenue_then carts_now revenue_now",
        [(None, None, 1, 5, 1, 5), (1, -3, 2, 55, 0, 0), (40, 50, 0, 0, 2, 55)],
    ),
    "top_products_per_category": (
        "cart_month category_sk sales_rank product_sk units revenue",
        [
            (date(2023, 12, 1), 1, 1, 1, 9, 80),
            (JAN_1, 1, 1, 2, 3, 15),
            (JAN_1, 9, 1, 3, 1, 5),
        ],
    ),
    "product_abc_classes": (
        "product_sk revenue cumulative_share abc_class",
        [(1, 80, 0.8, "A"), (2, 15, 0.95, "B"), (3, 5, 1, "C"), (4, 0, None, "none")],
    ),
    "price_variance": (
        "product_sk min_price max_price price_count units booked_value variance",
        [(1, 8, 10, 2, 9, 80, 10), (2, 5, 5, 1, 3, 15, None), (3, 5, 5, 1, 1, 5, -4)],
    ),
    "cohort_retention": (
        "cohort_month months_since cohort_size retention revenue",
        [
            (date(2023, 12, 1), 0, 1, 1, 40),
            (date(2023, 12, 1), 1, 1, 1, 15),
            (JAN_1, 0, 1, 1, 5),
        ],
    ),
    "load_schedule_audit": (
        "load_ts on_schedule status products",
        [
            *[
                (load(1), True, "late", 3),
                (load(2), True, "ok", 4),
                (load(3), True, "missed", 0),
            ],
            *[(load(3.5), False, "empty", 0), (load(4), True, "incomplete", 0)],
        ],
    ),
    "source_warehouse_reconciliation": (
        "entity record_id issue stale_fields",
        [
            ("cart", "10", "stale", "customer_id"),
            ("cart", "11", "missing", None),
            ("cart", "12", "missing", None),
        ],
    ),
    "star_schema_export": (
        "cart_sk date_sk year week customer_id valid_to cart_total line_count",
        [
            (None, 20240101, 2024, 1, None, None, None, None),
            (1, 20231231, 2023, 52, "1", JAN_6, 40, 2),
            (2, 20240106, 2024, 1, "1", JAN_6, 15, 1),
            (3, 20240106, 2024, 1, "2", FEB_1, 5, 1),
            (4, 20240201, 2024, 5, None, None, None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **SHOP)

    def run_job(job: str, columns: str, condition: str = "true") -> list:
        return collect_sorted_values(
            COMMANDS[job](spark, data_dir).filter(condition), *columns.split()
        )

    with JobPool(spark, max_workers=6) as pool:
        yield {
            job: pool.submit(run_job, job, *query_args)
            for job, (*query_args, _) in EXPECTED.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXPECTED[job][-1]
