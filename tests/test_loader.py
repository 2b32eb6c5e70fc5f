from __future__ import annotations

import json
import logging
from datetime import date, timedelta

import pytest

from starwright import jobs
from starwright.plans import checks
from starwright.plans.feeds import build_archive_feed
from starwright.plans.loader import IntegrityError, Loader, LoadOrderError
from starwright.plans.merge import LOADED_TABLES
from starwright.plans.rules import DEFAULT_RULES, PRODUCT_ATTRIBUTES, LoadRules
from starwright.reports import star_join
from starwright.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    QUARANTINE,
    RECORD_SNAPSHOTS,
    RUN_LOG,
    STG_CARTS,
    ITEMS_WITH_LINEAGE,
    USER_SNAPSHOTS,
)
from starwright.sources.store import Store
from tests.row_by_row import RowByRowWarehouse
from tests.samples import (
    make_cart,
    load,
    make_product,
    make_user,
    make_customer_version,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
    write_tables,
)

CORRECTED_RULES = LoadRules(
    PRODUCT_ATTRIBUTES, null_safe_customers=True, new_carts_only=True
)


class RecordingStore(Store):
    """Store that records the snapshot visible to a new reader after each completed load."""

    def __init__(self, spark):
        super().__init__(spark)
        self.seen = []

    def publish(self, edits, **marks):
        super().publish(edits, **marks)
        if "loads" in marks:
            self.seen.append(Store(self.spark, self.root))


@pytest.mark.parametrize(
    "rules, loads_per_pass", [(DEFAULT_RULES, 5), (CORRECTED_RULES, 3)]
)
def test_published_tables_match_row_by_row_reference_after_each_load(
    spark, rough_tables, rough_dir, rules, loads_per_pass
):
    store = RecordingStore(spark).create(LOADED_TABLES, adopt_from=rough_dir)
    feed = build_archive_feed(spark, rough_dir, RECORD_SNAPSHOTS)
    Loader(store, rules=rules, loads_per_pass=loads_per_pass).run(feed)

    expected = RowByRowWarehouse(rough_tables, rules)
    for load_ts, reader in zip(feed.loads(), store.seen, strict=True):
        expected.apply(rough_tables, load_ts)
        for table in LOADED_TABLES:
            assert_same_rows(reader.read(table), expected.tables[table.name])
            assert reader.row_count(table) == len(expected.tables[table.name])


class TestTwoLoadsWorkedOutByHand:
    @pytest.fixture(scope="class")
    @staticmethod
    def store(spark, tmp_path_factory) -> Store:
        base_dir = tmp_path_factory.mktemp("two-loads")
        name_without_surname = dict(firstname="bo", lastname=None)
        updated_address = make_user(2)["address"] | dict(zipcode="00009")
        data_dir = write_tables(
            base_dir / "in",
            product_snapshots=[
                make_product("1", price=900.0),
                make_product("2", title="Pen", price=2.5, category="office"),
                make_product("3", title="Mug", price=8.0, category=" kitchen "),
                make_product("1", at=2, price=900.0, description="leather"),
                make_product("2", at=2, title="Pen", price=3.0, category="Office"),
                make_product("4", at=2, title="Hat", price=12.0, category="hats"),
                make_product("5", at=2, category=None),
                make_product(None, at=2),
            ],
            user_snapshots=[
                make_user(1),
                make_user(2, name=name_without_surname),
                make_user(3, phone=None),
                make_user(1, at=2, email="new@example.com"),
                make_user(2, at=2, name=name_without_surname, address=updated_address),
                make_user(3, at=2),
                make_user(4, at=2, phone="1"),
                make_user(4, at=2, phone="2"),
            ],
            cart_snapshots=[
                make_cart(10, (1, 1), (2, 4), date="2024-02-28T23:30:00-05:00"),
                make_cart(11, (3, 2), (77, 1), user_id=99),
                make_cart(12),
                make_cart(14, (77, 3)),
                make_cart(10, (1, 1), (2, 4), at=2, date="2024-02-28T23:30:00-05:00"),
                make_cart(15, (2, 2), (3, 1), at=2, date="2024-03-01"),
            ],
        )
        jobs.warehouse_initial_load(spark, data_dir, str(base_dir / "warehouse"))
        return Store(spark, str(base_dir / "warehouse"))

    def test_categories_are_derived_from_products(self, store):
        categories = collect_sorted_values(
            store.read(DIM_CATEGORY), "category_sk", "category_name"
        )
        assert categories == [(1, "bags"), (2, "kitchen"), (3, "office"), (4, "hats")]

    def test_product_is_updated_only_when_tracked_columns_change(self, store):
        columns = (
            "product_sk",
            "price",
            "description",
            "category_sk",
            "created_at",
            "updated_at",
        )
        assert collect_sorted_values(store.read(DIM_PRODUCT), *columns) == [
            (1, 900, "canvas", 1, load(1), load(1)),
            (2, 3, "canvas", 3, load(1), load(2)),
            (3, 8, "canvas", 2, load(1), load(1)),
            (4, 12, "canvas", 4, load(2), load(2)),
        ]

    def test_integer_price_is_hashed_without_decimals(self, store):
        product_df = store.read(DIM_PRODUCT).filter("product_id = '1'")
        assert collect_sorted_values(product_df, "data_hash") == [
            "67a6351e32abfbb72da207152696c5e1"
        ]

    def test_zipcode_change_or_null_hash_creates_no_scd2_version(self, store):
        columns = ("customer_sk", "customer_id", "full_name", "start_date", "end_date")
        assert collect_sorted_values(store.read(DIM_CUSTOMER), *columns) == [
            (1, "1", "ada lee", load(1), load(2)),
            (2, "2", "bo ", load(1), None),
            (3, "3", "ada lee", load(1), None),
            (4, "1", "ada lee", load(2), None),
        ]
        addresses = set(collect_sorted_values(store.read(DIM_CUSTOMER), "full_address"))
        assert addresses == {"7, main st, elm, Atlanta, USA"}

    def test_cart_headers_retain_original_totals_and_customer_version(self, store):
        assert collect_sorted_values(store.read(FACT_CART), *FACT_CART.columns) == [
            (1, "10", 1, date(2024, 2, 28), 5, 910),
            (2, "11", None, date(2024, 2, 29), 2, 16),
            (3, "15", 4, date(2024, 3, 1), 2, 6),
        ]

    def test_all_line_items_are_appended_at_dimension_price(self, store):
        assert collect_sorted_values(
            store.read(ITEMS_WITH_LINEAGE), "cart_item_sk", "cart_sk", "total"
        ) == [
            *[(1, 1, 900), (2, 1, 10), (3, 2, 16), (4, 2, None), (5, None, None)],
            *[(6, 1, 900), (7, 1, 12), (8, 3, 6), (9, 3, 8)],
        ]

    def test_staging_contains_only_latest_load(self, store):
        assert (
            collect_sorted_values(store.read(STG_CARTS), "created_at") == [load(2)] * 4
        )

    def test_invalid_records_are_quarantined_with_content(self, store):
        quarantined_rows = collect_sorted_values(
            store.read(QUARANTINE), "endpoint", "reason", "content"
        )
        assert [
            (*row[:2], json.loads(row[2]).get("id")) for row in quarantined_rows
        ] == [
            ("products", "null_category", "5"),
            ("products", "null_id", None),
            ("users", "conflict", 4),
            ("users", "conflict", 4),
        ]

    def test_reports_read_from_store(self, spark, store):
        totals = collect_sorted_values(
            star_join(spark, store.root).filter("cart_id = '15'"), "title", "total"
        )
        assert totals == [("Mug", 8), ("Pen", 6)]


def load_users(
    spark, base_dir, users, existing_customers=(), rules=DEFAULT_RULES
) -> Store:
    """Load ``users`` into the warehouse under ``base_dir`` and return a newly opened ``Store``."""
    data_dir = write_tables(
        base_dir / f"in-{len(list(base_dir.iterdir()))}",
        user_snapshots=users,
        dim_customer=existing_customers,
    )
    store = Store(spark, str(base_dir / "warehouse")).create(
        [DIM_CUSTOMER], adopt_from=data_dir
    )
    Loader(store, [DIM_CUSTOMER], rules).run(
        build_archive_feed(spark, data_dir, [USER_SNAPSHOTS])
    )
    return Store(spark, store.root)


def test_completed_load_is_skipped_and_out_of_order_load_raises(
    spark, tmp_path, caplog
):
    users = [make_user(1), make_user(1, at=3, phone="2")]
    with caplog.at_level(logging.INFO, "starwright"):
        initial_rows = collect_rows(
            load_users(spark, tmp_path, users).read(DIM_CUSTOMER)
        )
    assert f"Load {load(3)} started" in caplog.text
    assert f"Load {load(3)} finished: applied" in caplog.text
    assert_same_rows(
        load_users(spark, tmp_path, users).read(DIM_CUSTOMER), initial_rows
    )

    with pytest.raises(LoadOrderError):
        load_users(spark, tmp_path, [*users, make_user(1, at=2, phone="9")])
    store = Store(spark, str(tmp_path / "warehouse"))
    assert_same_rows(store.read(DIM_CUSTOMER), initial_rows)
    load_statuses = collect_sorted_values(store.read(RUN_LOG), "load_ts", "status")
    assert load_statuses == [
        (load(1), "applied"),
        (load(2), "failed"),
        (load(3), "applied"),
    ]


def test_unique_key_violation_fails_load_but_publishes_earlier_loads(spark, tmp_path):
    conflicting_version = make_customer_version(7, "2", start=load(2), data_hash="old")
    with pytest.raises(IntegrityError, match="dim_customer breaks its unique key"):
        load_users(
            spark,
            tmp_path,
            [make_user(1), make_user(2, at=2), make_user(3, at=3)],
            [conflicting_version],
        )
    store = Store(spark, str(tmp_path / "warehouse"))
    versions = collect_sorted_values(
        store.read(DIM_CUSTOMER), "customer_sk", "customer_id", "is_current"
    )
    assert versions == [(7, "2", True), (8, "1", True)]
    assert collect_sorted_values(store.read(RUN_LOG), "load_ts", "status")[-1] == (
        load(2),
        "failed",
    )

    Loader(store, [DIM_CUSTOMER]).refuse(load(2), "clashes with a stored version")
    store = load_users(
        spark, tmp_path, [make_user(1), make_user(2, at=2), make_user(3, at=3)]
    )
    assert collect_sorted_values(
        store.read(DIM_CUSTOMER), "customer_sk", "customer_id"
    )[-1] == (9, "3")


def test_load_order_is_preserved_for_subsecond_timestamps(spark, tmp_path):
    timestamps = [load(1) + timedelta(microseconds=n) for n in (0, 5, 500_000, 550_000)]
    users = [
        make_user(1, phone=str(n), load_ts=load_ts)
        for n, load_ts in enumerate(timestamps)
    ]
    versions_df = load_users(spark, tmp_path, [make_user(1, at=0), *users]).read(
        DIM_CUSTOMER
    )
    validity_periods = collect_sorted_values(versions_df, "start_date", "end_date")
    assert validity_periods[1:] == list(zip(timestamps, [*timestamps[1:], None]))


def test_passwords_can_be_excluded(spark, tmp_path):
    rules = LoadRules(keep_passwords=False, address_suffix="Nowhere")
    users = [
        make_user(1),
        make_user(1, at=2, password="other dummy"),
        make_user(1, at=3, phone="2"),
    ]
    versions_df = load_users(spark, tmp_path, users, rules=rules).read(DIM_CUSTOMER)
    assert collect_sorted_values(
        versions_df, "start_date", "password", "full_address"
    ) == [
        (load(1), None, "7, main st, elm, Nowhere"),
        (load(3), None, "7, main st, elm, Nowhere"),
    ]


def test_new_surrogate_key_does_not_collide_with_orphaned_foreign_key(spark, tmp_path):
    audit_timestamps = dict(created_at=load(0), updated_at=load(0))
    orphan_product = (
        dict(product_sk=1, product_id="9", category_sk=1) | audit_timestamps
    )
    data_dir = write_tables(
        tmp_path, dim_product=[orphan_product], product_snapshots=[make_product("1")]
    )
    products_df = jobs.scd1_product(spark, data_dir)
    assert collect_sorted_values(products_df, "product_id", "category_name") == [
        ("1", "bags"),
        ("9", None),
    ]


def test_loader_rejects_missing_parent_tables_and_changed_table_set(spark, tmp_path):
    with pytest.raises(ValueError, match="parents"):
        Loader(Store(spark), [DIM_PRODUCT])
    with pytest.raises(ValueError, match="dim_customer"):
        Loader(load_users(spark, tmp_path, [make_user(1)]), [DIM_CATEGORY])


def test_detects_each_constraint_violation_type_in_changed_rows_only(spark):
    changes_df = spark.sql("""SELECT *, true AS is_new FROM VALUES
               (11L, 'a', 1L, 1), (12L, NULL, NULL, 1), (13L, NULL, 1L, 1),
               (13L, 'b', 1L, 2), (10L, 'c', 1L, 2),
               (14L, 'stored', 1L, 3), (15L, 'a', 1L, 3),
               (16L, 'd', 2L, 4)
           AS t(cart_sk, cart_id, customer_sk, load_ts)""")
    existing_df = spark.sql(
        "SELECT explode(array('stored', 'twice', 'twice')) AS cart_id"
    )
    parent_dfs = {DIM_CUSTOMER: spark.sql("SELECT 1L AS customer_sk")}
    violations_df = checks.find_constraint_violations(
        FACT_CART, changes_df, existing_df, parent_dfs, last_key=10
    )
    assert collect_sorted_values(
        violations_df.groupBy("load_ts", "rule").count(), "load_ts", "rule", "count"
    ) == [
        (2, "primary key", 2),
        (3, "unique key", 2),
        (4, "foreign key customer_sk", 1),
    ]
