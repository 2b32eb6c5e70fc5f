"""Test failure handling, logging, repairs and audits for a warehouse that persists across runs.

All user records and passwords are synthetic test data.
"""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwright import audits, jobs, streaming
from starwright.cli import main
from starwright.plans.feeds import SnapshotFeed, build_archive_feed, build_response_feed
from starwright.plans.loader import Loader
from starwright.plans.merge import LOADED_TABLES
from starwright.plans.rules import LoadRules
from starwright.schema import (
    DIM_CUSTOMER,
    QUARANTINE,
    RECORD_SNAPSHOTS,
    RUN_LOG,
    STEP_LOG,
    USER_SNAPSHOTS,
)
from starwright.session import JobPool
from starwright.sources import store as store_module
from starwright.sources.store import Store
from starwright.sources.tables import read_table
from tests.samples import (
    make_cart,
    load,
    make_payload,
    make_product,
    make_user,
    make_customer_version,
)
from tests.support import assert_same_rows, collect_sorted_values, write_tables


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def inputs(spark, tmp_path):
    return lambda **tables: write_tables(tmp_path / uuid.uuid4().hex, **tables)


@pytest.mark.parametrize("loads_per_pass", [1, 16])
def test_failure_is_logged_against_failing_load_and_step(
    spark, inputs, root, loads_per_pass
):
    data_dir = inputs(
        user_snapshots=[make_user(load_no, at=load_no) for load_no in (1, 2, 3, 4)]
    )
    users_df = read_table(spark, data_dir, USER_SNAPSHOTS)
    failing_df = users_df.withColumn(
        "email", F.expr("if(id = 3, raise_error('made up'), email)")
    )
    loader = Loader(Store(spark, root), [DIM_CUSTOMER], loads_per_pass=loads_per_pass)
    with pytest.raises(Exception, match="made up"):
        loader.run(SnapshotFeed({USER_SNAPSHOTS: failing_df}))

    store = Store(spark, root)
    expected_statuses = [
        (load(1), "applied"),
        (load(2), "applied"),
        (load(3), "failed"),
    ]
    assert (
        collect_sorted_values(store.read(RUN_LOG), "load_ts", "status")
        == expected_statuses
    )
    assert collect_sorted_values(
        store.read(DIM_CUSTOMER), "customer_sk", "customer_id"
    ) == [(1, "1"), (2, "2")]
    failed_steps_df = store.read(STEP_LOG).filter(
        "error LIKE '%made up%' AND started_at <= finished_at"
    )
    assert collect_sorted_values(failed_steps_df, "load_ts", "step", "status") == [
        (load(3), "dim_customer", "failed")
    ]

    main(
        ["refuse", root, "--load", load(3).isoformat(), "--reason", "cannot be mended"]
    )
    assert collect_sorted_values(
        jobs.scd2_customer(spark, data_dir, root), "customer_id"
    ) == ["1", "2", "4"]


def test_late_rows_are_reported_once_and_logs_are_compacted(
    spark, inputs, root, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    users = [
        make_user(user_id, at=load_no)
        for load_no in range(1, 51)
        for user_id in (1, None)
    ]
    for late_rows in ([], [make_user(2, at=7)], [make_user(2, at=7)]):
        customers_df = jobs.scd2_customer(
            spark, inputs(user_snapshots=users + late_rows), root
        )
    store = Store(spark, root)
    assert collect_sorted_values(customers_df, "customer_id") == ["1"]
    late_rows_log_df = store.read(RUN_LOG).filter("status = 'late_rows'")
    assert collect_sorted_values(late_rows_log_df, "load_ts", "detail") == [
        (load(7), "1 in user_snapshots")
    ]
    for table in (RUN_LOG, STEP_LOG, QUARANTINE):
        assert store.read(table).count() >= 50
        assert (
            len({path.rpartition("/")[0] for path in store.read(table).inputFiles()})
            <= 3
        )


def test_total_items_int32_overflow_is_quarantined(spark, inputs, root):
    carts = [make_cart(5, (1, 2**31 - 1), (1, 1)), make_cart(6, (1, 1))]
    data_dir = inputs(product_snapshots=[make_product("1")], cart_snapshots=carts)
    headers_df = jobs.fact_cart_load(spark, data_dir, root)
    assert collect_sorted_values(headers_df, "cart_id", "total_items") == [
        ("5", None),
        ("6", 1),
    ]
    (quarantined_row,) = Store(spark, root).read(QUARANTINE).collect()
    assert quarantined_row.reason == "total_items_overflow"
    assert json.loads(quarantined_row.content) == dict(cart_id="5", total_items=2**31)


def test_repairs_audits_and_streams_read_current_warehouse_state(spark, inputs, root):
    data_dir = inputs(
        dim_customer=[make_customer_version(1, "9", load(-5))],
        product_snapshots=[make_product("1")],
        user_snapshots=[make_user(1), make_user(9, at=2)],
        cart_snapshots=[make_cart(5, (1, 1), user_id=9)],
    )
    jobs.warehouse_initial_load(spark, data_dir, root)
    repaired_df = jobs.late_customer_repair(spark, data_dir, root)
    assert collect_sorted_values(repaired_df, "cart_id", "customer_sk", "repaired") == [
        ("5", 2, True)
    ]
    assert streaming.stream_new_carts(spark, data_dir, root).isEmpty()
    assert audits.late_cart_report(spark, data_dir, root).isEmpty()
    assert collect_sorted_values(
        audits.absent_members(spark, data_dir, root), "member_id"
    ) == ["1"]
    assert (
        audits.category_list_reconciliation(spark, data_dir, root).first().in_warehouse
    )


def test_surrogate_keys_of_deleted_rows_are_not_reused(spark, inputs, root):
    toys_category = dict(category_sk=1, category_name="toys", created_at=load(0))
    data_dir = inputs(
        dim_category=[
            toys_category,
            toys_category | dict(category_sk=2, category_name="Toys"),
        ],
        fact_cart_item=[
            dict(cart_item_sk=n, cart_sk=1, created_at=load(n - 5)) for n in (1, 2)
        ],
        product_snapshots=[make_product("1")],
        cart_snapshots=[make_cart(5, (1, 1))],
    )
    assert collect_sorted_values(
        jobs.fact_item_dedup(spark, data_dir, root), "cart_item_sk"
    ) == [1]
    jobs.duplicate_category_merge(spark, data_dir, root)
    assert collect_sorted_values(
        jobs.fact_cart_item_load(spark, data_dir, root), "cart_item_sk"
    ) == [3]
    assert collect_sorted_values(
        jobs.duplicate_category_merge(spark, data_dir, root), "category_sk"
    ) == [3]


def test_excluded_passwords_are_not_persisted_and_rule_changes_are_rejected(
    spark, inputs, root
):
    record = {name: value for name, value in make_user(1).items() if name != "load_ts"}
    data_dir = inputs(
        dim_customer=[
            make_customer_version(1, "1", load(0), password="dummy", data_hash="old")
        ],
        api_payloads=[
            make_payload(
                "users", [record, record | dict(id=None), record | dict(id="12b")]
            ),
            make_payload("accounts", [record]),
            make_payload("users", json.dumps([record])[:-5], at=2),
        ],
    )
    jobs.warehouse_refresh(spark, data_dir, root, LoadRules(keep_passwords=False))
    store = Store(spark, root)
    assert (store.read(QUARANTINE).count(), store.read(DIM_CUSTOMER).count()) == (4, 2)
    for path in Path(root).rglob("*.parquet"):
        assert "dummy" not in str(pq.ParquetFile(path).read().to_pylist())
    with pytest.raises(ValueError, match="keep_passwords"):
        jobs.warehouse_refresh(spark, data_dir, root)


def test_archive_is_auditable_and_loads_same_rows_as_raw_responses(
    spark, rough_dir, root
):
    archived_df = jobs.snapshot_archive(spark, rough_dir, root)
    assert_same_rows(jobs.snapshot_archive(spark, rough_dir, root), archived_df)
    assert not audits.snapshot_key_conflicts(spark, root).isEmpty()

    def load_tables(feed) -> list:
        store = Store(spark).create(LOADED_TABLES, adopt_from=rough_dir)
        Loader(store).run(feed)
        return [
            store.read(table).drop("cart_item_sk", "line_no") for table in LOADED_TABLES
        ]

    feeds = (
        build_archive_feed(spark, root, RECORD_SNAPSHOTS),
        build_response_feed(spark, rough_dir),
    )
    with JobPool(spark) as pool:
        for from_archive_df, from_responses_df in zip(*pool.map(load_tables, feeds)):
            assert_same_rows(from_archive_df, from_responses_df)
