"""Tests that loads and their control totals scan reused inputs only once."""

from __future__ import annotations

import re
from threading import Lock

import pytest

from starwright import jobs
from starwright.plans import merge
from starwright.plans.feeds import build_archive_feed
from starwright.plans.loader import Loader
from starwright.plans.merge import LOADED_TABLES
from starwright.schema import QUARANTINE, RECORD_SNAPSHOTS, STEP_LOG
from starwright.sources.store import Store
from tests.samples import make_cart, load, make_product, make_user
from tests.support import assert_same_rows, get_physical_plan, write_tables


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory) -> str:
    """Write a large load, then two small ones with nulls, duplicates, conflicts and an empty cart."""
    products = [make_product(str(n)) for n in range(40)]
    products += [make_product("1", at=2, price=5.0)] * 2 + [make_product(None, at=2)]
    products += [make_product("2", at=2, title=title) for title in ("a", None)]
    users = (
        [make_user(n) for n in range(40)]
        + [make_user(1, at=2, phone="2")] * 2
        + [make_user(None, at=2)]
    )
    users += [make_user(2, at=2, phone=phone) for phone in ("3", None)]
    carts = [make_cart(n, (n, 1)) for n in range(40)] + [
        make_cart(50, (1, 2), (None, 1), at=2)
    ] * 2
    carts += [
        make_cart(None, (1, 1), at=2),
        make_cart(51, at=2),
        make_cart(1, (2, None), at=2, user_id=None),
    ]
    tables = dict(
        product_snapshots=products, user_snapshots=users, cart_snapshots=carts
    )
    for rows in tables.values():
        rows += [
            row | dict(load_ts=load(3)) for row in rows if row["load_ts"] == load(2)
        ]
    carts.append(make_cart(52, (1, 3), at=3))
    return write_tables(tmp_path_factory.mktemp("archive"), **tables)


@pytest.fixture(scope="module")
def patched_root(spark, archive_dir) -> str:
    feed = build_archive_feed(spark, archive_dir, RECORD_SNAPSHOTS)
    return Loader(Store(spark)).run(feed, through=load(2)).store.root


def apply_last_load(spark, archive_dir: str, patched_root: str) -> Store:
    store = Store(spark).create(LOADED_TABLES, adopt_from=patched_root)
    store.publish([], loads=Store(spark, patched_root).mark("loads"))
    return (
        Loader(store)
        .run(build_archive_feed(spark, archive_dir, RECORD_SNAPSHOTS))
        .store
    )


@pytest.fixture(scope="module")
def last_load(spark, archive_dir, patched_root) -> tuple[Store, list[str]]:
    """Apply the last load and return the store and the plan of every checkpoint and write."""
    plans = []
    df_class = type(spark.range(0))
    explain_lock = Lock()
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(df):
        with explain_lock:
            plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
        patch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
        return apply_last_load(spark, archive_dir, patched_root), plans


def test_small_load_scans_each_archive_table_once(last_load):
    _, plans = last_load
    for table in RECORD_SNAPSHOTS:
        assert sum(f"{table.name}.parquet" in plan for plan in plans) == 1


def test_fact_lookups_do_not_reapply_dimension_patches(last_load):
    _, plans = last_load
    lookup_plans = [plan for plan in plans if "valid_from" in plan]
    assert len(lookup_plans) == 2 and not any(
        "LeftAnti" in plan for plan in lookup_plans
    )


def test_materialized_load_matches_load_read_in_place(
    spark, archive_dir, patched_root, last_load, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_COPIED_SHARE", 0)
    stores = last_load[0], apply_last_load(spark, archive_dir, patched_root)
    for table in (*LOADED_TABLES, QUARANTINE):
        assert_same_rows(*(store.read(table) for store in stores))
    log_columns = ("step", "status", "rows_in", "rows_out")
    assert_same_rows(*(store.read(STEP_LOG).select(*log_columns) for store in stores))


def test_restart_control_totals_scan_each_item_file_once(spark, archive_dir):
    totals_df = jobs.warehouse_restart(spark, archive_dir)
    counts = {(row.phase, row.table_name): row.row_count for row in totals_df.collect()}
    phases = ("stopped", "resumed", "rerun")
    assert [counts[phase, "fact_cart_item"] for phase in phases] == [46, 53, 53]

    tree, *nodes = get_physical_plan(totals_df).split("\n\n")
    executed_scan_ids = re.findall(
        r"Scan parquet +(\(\d+\))", tree.partition("== Initial Plan ==")[0]
    )
    scans = [
        node
        for node in nodes
        if node.startswith(tuple(executed_scan_ids)) and "/fact_cart_item" in node
    ]
    omitted_path_counts = re.findall(r"\.\.\. (\d+) entries", "".join(scans))
    assert (
        len(scans) + sum(map(int, omitted_path_counts)) == 4
    )  # The stored table plus three loads
