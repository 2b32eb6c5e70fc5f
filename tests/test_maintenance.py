"""Tests for the stored output and idempotency of the maintenance jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwright import audits, jobs
from starwright.audits.snapshots import CONFLICTING_RECORDS
from starwright.audits.warehouse import OFFENDING_KEYS
from starwright.equivalent_sql import get_equivalent_sql
from starwright.jobs import history
from starwright.jobs.exports import STAR_FACT
from starwright.jobs.migration import import_tables
from starwright.jobs.repairs import REMOVED_ITEMS
from starwright.schema import DIM_DATE, FACT_CART_ITEM, USER_SNAPSHOTS, WAREHOUSE_TABLES
from starwright.sources.store import SchemaMismatchError, Store
from starwright.sources.tables import read_table
from tests.samples import calendar_day, load
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def test_date_dimension_is_append_only(spark, tmp_path, root):
    holiday = calendar_day(date(2024, 2, 29)) | dict(is_weekend=True)
    data_dir = write_tables(tmp_path / "in", dim_date=[holiday])

    def insert_dates(**options) -> list[date]:
        calendar_df = jobs.date_dimension(spark, data_dir, root, **options)
        return collect_sorted_values(calendar_df.filter("is_new"), "date_id")

    assert len(insert_dates(start=date(2024, 2, 28), end=date(2024, 3, 3))) == 4
    assert insert_dates(start=date(2024, 3, 2), end=date(2024, 3, 4)) == [
        date(2024, 3, 4)
    ]
    assert insert_dates(start=date(2025, 1, 2), end=date(2025, 1, 1)) == []
    assert collect_sorted_values(
        Store(spark, root).read(DIM_DATE).filter("is_weekend"), "day"
    ) == [2, 3, 29]
    around_leap_day = insert_dates(today=date(2024, 2, 29))
    assert (around_leap_day[0], around_leap_day[-1]) == (
        date(2019, 2, 28),
        date(2029, 2, 28),
    )


def test_calendar_gap_fill_is_idempotent(spark, rough_dir, root):
    assert not jobs.calendar_gap_fill(spark, rough_dir, root).isEmpty()
    assert jobs.calendar_gap_fill(spark, rough_dir, root).isEmpty()


@pytest.mark.parametrize(
    "job, flag",
    [
        (jobs.late_customer_repair, "repaired"),
        (jobs.fact_cart_restate, "restated"),
        (jobs.scd2_interval_repair, "repaired"),
        (jobs.duplicate_category_merge, "moved"),
    ],
)
def test_repair_jobs_are_idempotent(spark, rough_dir, root, job, flag):
    first_run = collect_rows(job(spark, rough_dir, root))
    assert any(row[flag] for row in first_run)
    assert_same_rows(
        job(spark, rough_dir, root), [row | {flag: False} for row in first_run]
    )


def test_repaired_scd2_intervals_pass_audit(spark, rough_dir, root):
    jobs.scd2_interval_repair(spark, rough_dir, root)
    assert audits.scd2_interval_audit(spark, root).isEmpty()


def test_deduplicated_and_removed_items_reconcile_with_input(
    spark, rough_tables, rough_dir, root
):
    jobs.fact_item_dedup(spark, rough_dir, root)
    deduped_df = jobs.fact_item_dedup(spark, rough_dir, root)
    removed_df = Store(spark, root).read(REMOVED_ITEMS).select(*FACT_CART_ITEM.columns)
    assert not removed_df.isEmpty()
    assert_same_rows(deduped_df.union(removed_df), rough_tables["fact_cart_item"])


def test_export_is_idempotent_and_partitioned_by_month(spark, rough_dir, root):
    first_run = collect_rows(jobs.star_fact_export(spark, rough_dir, root))
    assert_same_rows(jobs.star_fact_export(spark, rough_dir, root), first_run)
    partitions = {
        Path(path).parent.name
        for path in Store(spark, root).read(STAR_FACT).inputFiles()
    }
    months = {row["cart_month"] or "__HIVE_DEFAULT_PARTITION__" for row in first_run}
    assert partitions == {f"cart_month={month}" for month in months}


def test_mart_refresh_is_idempotent(spark, rough_dir, root):
    first_run = collect_rows(jobs.sales_mart_refresh(spark, rough_dir, root))
    assert_same_rows(jobs.sales_mart_refresh(spark, rough_dir, root), first_run)


def test_import_matches_source_and_is_idempotent(spark, rough_tables, rough_dir, root):
    for _ in range(2):
        import_tables(Store(spark, root), rough_dir)
    for table in WAREHOUSE_TABLES:
        assert_same_rows(Store(spark, root).read(table), rough_tables[table.name])


def test_import_rejects_schema_mismatch(spark, rough_tables, tmp_path, root):
    data_dir = write_tables(tmp_path / "in", **rough_tables)
    path = f"{data_dir}/fact_cart.parquet"
    pq.write_table(pq.read_table(path).drop_columns("cart_date"), path)
    with pytest.raises(SchemaMismatchError, match="cart_date"):
        import_tables(Store(spark, root), data_dir)
    assert Store(spark, root).read(DIM_DATE).isEmpty()


def test_late_loads_merge_at_start_middle_and_end_of_history(spark, rough_dir):
    store = Store(spark)
    users_df = read_table(spark, rough_dir, USER_SNAPSHOTS)
    before = collect_rows(
        history.build_customer_history(store, users_df, [load(2), load(5)])
    )
    for load_number in (3, 6, 1, 3):
        history.merge_late_load(store, users_df, load(load_number))
    after = collect_rows(store.read(history.CUSTOMER_HISTORY))

    expected = run_sql(rough_dir, get_equivalent_sql("scd2_customer_null_safe"))
    assert_same_rows(
        *([row | dict(customer_sk=0) for row in rows] for rows in (after, expected))
    )
    by_key = {row["customer_sk"]: row for row in after}
    assert len(by_key) == len(after)
    for old_row in before:
        validity_mask = dict(start_date=None, end_date=None, is_current=None)
        assert by_key[old_row["customer_sk"]] | validity_mask == old_row | validity_mask


def test_every_old_customer_key_maps_to_its_merged_version(
    spark, rough_tables, rough_dir, root
):
    merged = collect_rows(
        jobs.customer_history_without_password(spark, rough_dir, root)
    )
    key_map = dict(Store(spark, root).read(history.CUSTOMER_KEY_MAP).collect())
    original = {
        row["customer_sk"]: row
        for row in rough_tables["dim_customer"]
        if row["customer_id"]
    }
    assert key_map.keys() == original.keys()
    assert Counter(key_map.values()) == {
        row["customer_sk"]: row["versions"] for row in merged
    }
    assert len(merged) < len(original)
    assert all(
        original[old_sk]["email"] == original[merged_sk]["email"]
        for old_sk, merged_sk in key_map.items()
    )


def test_unique_key_violations_are_written_with_counts(spark, rough_dir, root):
    audits.unique_key_violations(spark, rough_dir, root)
    violations_df = (
        Store(spark, root).read(OFFENDING_KEYS).filter("table_name = 'dim_category'")
    )
    assert collect_sorted_values(violations_df, "rule", "key", "occurrences") == [
        ("folded_name", '{"category_name":"toys"}', 2)
    ]


def test_all_records_of_conflicting_ids_are_quarantined(spark, rough_dir, root):
    conflicts_df = audits.snapshot_key_conflicts(spark, rough_dir, root).filter(
        "kind = 'conflict'"
    )
    group_keys = ("entity", "load_ts", "record_id")
    quarantined_df = (
        Store(spark, root).read(CONFLICTING_RECORDS).groupBy(*group_keys).count()
    )
    assert (
        collect_sorted_values(quarantined_df, *group_keys, "count")
        == collect_sorted_values(conflicts_df, *group_keys, "records")
        != []
    )
