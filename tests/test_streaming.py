"""Tests that streaming results are independent of batch boundaries, retries and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starwright import audits, jobs, streaming
from starwright.equivalent_sql import get_equivalent_sql
from starwright.plans.merge import LOADED_TABLES
from starwright.schema import (
    API_PAYLOADS,
    CART_SNAPSHOTS,
    DIM_CUSTOMER,
    PRODUCT_SNAPSHOTS,
    USER_SNAPSHOTS,
    WAREHOUSE_TABLES,
)
from starwright.sources.landing import abandon_loads, announce_loads, deliver
from starwright.sources.store import Store
from starwright.sources.tables import read_table, table_path
from starwright.streaming import runner
from tests.row_by_row import RowByRowWarehouse
from tests.samples import load
from tests.support import assert_same_rows, collect_rows, run_sql, collect_sorted_values

ORDERED_BATCH_FILTERS = [f"load_ts <= '{load(2)}'", f"load_ts > '{load(2)}'"]
UNORDERED_BATCH_FILTERS = [f"pmod(hash(*), 3) = {bucket}" for bucket in range(3)]


class IncrementalSource:
    """Test source that copies the warehouse tables and delivers one input table incrementally."""

    def __init__(self, spark, source_dir: str, target_dir: Path, table):
        self._rows = read_table(spark, source_dir, table)
        self._table = table
        self.data_dir = str(target_dir)
        self.root = str(target_dir / "warehouse")
        for warehouse_table in WAREHOUSE_TABLES:
            shutil.copy(table_path(source_dir, warehouse_table), target_dir)

    def deliver(self, condition: str) -> None:
        deliver(self._rows.filter(condition), self.data_dir, self._table)


def crash_after_next_commit(monkeypatch) -> None:
    """Fail the next micro-batch after its rows are committed, forcing Spark to replay it."""
    original_publish = Store.publish

    def publish_and_crash(store, edits, **metadata):
        original_publish(store, edits, **metadata)
        monkeypatch.undo()
        raise OSError("crash made up for the test")

    monkeypatch.setattr(Store, "publish", publish_and_crash)


@pytest.mark.parametrize(
    "job, table, deliveries",
    [
        (
            streaming.stream_latest_products,
            PRODUCT_SNAPSHOTS,
            [*UNORDERED_BATCH_FILTERS, "true"],
        ),
        (streaming.stream_new_carts, CART_SNAPSHOTS, ORDERED_BATCH_FILTERS),
        (streaming.stream_daily_demand, CART_SNAPSHOTS, ORDERED_BATCH_FILTERS),
        (streaming.stream_scd2_customer, USER_SNAPSHOTS, ORDERED_BATCH_FILTERS),
        (streaming.stream_warehouse_refresh, API_PAYLOADS, ORDERED_BATCH_FILTERS),
    ],
)
def test_restarts_and_batch_retries_are_idempotent(
    spark, rough_dir, tmp_path, monkeypatch, job, table, deliveries
):
    source = IncrementalSource(spark, rough_dir, tmp_path, table)
    assert job(spark, source.data_dir, source.root).isEmpty()
    for batch_index, condition in enumerate(deliveries):
        source.deliver(condition)
        if batch_index == 1:
            crash_after_next_commit(monkeypatch)
            with pytest.raises(StreamingQueryException, match="made up"):
                job(spark, source.data_dir, source.root)
        result_df = job(spark, source.data_dir, source.root)
    assert_same_rows(result_df, run_sql(rough_dir, get_equivalent_sql(job.__name__)))


def test_responses_are_staged_exactly_once_and_rejects_are_retained(
    spark, rough_dir, tmp_path
):
    source = IncrementalSource(spark, rough_dir, tmp_path, API_PAYLOADS)
    assert streaming.stream_stage_carts(spark, source.data_dir, source.root).isEmpty()
    for condition in [*UNORDERED_BATCH_FILTERS, "false"]:
        source.deliver(condition)
        cart_lines_df = streaming.stream_stage_carts(
            spark, source.data_dir, source.root
        )
    assert_same_rows(
        cart_lines_df, run_sql(rough_dir, get_equivalent_sql("stream_stage_carts"))
    )
    output_df = spark.read.parquet(f"{source.root}/streamed_cart_lines")
    rejected_df = output_df.filter("outcome = 'rejected'")
    assert set(collect_sorted_values(rejected_df, "reason")) >= {
        "not_array",
        "malformed_cart",
        "bad_value",
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (streaming.stream_latest_products, PRODUCT_SNAPSHOTS),
        (streaming.stream_stage_carts, API_PAYLOADS),
    ],
)
def test_backlog_is_processed_in_size_limited_batches(
    spark, rough_dir, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    source = IncrementalSource(spark, rough_dir, tmp_path, table)
    for condition in UNORDERED_BATCH_FILTERS:
        source.deliver(condition)
    result_df = job(spark, source.data_dir, source.root)
    assert_same_rows(result_df, run_sql(rough_dir, get_equivalent_sql(job.__name__)))
    assert len(list(Path(source.root).glob("_checkpoints/*/commits/[0-9]"))) == 3


def test_out_of_order_load_fails_stream(spark, rough_dir, tmp_path):
    source = IncrementalSource(spark, rough_dir, tmp_path, USER_SNAPSHOTS)
    source.deliver(ORDERED_BATCH_FILTERS[1])
    streaming.stream_scd2_customer(spark, source.data_dir, source.root)
    before_df = Store(spark, source.root).read(DIM_CUSTOMER)
    source.deliver(ORDERED_BATCH_FILTERS[0])
    with pytest.raises(StreamingQueryException, match="LoadOrderError"):
        streaming.stream_scd2_customer(spark, source.data_dir, source.root)
    assert_same_rows(Store(spark, source.root).read(DIM_CUSTOMER), before_df)


@pytest.mark.parametrize("job", [streaming.stream_scd2_customer, jobs.scd2_customer])
def test_partial_load_is_deferred_until_complete(spark, rough_dir, tmp_path, job):
    source = IncrementalSource(spark, rough_dir, tmp_path, USER_SNAPSHOTS)
    source.deliver(f"load_ts < '{load(6)}'")
    announce_loads(spark, source.data_dir, [load(6)], complete=False)
    for condition in UNORDERED_BATCH_FILTERS:
        source.deliver(f"load_ts = '{load(6)}' AND {condition}")
        assert max(
            collect_sorted_values(
                job(spark, source.data_dir, source.root), "start_date"
            )
        ) == load(5)
    announce_loads(spark, source.data_dir, [load(6)], complete=True)
    result_df = job(spark, source.data_dir, source.root)
    assert_same_rows(result_df, run_sql(rough_dir, get_equivalent_sql(job.__name__)))


def test_only_announced_loads_are_applied(spark, rough_tables, rough_dir, tmp_path):
    root = str(tmp_path)
    expected = RowByRowWarehouse(rough_tables)
    announce_loads(spark, root, [load(5)], complete=False)
    for loads in ([load(2), load(1)], [load(3), load(2)]):
        announce_loads(spark, root, loads, complete=True)
        streaming.refresh_announced_loads(spark, rough_dir, root, notices_dir=root)
    for load_number in (1, 2, 3):
        expected.apply(rough_tables, load(load_number))
    for table in LOADED_TABLES:
        assert_same_rows(Store(spark, root).read(table), expected.tables[table.name])


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.scd2_customer, USER_SNAPSHOTS),
        (jobs.scd2_product_history, PRODUCT_SNAPSHOTS),
        (audits.product_snapshot_diff, PRODUCT_SNAPSHOTS),
        (streaming.stream_scd2_customer, USER_SNAPSHOTS),
        (streaming.stream_new_carts, CART_SNAPSHOTS),
        (streaming.stream_warehouse_refresh, API_PAYLOADS),
    ],
)
def test_incomplete_load_blocks_later_loads(spark, rough_dir, tmp_path, job, table):
    source = IncrementalSource(spark, rough_dir, tmp_path, table)
    source.deliver("false")
    initial_rows = collect_rows(job(spark, source.data_dir))
    options = dict(root=source.root) if job is not audits.product_snapshot_diff else {}
    announce_loads(spark, source.data_dir, [load(1)], complete=False)
    source.deliver(f"load_ts > '{load(1)}' OR {UNORDERED_BATCH_FILTERS[0]}")
    announce_loads(spark, source.data_dir, [load(3)], complete=True)
    assert_same_rows(job(spark, source.data_dir, **options), initial_rows)

    source.deliver(f"load_ts = '{load(1)}' AND NOT {UNORDERED_BATCH_FILTERS[0]}")
    announce_loads(spark, source.data_dir, [load(1)], complete=True)
    expected = run_sql(rough_dir, get_equivalent_sql(job.__name__))
    assert_same_rows(job(spark, source.data_dir, **options), expected)


def test_complete_unannounced_load_is_applied_before_later_announced_load(
    spark, rough_dir, tmp_path
):
    source = IncrementalSource(spark, rough_dir, tmp_path, USER_SNAPSHOTS)
    source.deliver("true")
    announce_loads(spark, source.data_dir, [load(2)], complete=True)
    result_df = streaming.stream_scd2_customer(spark, source.data_dir, source.root)
    assert_same_rows(
        result_df, run_sql(rough_dir, get_equivalent_sql("stream_scd2_customer"))
    )


@pytest.mark.parametrize("job", [streaming.stream_scd2_customer, jobs.scd2_customer])
def test_abandoned_and_rejected_loads_do_not_block_later_loads(
    spark, rough_dir, tmp_path, job
):
    source = IncrementalSource(spark, rough_dir, tmp_path, USER_SNAPSHOTS)
    announce_loads(spark, source.data_dir, [load(2), load(5)], complete=False)
    source.deliver("true")
    abandon_loads(spark, source.data_dir, [load(2)])

    def run_and_get_applied_loads() -> set:
        versions_df = job(spark, source.data_dir, source.root).filter(
            f"start_date >= '{load(1)}'"
        )
        return set(collect_sorted_values(versions_df, "start_date"))

    assert run_and_get_applied_loads() == {load(1), load(3)}
    jobs.refuse(spark, source.root, load(5), "never finished")
    assert run_and_get_applied_loads() == {load(1), load(3), load(6)}


def test_announced_loads_are_applied_in_order_regardless_of_completion_order(
    spark, rough_dir, tmp_path
):
    root, applied_loads = str(tmp_path), []
    announce_loads(spark, root, [load(1)], complete=False)
    for load_number in (2, 1):
        announce_loads(spark, root, [load(load_number)], complete=True)
        run_log_df = streaming.refresh_announced_loads(
            spark, rough_dir, root, notices_dir=root
        )
        applied_loads.append(set(collect_sorted_values(run_log_df, "load_ts")))
    assert applied_loads == [set(), {load(1), load(2)}]
