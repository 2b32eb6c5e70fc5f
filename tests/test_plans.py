"""Physical plan checks for scalability problems that small datasets would not reveal."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from starwright import audits, jobs, models, reports
from starwright.jobs.marts import compute_sales_delta
from starwright.operators import joins
from starwright.plans import facts, staging
from starwright.schema import API_PAYLOADS, DIM_PRODUCT, FACT_CART, FACT_CART_ITEM
from starwright.sources.tables import read_table, read_tables
from tests.support import (
    get_final_plan,
    get_physical_plan,
    settings,
    collect_sorted_values,
    write_tables,
)


@pytest.mark.parametrize("screen", staging.VALIDATORS.values())
def test_staging_parses_each_body_once_and_never_shuffles(spark, tiny_dir, screen):
    plan = get_physical_plan(screen(read_table(spark, tiny_dir, API_PAYLOADS)))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan
    assert "EqualTo(endpoint," in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.cart_totals,
        audits.cart_revisions,
        audits.foreign_key_violations,
        audits.header_line_reconciliation,
        audits.product_snapshot_diff,
        audits.snapshot_column_profile,
        audits.snapshot_orphans,
        reports.cart_customer_as_of,
        reports.cohort_retention,
        reports.customers_as_of,
        reports.daily_sales,
        reports.product_abc_classes,
        reports.sales_by_location,
        reports.star_join,
        reports.weekend_sales,
    ],
)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_nodes(
    cluster, tiny_dir, job
):
    plan = get_physical_plan(job(cluster, tiny_dir))
    for node in ("SinglePartition", "Cartesian", "Broadcast", "Python"):
        assert node not in plan


def test_descriptions_are_compared_without_being_shuffled(cluster, tiny_dir):
    nodes = get_physical_plan(jobs.cart_totals(cluster, tiny_dir)).split("\n\n")[1:]
    shuffles = [node for node in nodes if ") Exchange" in node]
    assert shuffles and not any("description" in node for node in shuffles)


def test_star_join_prunes_password_column(spark, tiny_dir):
    assert "password" not in get_physical_plan(reports.star_join(spark, tiny_dir))


def test_top_products_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "10, Partial" in get_physical_plan(
        reports.top_products_per_category(spark, tiny_dir)
    )


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate DataFrame that a job checkpoints."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


def test_schema_drift_avoids_python_udfs_and_parses_each_body_once(
    spark, tiny_dir, checkpointed_plans
):
    result_plan = get_physical_plan(audits.payload_schema_drift(spark, tiny_dir))
    (profile_plan,) = checkpointed_plans
    assert profile_plan.count("parseJson") == 1 and not re.search(
        "Python|Arrow", profile_plan + result_plan
    )


def test_export_writes_one_file_per_small_month_partition(cluster, small_dir):
    files = jobs.star_fact_export(cluster, small_dir).inputFiles()
    assert len(files) == len({path.rpartition("/")[0] for path in files})


def test_product_pairs_uses_skew_join(cluster, small_dir):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(cluster, skew_join_conf):
        assert "skew=true" in get_final_plan(reports.product_pairs(cluster, small_dir))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_history_is_filtered_before_any_shuffle(
    spark, tiny_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    headers_df = read_table(spark, tiny_dir, FACT_CART)
    sample_df = headers_df.filter("cart_sk % 50 = 0").dropna(subset="cart_id")
    cart_ids = facts.get_staged_cart_ids(
        sample_df.selectExpr("cart_id", "cart_date AS created_at")
    )
    filtered_df = joins.prefilter_by_keys(headers_df, cart_ids, ["cart_id"])
    assert collect_sorted_values(filtered_df, "cart_sk") == collect_sorted_values(
        sample_df, "cart_sk"
    )
    plan = get_physical_plan(filtered_df)
    assert (
        "GreaterThanOrEqual(cart_id," in plan and "hashpartitioning(cart_id" not in plan
    )
    assert facts.lookup_stored_headers(cart_ids, headers_df).count() == cart_ids.count


def test_mart_refresh_pushes_down_cart_key_range(spark, tiny_dir):
    items_df, headers_df, products_df = read_tables(
        spark, tiny_dir, FACT_CART_ITEM, FACT_CART, DIM_PRODUCT
    )
    new_df, existing_df = (
        items_df.filter(f"created_at {op} '2024-02-20'") for op in (">", "<=")
    )
    plan = get_physical_plan(
        compute_sales_delta(new_df, existing_df, headers_df, products_df)
    )
    assert plan.count("GreaterThanOrEqual(cart_sk,") == 2


def test_category_prediction_does_not_collect_per_label_data(
    spark, tmp_path, monkeypatch
):
    products = [
        dict(
            load_ts=datetime(2024, 3, 1),
            id=str(n),
            title=f"w{n % 2000}",
            category=f"c{n % 2000}",
        )
        for n in range(20_000)
    ]
    data_dir = write_tables(tmp_path, product_snapshots=products)
    df_class = type(spark.range(0))
    results, collect = [], df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: results.append(collect(df)) or results[-1]
    )
    predictions_df = models.category_prediction(spark, data_dir)
    assert results and len(repr(results)) < 2000
    assert predictions_df.filter("predicted = label").count() == len(products)
