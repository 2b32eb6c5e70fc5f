from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright import audits, jobs, reports
from starwright.equivalent_sql import get_equivalent_sql
from starwright.operators import components, itemsets, joins, sequences
from starwright.operators.flatten import flatten
from starwright.operators.joins import lookup
from starwright.operators.numbering import with_consecutive_keys, with_running_total
from starwright.operators.records import deduplicate_records
from tests.row_by_row import normalize_name
from tests.support import (
    assert_same_rows,
    get_final_plan,
    read_rows,
    run_sql,
    settings,
    collect_sorted_values,
)


def make_pairs_df(spark, pairs, names=("a", "b")):
    columns = [pa.array(column, pa.int64()) for column in zip(*pairs)]
    return spark.createDataFrame(pa.table(columns, names))


def compute_expected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    groups = {}
    for edge in edges:
        merged = set(edge).union(*(groups.get(node, ()) for node in edge))
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_flatten_handles_nested_structs_special_characters_and_arrays(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b.c', named_struct('d`', 1), 'l', array(named_struct('x', 2))) AS a"
    )
    flat_df = flatten(nested_df)
    assert flat_df.dtypes == [("a_b.c_d`", "int"), ("a_l", "array<struct<x:int>>")]
    assert flatten(flat_df).collect() == flat_df.collect()


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a.b, A_b"):
        flatten(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS A_b"))


def test_deduplicate_flags_values_shifted_between_fields_as_conflicts(spark):
    records_df = spark.sql("""SELECT * FROM VALUES
               (1, 'x', NULL, array(1)), (1, NULL, 'x', array(1)),
               (2, 'ab', 'c', NULL), (2, 'a', 'bc', NULL),
               (3, NULL, NULL, array(1, NULL)), (3, NULL, NULL, array(NULL, 1)),
               (4, NULL, NULL, array()), (4, NULL, NULL, NULL),
               (5, '', NULL, NULL), (5, NULL, NULL, NULL),
               (6, 'x', NULL, array(NULL)), (6, 'x', NULL, array(NULL))
           AS t(id, a, b, list)""")
    assert collect_sorted_values(
        deduplicate_records(records_df, ["id"], keep=["a"]).filter("NOT is_conflict"),
        "id",
        "a",
    ) == [(6, "x")]


def test_keys_are_consecutive_and_duplicates_are_spread_across_partitions(cluster):
    df = cluster.range(6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 7, id) AS value"
    )
    keyed_df = with_consecutive_keys(df, "key", ["value"], after=2**40)
    expected = sorted(7 if n % 2 == 0 else n for n in range(6000))
    assert collect_sorted_values(keyed_df, "key", "value") == list(
        enumerate(expected, start=2**40 + 1)
    )
    assert (
        max(
            collect_sorted_values(
                keyed_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 2400
    )


def test_running_totals_are_exact_across_partitions(cluster):
    amount = (
        "if(id % 7 = 0, NULL, cast(id - 100 AS decimal(20, 0)) * 1000000000000.0001)"
    )
    df = cluster.range(500).selectExpr("id", f"{amount} AS amount")
    totals_df = with_running_total(df, "amount", [F.desc("id")])
    _, amounts, running_totals, grand_totals = zip(
        *collect_sorted_values(
            totals_df, "-id", "amount", "running_total", "grand_total"
        )
    )
    assert list(running_totals) == list(accumulate(amount or 0 for amount in amounts))
    assert set(grand_totals) == {running_totals[-1]}


def test_lookup_against_aggregate_uses_skew_join(cluster):
    df = cluster.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 1, id) AS k", "id"
    )
    joined_df = lookup(df, df.groupBy("k").count(), "k")
    result_df = joined_df.groupBy("k").agg(F.max("count"), F.sum("id"))
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(cluster, skew_join_conf):
        assert "skew=true" in get_final_plan(result_df)


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (10**4, False)])
def test_measured_table_is_broadcast_only_below_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        lookup_table = joins.measured(
            spark.range(10).selectExpr("id", "repeat('x', 5000) AS text")
        )
        joined_df = lookup(spark.range(5, 50), lookup_table, "id", required=True)
        assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast
    assert collect_sorted_values(joined_df, "id") == [5, 6, 7, 8, 9]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.sql("SELECT 1 AS k"), spark.sql("SELECT 1L AS k"), "k")


@pytest.mark.parametrize(
    "job",
    [
        audits.scd2_interval_audit,
        reports.customer_change_log,
        jobs.customer_history_without_password,
    ],
)
def test_histories_exceeding_window_limit_match_sql(
    cluster, rough_dir, monkeypatch, job
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 2)
    assert_same_rows(
        job(cluster, rough_dir), run_sql(rough_dir, get_equivalent_sql(job.__name__))
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(cluster, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 16)
    nodes = random.Random(1).sample(range(-200, 200), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((2**62, node) for node in nodes[100:250]),
        *zip(nodes[250:260], nodes[251:260] + nodes[250:251]),
        *[(nodes[270], nodes[270]), (nodes[280], nodes[281]), (nodes[281], nodes[280])],
    ]
    result_df = components.connected_components(
        make_pairs_df(cluster, [*edges, (1, None)]), "a", "b"
    )
    roots = compute_expected_components(edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_sorted_values(result_df, "node", "root") == expected


@pytest.mark.parametrize("data", ["medium_dir", "rough_dir"])
def test_identity_groups_match_reference_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    first_id_by_contact, edges = {}, set()
    for record in read_rows(data_dir, "user_snapshots"):
        if (id := record["id"]) is None:
            continue
        digits = "".join(char for char in record["phone"] or "" if char in "0123456789")
        contacts = dict(
            id=str(id),
            email=normalize_name(record["email"]),
            phone=digits.strip("0") and digits,
        )
        edges |= {
            (id, first_id_by_contact.setdefault(pair, id))
            for pair in contacts.items()
            if pair[1]
        }
    groups = compute_expected_components(edges)
    sizes = Counter(groups.values())
    result_df = reports.customer_identity_groups(spark, data_dir)
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        (id, g, sizes[g]) for id, g in groups.items()
    )


@pytest.mark.parametrize("slice_items, min_baskets", [(3, 6), (256, 5)])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, slice_items, min_baskets
):
    monkeypatch.setattr(itemsets, "SLICE_ITEMS", slice_items)
    monkeypatch.setattr(itemsets, "GIANT_ITEMS", 2 * slice_items)
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(-2, 11), rng.choice([1, 2, 3, 5, 9])))
        for _ in range(60)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    subset_counts = Counter(
        s for items in baskets for n in range(2, 10) for s in combinations(items, n)
    )

    dirty_rows = [*rows[:30], (None, 1), (99, None)]
    result = itemsets.frequent_itemsets(
        make_pairs_df(spark, rows + dirty_rows), "a", "b", min_baskets
    )
    expected = sorted(
        (list(s), count) for s, count in subset_counts.items() if count >= min_baskets
    )
    assert max(len(items) for items, _ in expected) > 2
    assert collect_sorted_values(result.larger, "items", "baskets") == expected
    assert result.basket_count == 60


def test_oversized_baskets_are_counted_without_pair_explosion(spark):
    size = 100_000
    oversized_df = spark.range(4 * size).selectExpr(
        f"-1 - id DIV {size} AS a", f"id % {size} AS b"
    )
    single_item_df = spark.range(size).selectExpr("id + 1 AS a", "id AS b")
    df = oversized_df.union(single_item_df).union(
        make_pairs_df(spark, [(0, 5), (0, 8)])
    )
    result = itemsets.frequent_itemsets(df, "a", "b", min_baskets=5)
    assert collect_sorted_values(result.larger, "items", "baskets") == [([5, 8], 5)]
