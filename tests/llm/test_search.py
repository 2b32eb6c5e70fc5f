"""Test exact top-k results and approximate nearest neighbour recall against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from starwright.equivalent_sql import get_equivalent_sql
from starwright.llm.approximate_search import (
    KdTree,
    build_index,
    chi_square_quantile,
    nearest_neighbours,
)
from starwright.llm.exact_search import exact_top_k, quantise_vectors
from starwright.llm.queries import nearest_embeddings, top_inner_products
from tests.llm.samples import make_embeddings_df
from tests.support import assert_same_rows, read_rows, run_sql, collect_sorted_values

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(scores: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores[query_id], kind="stable")
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[query_id, vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def compute_recall(
    actual: list[tuple], vectors: np.ndarray, query_stride: int
) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(13)
    expected = brute_force_top_k(similarities, range(0, len(vectors), query_stride), 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(score - similarities[query_id, vec_id]) < 1e-12
        for query_id, _, vec_id, score in actual
    )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("scale", [1, 64, 10**8])
def test_histogram_selection_is_exact_with_many_ties(spark, scale):
    vectors = np.random.default_rng(0).normal(size=(240, 4))
    vectors[::3], vectors[10] = vectors[0], 0
    quantised_df = quantise_vectors(
        make_embeddings_df(spark, [*vectors.tolist(), *INVALID_VECTORS]), scale
    )
    result_df = exact_top_k(
        quantised_df.filter("vec_id % 2 = 0"), quantised_df, k=7, block_rows=100
    )
    int_vectors = np.floor(scale * vectors).astype(np.int64)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        int_vectors @ int_vectors.T, range(0, 240, 2), 7
    )


def test_exact_search_handles_small_edge_case_and_empty_inputs(spark):
    embeddings_df = make_embeddings_df(
        spark, [[2.0, 1.0], [2.0, 1.0], [-3.0], [], [1.0]], [0, 0, 1, 2, None]
    )
    quantised_df = quantise_vectors(embeddings_df, 1)
    result_df = exact_top_k(quantised_df.filter("vec_id = 0"), quantised_df, k=20)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == [
        (0, 1, 2, 0),
        (0, 2, 1, -6),
    ]
    for subset_df in (quantised_df.filter("vec_id = 0"), quantised_df.limit(0)):
        assert exact_top_k(subset_df, subset_df, k=20).count() == 0
    with pytest.raises(OverflowError):
        exact_top_k(
            quantise_vectors(embeddings_df, 10**10),
            quantise_vectors(embeddings_df, 10**10),
            k=1,
        )


def test_exact_query_matches_equivalent_sql(spark, small_dir):
    expected = run_sql(small_dir, get_equivalent_sql("top_inner_products"))
    assert_same_rows(top_inner_products(spark, small_dir), expected)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.592, abs=0.01)
    assert chi_square_quantile(0.99, 15) == pytest.approx(30.578, abs=0.01)


def test_leaf_distance_is_lower_bound_on_point_distances():
    points, queries = np.random.default_rng(0).normal(size=(2, 500, 3))
    tree, leaf_members = KdTree.build(points, 16)
    for leaf, indices in enumerate(leaf_members):
        assert (tree.leaf_of(points[indices]) == leaf).all()
        min_sq_distances = (
            ((queries[:, None] - points[indices]) ** 2).sum(axis=2).min(axis=1)
        )
        assert (tree.gaps(queries)[:, leaf] <= min_sq_distances).all()


def test_recall_across_many_shards_with_heavily_duplicated_vector(cluster):
    vectors = np.random.default_rng(0).normal(size=(1500, 24))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(
        cluster, [*vectors.tolist(), *INVALID_VECTORS, [0.0] * 24]
    )
    index = build_index(embeddings_df, shard_rows=100, sample_rows=400)
    shard_sizes = collect_sorted_values(index.rows.groupBy("shard").count(), "count")
    assert sum(shard_sizes) == 1500 and max(shard_sizes) < 150
    actual = collect_sorted_values(
        nearest_neighbours(index, embeddings_df.filter("vec_id % 10 = 0"), 5),
        *RESULT_COLUMNS,
    )
    assert compute_recall(actual, vectors, 10) >= 0.95
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_stopping_criterion_prunes_distant_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16)).repeat(30, axis=0) + rng.normal(
        0, 0.01, (1200, 16)
    )
    index = build_index(make_embeddings_df(spark, vectors.tolist()), shard_rows=40)
    shard_probes_df = index.layout.abroad(
        index.rows.selectExpr("*", "0.999D AS floor"), quantile=24
    )
    assert shard_probes_df.count() < 0.25 * 1200 * index.layout.first_shards[-1]


def test_approximate_search_handles_small_edge_case_and_empty_inputs(spark):
    embeddings_df = make_embeddings_df(
        spark, [*[[3e200, 4e200]] * 2, [-2.0], [], [1.0]], [0, 0, 1, 2, None]
    )
    actual = collect_sorted_values(
        nearest_neighbours(build_index(embeddings_df), embeddings_df, 5),
        *RESULT_COLUMNS,
    )
    assert actual == [(0, 1, 1, pytest.approx(-0.6)), (1, 1, 0, pytest.approx(-0.6))]
    assert (
        nearest_neighbours(
            build_index(embeddings_df.limit(0)), embeddings_df, 5
        ).count()
        == 0
    )
    assert (
        nearest_neighbours(
            build_index(embeddings_df), embeddings_df.limit(0), 5
        ).count()
        == 0
    )


def test_approximate_query_reaches_target_recall(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    actual = collect_sorted_values(
        nearest_embeddings(spark, medium_dir), *RESULT_COLUMNS
    )
    assert (
        compute_recall(actual, np.array([row["embedding"] for row in rows]), 50) >= 0.95
    )
