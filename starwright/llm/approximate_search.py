"""Approximate cosine nearest neighbour search using stable random projections and a kd-tree.

The method is SRS (Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index", 2014). Unit vectors are projected onto a few
Gaussian directions, so a pair's squared projected distance is its true squared distance times a
chi-square variable. A query verifies candidates in order of projected distance, and terminates
early once a vector as close as its kth best is unlikely to have been projected that far away.

The top levels of the kd-tree partition the rows into cells, and each task builds the subtree for
its cell. A query first searches its own cell, then those that the termination test cannot prune.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil, exp, lgamma, log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import mix64, lengths_to_offsets, positions_within_runs
from starwright.llm.vectors import (
    to_matrix,
    rank_top_k,
    get_valid_vectors,
    max_dimension,
)
from starwright.operators.joins import lookup, measured
from starwright.session import materialize

LEAF_ROWS = 64
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile for ``probability``, rounded up to two decimal places."""

    def cdf(hundredths: int) -> float:
        half_x = hundredths / 200
        shapes = (degrees_of_freedom / 2 + term for term in range(1000))
        return sum(
            exp(shape * log(half_x) - half_x - lgamma(shape + 1)) for shape in shapes
        )

    return bisect_left(range(100_000), probability, lo=1, key=cdf) / 100


class KdTree(NamedTuple):
    """A complete binary tree of median splits in heap order, with each leaf's bounding box."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, min_leaves: float
    ) -> tuple[KdTree, list[np.ndarray]]:
        """Split on the highest-variance axis until there are at least ``min_leaves`` leaves.

        Returns the tree and the row indices in each leaf.
        """
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(np.arange(len(points)), -unbounded, unbounded)]
        axes = []
        cuts = []
        for parent in range(2 ** ceil(log2(max(min_leaves, 1))) - 1):
            rows, low, high = nodes[parent]
            axis = points[rows].var(axis=0).argmax()
            left, right = np.array_split(rows[np.argsort(points[rows, axis])], 2)
            cut = points[right[0], axis]
            axis_mask = np.arange(len(low)) == axis
            nodes.append((left, low, np.where(axis_mask, cut, high)))
            nodes.append((right, np.where(axis_mask, cut, low), high))
            axes.append(axis)
            cuts.append(cut)
        leaf_rows, lows, highs = zip(*nodes[len(axes) :])
        return cls(np.array(axes, int), *map(np.array, (cuts, lows, highs))), list(
            leaf_rows
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        return sum(
            (coords[:, None] - np.clip(coords[:, None], low, high)) ** 2
            for coords, low, high in zip(points.T, self.lows.T, self.highs.T)
        )


class _Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    projected: np.ndarray

    def take(self, indices: np.ndarray | slice) -> _Points:
        return _Points(*(array[indices] for array in self))


class Projection(NamedTuple):
    """A Gaussian random projection, seeded so that every task generates the same matrix."""

    dimensions: int
    seed: int

    def points(
        self, batch: pa.Table | pa.RecordBatch, vector_dim: int | None = None
    ) -> _Points:
        vectors = to_matrix(
            batch["vector"], vector_dim or max_dimension(batch["vector"])
        )
        # Scaling by a power of two preserves cosine similarity and keeps squares from overflowing.
        exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
        vectors = np.ldexp(vectors, -exponents)
        norms = np.linalg.norm(vectors, axis=1)
        shape = (vectors.shape[1], self.dimensions)
        projected = vectors @ np.random.default_rng(self.seed).standard_normal(shape)
        return _Points(
            batch["vec_id"].to_numpy(), vectors, norms, projected / norms[:, None]
        )


class _ShardLayout(NamedTuple):
    """Shard layout: cell i is hash-partitioned by id into shards from ``first_shards[i]`` on."""

    projection: Projection
    tree: KdTree
    first_shards: np.ndarray

    def home_shards(self, points: _Points) -> np.ndarray:
        cells = self.tree.leaf_of(points.projected)
        hashes = mix64(points.ids.view(np.uint64)).view(np.int64)
        return self.first_shards[cells] + hashes % np.diff(self.first_shards)[cells]

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column with each vector's home shard."""

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards = self.home_shards(self.projection.points(batch))
                yield batch.append_column("shard", pa.array(shards))

        return df.mapInArrow(
            assign_shards, "vec_id bigint, vector array<double>, shard bigint"
        )

    def abroad(self, queries: DataFrame, quantile: float) -> DataFrame:
        """Replicate each query to every non-home ``shard`` that may beat its ``floor`` score."""

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = ceil(2**15 / self.first_shards[-1])
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    points = self.projection.points(chunk)
                    radius_sq = _squared_search_radius(
                        chunk["floor"].to_numpy(), quantile
                    )[:, None]
                    rows, cells = np.nonzero(
                        self.tree.gaps(points.projected) <= radius_sq
                    )
                    counts = np.diff(self.first_shards)[cells]
                    shards = np.repeat(
                        self.first_shards[cells], counts
                    ) + positions_within_runs(counts)
                    rows = np.repeat(rows, counts)
                    is_remote = shards != self.home_shards(points)[rows]
                    yield chunk.take(rows[is_remote]).append_column(
                        "shard", pa.array(shards[is_remote])
                    )

        output_ddl = "vec_id bigint, vector array<double>, floor double, shard bigint"
        return queries.select("vec_id", "vector", "floor").mapInArrow(
            route_queries, output_ddl
        )


class VectorIndex(NamedTuple):
    """All valid vectors and their shard assignments, materialized in shared storage."""

    rows: DataFrame
    layout: _ShardLayout
    shard_rows: int


def _squared_search_radius(cosines: np.ndarray, quantile: float) -> np.ndarray:
    """Return the early-termination bound on squared projected distance for each cosine."""
    return quantile * (2 - 2 * cosines + _ROUNDING_TOLERANCE)


def _search_tree(
    queries: _Points,
    min_scores: np.ndarray,
    points: _Points,
    local_index: tuple,
    k: int,
    quantile: float,
) -> dict[str, np.ndarray]:
    """Scan leaves nearest first for a batch of queries until each meets its termination test."""
    tree, leaf_rows = local_index
    leaf_sizes = np.array(list(map(len, leaf_rows)))
    leaves = np.full((len(leaf_rows), leaf_sizes.max()), -1)
    leaves[np.arange(leaf_sizes.max()) < leaf_sizes[:, None]] = np.concatenate(
        leaf_rows
    )
    leaf_dist_sq = tree.gaps(queries.projected)
    projected = points.projected[leaves]
    best_scores = np.full((len(leaf_dist_sq), k), -np.inf)
    best_ids = np.zeros((len(leaf_dist_sq), k), np.int64)
    active = np.arange(len(leaf_dist_sq))
    for next_leaves in np.argsort(leaf_dist_sq, axis=1).T:
        radius_sq = _squared_search_radius(
            np.maximum(min_scores, best_scores[:, -1]), quantile
        )
        active = active[leaf_dist_sq[active, next_leaves[active]] <= radius_sq[active]]
        if not len(active):
            break
        candidates = leaves[next_leaves[active]]
        deltas = projected[next_leaves[active]]
        deltas -= queries.projected[active, None]
        in_radius = np.einsum("qpd,qpd->qp", deltas, deltas) <= radius_sq[active, None]
        in_radius &= (candidates >= 0) & (
            points.ids[candidates] != queries.ids[active, None]
        )
        query_rows = active[np.nonzero(in_radius)[0]]
        point_rows = candidates[in_radius]
        # Process one query at a time so the gathered vectors stay in the CPU cache.
        dot_products = [
            np.vecdot(points.vectors.take(leaf[mask], axis=0), vector)
            for leaf, mask, vector in zip(
                candidates, in_radius, queries.vectors[active]
            )
        ]
        scores = np.full(candidates.shape, -np.inf)
        scores[in_radius] = np.concatenate(dot_products) / (
            queries.norms[query_rows] * points.norms[point_rows]
        )

        may_improve = scores.max(axis=1) >= best_scores[active, -1]
        rows = active[may_improve]
        scores = np.hstack([best_scores[rows], scores[may_improve]])
        ids = np.hstack([best_ids[rows], points.ids[candidates[may_improve]]])
        order = np.lexsort((ids, -scores))[:, :k]
        best_scores[rows], best_ids[rows] = (
            np.take_along_axis(array, order, 1) for array in (scores, ids)
        )
    meets_min_score = best_scores >= min_scores[:, None]
    query_rows = queries.ids[np.nonzero(meets_min_score)[0]]
    return {
        "query_id": query_rows,
        "vec_id": best_ids[meets_min_score],
        "score": best_scores[meets_min_score],
    }


def _search_shards(
    index: VectorIndex, routed_queries: DataFrame, k: int, quantile: float
) -> DataFrame:
    """Return each query's top ``k`` matches per shard, replicating hot shards to handle skew."""
    projection = index.layout.projection
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(shard_queries: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        if not (len(shard_queries) and len(shard_vectors)):
            return schema.empty_table()
        vector_dim = max_dimension(shard_queries["vector"], shard_vectors["vector"])
        queries = projection.points(shard_queries, vector_dim)
        min_scores = shard_queries["floor"].to_numpy()
        points = projection.points(shard_vectors.sort_by("vec_id"), vector_dim)
        local_index = KdTree.build(points.projected, len(shard_vectors) / LEAF_ROWS)
        results = []
        for start in range(0, len(shard_queries), _QUERY_BATCH_SIZE):
            rows = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                _search_tree(
                    queries.take(rows),
                    min_scores[rows],
                    points,
                    local_index,
                    k,
                    quantile,
                )
            )
        return pa.concat_tables(map(pa.table, results))

    routed_queries = materialize(routed_queries)
    replica_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / index.shard_rows).alias("copies")
    )
    replica_counts = measured(replica_counts)
    shard_queries = lookup(routed_queries, replica_counts, "shard").selectExpr(
        "shard", "pmod(xxhash64(vec_id), copies) AS copy", "vec_id", "vector", "floor"
    )
    shard_vectors = lookup(
        index.rows, replica_counts, "shard", required=True
    ).selectExpr(
        "shard", "explode(sequence(0, copies - 1)) AS copy", "vec_id", "vector"
    )
    # Set the partition count explicitly, since these tasks are CPU-heavy for their input size.
    num_partitions = min(
        replica_counts.rows.agg(F.sum("copies")).first()[0] or 1, 2**16
    )
    shard_queries, shard_vectors = (
        df.repartition(num_partitions, "shard", "copy").groupBy("shard", "copy")
        for df in (shard_queries, shard_vectors)
    )
    output_ddl = "query_id bigint, vec_id bigint, score double"
    return shard_queries.cogroup(shard_vectors).applyInArrow(search_shard, output_ddl)


def _get_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_vectors = get_valid_vectors(df, id_column, vector_column, "double")
    return materialize(valid_vectors.filter(F.exists("vector", lambda x: x != 0)))


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 12,
    shard_rows: int = 4096,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> VectorIndex:
    """Index every vector by its random projection onto ``dimensions`` directions.

    Only the top of the tree is fitted on a sample, of at most ``sample_rows`` projections. A cell
    with more than ``shard_rows`` rows, e.g. from a heavily duplicated vector, gets several shards.

    Null ids and vectors that are null, zero or have a null or non-finite component are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are treated
    as zero-padded. Other columns are ignored.
    """
    vectors = _get_nonzero_vectors(df, id_column, vector_column)
    projection = Projection(dimensions, seed)
    vector_count = vectors.count()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = pa.array(
                list(projection.points(batch).projected), pa.list_(pa.float64())
            )
            yield pa.record_batch({"vec_id": batch["vec_id"], "place": projected})

    sampled_df = vectors.filter(
        F.xxhash64("vec_id") % max(1, ceil(vector_count / sample_rows)) == 0
    )
    projected_df = sampled_df.mapInArrow(project, "vec_id bigint, place array<double>")
    sample = to_matrix(
        projected_df.orderBy("vec_id").limit(sample_rows).toArrow()["place"], dimensions
    )
    tree, _ = KdTree.build(sample, min(vector_count / shard_rows, len(sample) / 8))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"cell": tree.leaf_of(projection.points(batch).projected)}
            )

    shards_per_cell = np.ones(len(tree.lows), int)
    for cell, size in (
        vectors.mapInArrow(assign_cells, "cell bigint")
        .groupBy("cell")
        .count()
        .collect()
    ):
        shards_per_cell[cell] = ceil(size / shard_rows)
    layout = _ShardLayout(projection, tree, lengths_to_offsets(shards_per_cell))
    return VectorIndex(materialize(layout.at_home(vectors)), layout, shard_rows)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` cosine matches: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each true neighbour is found with probability at least ``confidence``, and scores are exact.
    A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Queries are cleaned like the input of ``build_index``. The
    result is empty if there are no queries or the index is empty.
    """
    quantile = chi_square_quantile(confidence, index.layout.projection.dimensions)
    queries = _get_nonzero_vectors(queries, id_column, vector_column)
    default_min_score = -np.finfo(np.float32).max.item()
    home_queries = index.layout.at_home(queries).withColumn(
        "floor", F.lit(default_min_score)
    )
    home_matches = materialize(_search_shards(index, home_queries, k, quantile))
    if index.layout.first_shards[-1] == 1:
        return rank_top_k(home_matches, k)
    kth_best = F.when(F.count("*") == k, F.min("score")).alias("floor")
    min_scores = home_matches.groupBy(F.col("query_id").alias("vec_id")).agg(kth_best)
    bounded_queries = queries.join(min_scores, "vec_id", "left").fillna(
        default_min_score, ["floor"]
    )
    remote_matches = _search_shards(
        index, index.layout.abroad(bounded_queries, quantile), k, quantile
    )
    return rank_top_k(home_matches.unionByName(remote_matches), k)
