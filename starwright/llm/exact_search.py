"""Exact top-k search by integer inner product, using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and a task scores one block of each. Every
pass sums the per-task score histograms and narrows each query's range to the bin containing its kth
score. Once every range is a single value, a final pass keeps the scores at or above it. Scores are
recomputed rather than stored, and neither vectors nor histograms are collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.vectors import (
    to_matrix,
    rank_top_k,
    get_valid_vectors,
    max_dimension,
)
from starwright.session import materialize

BINS = 128
_QUERY_BATCH_SIZE = 64
_NO_SCORE = -(2**62)


def quantise_vectors(
    df: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantised as floor(``scale`` * x) for ``exact_top_k``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are
    deduplicated, keeping the vector that sorts first. Other columns are ignored.
    """
    valid_df = get_valid_vectors(df, id_column, vector_column, "double")
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(scale * x))
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their scores against all candidates, masking self-matches."""
    if not (len(queries) and len(candidates)):
        return
    dim = max_dimension(queries["vector"], candidates["vector"])
    left = to_matrix(queries["vector"], dim)
    right = to_matrix(candidates["vector"], dim).T
    score_bound = (
        dim * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    )
    if score_bound < 2**53:  # float64 is exact in this range and multiplies much faster
        left = left.astype(np.float64)
        right = right.astype(np.float64)
    candidate_ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        scores = (left[start : start + len(batch)] @ right).astype(np.int64)
        scores[batch["query_id"].to_numpy()[:, None] == candidate_ids] = _NO_SCORE
        yield batch, scores


def _as_table(names: list[str], chunks: list[tuple]) -> pa.Table:
    return pa.table(
        list(np.hstack([np.empty((len(names), 0), np.int64), *chunks])), names
    )


def _build_histograms(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count the scores in each query's range by bin.

    A bin is pruned if this task alone has at least ``wanted`` scores in higher bins of the range,
    because it cannot contain the kth score.
    """
    chunks = []
    for batch, scores in _iter_score_batches(queries, candidates):
        low, bin_width, remaining_k = (
            batch[name].to_numpy() for name in ("low", "step", "wanted")
        )
        counts = np.empty((len(batch), BINS), np.int64)
        for row, shifted_scores in enumerate(scores - low[:, None]):
            bins = np.clip(shifted_scores // bin_width[row], -1, BINS) + 1
            counts[row] = np.bincount(bins, minlength=BINS + 2)[1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero((counts > 0) & (counts_above < remaining_k[:, None]))
        chunks.append((batch["query_id"].to_numpy()[rows], bins, counts[rows, bins]))
    return _as_table(["query_id", "bin", "scores"], chunks)


def _select_top_k(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Select scores above each query's kth score, plus up to ``wanted`` ties by smallest id."""
    candidates = candidates.sort_by("vec_id")
    chunks = []
    for batch, scores in _iter_score_batches(queries, candidates):
        cutoff, remaining_k = (
            batch[name].to_numpy()[:, None] for name in ("low", "wanted")
        )
        ties = scores == cutoff
        rows, columns = np.nonzero(
            (scores > cutoff) | ties & (ties.cumsum(axis=1) <= remaining_k)
        )
        candidate_ids = candidates["vec_id"].to_numpy()[columns]
        chunks.append(
            (batch["query_id"].to_numpy()[rows], candidate_ids, scores[rows, columns])
        )
    return _as_table(["query_id", "vec_id", "score"], chunks)


def _narrow_ranges(ranges: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each range to the bin containing rank ``wanted``, or else its lowest non-empty bin."""
    bin_counts = histograms.groupBy("query_id", "bin").agg(
        F.sum("scores").alias("scores")
    )
    descending_window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    bins = bin_counts.select(
        "*",
        (F.sum("scores").over(descending_window) - F.col("scores")).alias("higher"),
        F.lead("bin").over(descending_window).isNull().alias("is_lowest"),
    )
    return (
        ranges.join(bins, "query_id")
        .filter("higher < wanted AND (wanted <= higher + scores OR is_lowest)")
        .selectExpr(
            "query_id",
            "vector",
            "low + bin * step AS low",
            f"step DIV {BINS} AS step",
            "wanted - higher AS wanted",
        )
    )


def _count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    count, max_squared_norm = vectors.selectExpr(
        "count(*)", f"max({squared_norm})"
    ).first()
    return count, sqrt(max_squared_norm or 0)


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs come from ``quantise_vectors``. Self-matches are excluded, ties are broken by the
    smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are
    zero-padded. A task holds about ``block_rows`` vectors from each side. Raises ``OverflowError``
    if the vector norms are so large that a score might exceed 60 bits. The result is empty if
    either input is empty.
    """
    queries = materialize(queries.selectExpr("vec_id AS query_id", "vector"))
    candidates = materialize(candidates.select("vec_id", "vector"))
    row_counts, max_norms = zip(*map(_count_and_max_norm, (queries, candidates)))
    query_blocks, candidate_blocks = (
        max(1, ceil(count / block_rows)) for count in row_counts
    )
    bound = ceil(
        1.001 * max_norms[0] * max_norms[1]
    )  # Cauchy-Schwarz bound plus a rounding margin
    if bound >= 2**60:
        raise OverflowError("Inner products of these vectors may not fit in 64 bits")

    def group_blocks(
        df: DataFrame,
        key: str,
        col: str,
        blocks: int,
        other_col: str,
        other_blocks: int,
    ):
        block_expr = f"int(pmod(xxhash64({key}), {blocks})) AS {col}"
        replicate_expr = f"explode(sequence(0, {other_blocks - 1})) AS {other_col}"
        # Set the partition count explicitly, as these tasks are compute-heavy for their input size.
        tiled = df.selectExpr("*", block_expr, replicate_expr)
        tiled = tiled.repartition(
            min(blocks * other_blocks, 2**16), "query_block", "block"
        )
        return tiled.groupBy("query_block", "block")

    def score_blocks(ranges: DataFrame, func: Callable, value_schema: str) -> DataFrame:
        left = group_blocks(
            ranges, "query_id", "query_block", query_blocks, "block", candidate_blocks
        )
        right = group_blocks(
            candidates, "vec_id", "block", candidate_blocks, "query_block", query_blocks
        )
        return left.cogroup(right).applyInArrow(
            func, f"query_id bigint, {value_schema}"
        )

    num_passes = next(count for count in range(1, 64) if BINS**count > 2 * bound)
    ranges = queries.selectExpr(
        "*",
        f"{-bound}L AS low",
        f"{BINS ** (num_passes - 1)}L AS step",
        f"{k}L AS wanted",
    )
    for _ in range(num_passes):
        histograms = score_blocks(
            ranges, _build_histograms, "bin bigint, scores bigint"
        )
        ranges = materialize(_narrow_ranges(ranges, histograms))
    return rank_top_k(
        score_blocks(ranges, _select_top_k, "vec_id bigint, score bigint"), k
    )
