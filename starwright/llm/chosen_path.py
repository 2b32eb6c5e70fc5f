"""Generate set similarity join candidates with the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. Each set is
embedded as ``TOKENS`` MinHash tokens and a 1-bit MinHash sketch. Buckets are split recursively on a
few sampled tokens, keeping sets that share a token together, until they are small enough to compare
all sketches pairwise. A large bucket with high average similarity cannot be split effectively, so
the whole bucket becomes a candidate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import to_list_array, lengths_to_offsets
from starwright.operators.components import connected_components
from starwright.operators.joins import lookup, measured
from starwright.session import materialize

TOKENS = 64
SKETCH_WORDS = 4
# Expected number of child buckets shared by a pair at the threshold. Above 1, the probability that
# a run finds the pair does not decay to zero with recursion depth.
_BRANCHING_FACTOR = 1.2
_SKETCH_BITS = 64 * SKETCH_WORDS
_SAMPLED_PAIRS = 8
_ROWS_PER_TASK = 50_000
_MEMBER_BATCH_SIZE = 2**16


def _min_hashes(
    members: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute each set's MinHash signature using ``num_hashes`` multiplicative hash functions."""
    max_value = np.iinfo(members.dtype).max
    multipliers = (
        np.random.default_rng(0).integers(
            max_value, size=num_hashes, dtype=members.dtype
        )
        | 1
    )
    signatures = np.empty((len(offsets) - 1, num_hashes), members.dtype)
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _MEMBER_BATCH_SIZE, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(signatures)]):
        batch = members[offsets[start] : offsets[end]]
        set_starts = offsets[start:end] - offsets[start]
        for column, multiplier in enumerate(multipliers):
            signatures[start:end, column] = np.minimum.reduceat(
                batch * multiplier, set_starts
            )
    return signatures


def embed(members: np.ndarray, offsets: np.ndarray) -> dict[str, pa.ListArray]:
    """Compute the MinHash ``tokens`` and ``sketch`` of non-empty sets of 64-bit hashes."""
    # Minima are small, so only the low half of a 64-bit minimum distinguishes unrelated sets.
    tokens = _min_hashes(members, offsets, TOKENS).astype(np.uint32)
    extra_hashes = _min_hashes(
        members.astype(np.uint32) | 1, offsets, _SKETCH_BITS - TOKENS
    )
    bits = np.packbits(np.bitwise_count(np.hstack([tokens, extra_hashes])) & 1, axis=1)
    row_indices = np.arange(len(offsets))
    return {
        "tokens": to_list_array(row_indices * TOKENS, tokens.ravel().view(np.int32)),
        "sketch": to_list_array(
            row_indices * SKETCH_WORDS, bits.ravel().view(np.int64)
        ),
    }


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _binomial_pmf(trials: int, p: float) -> np.ndarray:
    outcomes = enumerate(range(trials, -1, -1))
    return np.array(
        [comb(trials, k) * p**k * (1 - p) ** failures for k, failures in outcomes]
    )


def runs_for_recall(threshold: float, recall: float) -> int:
    """Return the number of runs needed to find a pair at ``threshold`` with probability ``recall``.

    The buckets that contain both sets form a branching process. Its survival probability is a
    lower bound on the recall of one run, regardless of recursion depth.
    """
    num_children, fraction = divmod(_BRANCHING_FACTOR / threshold, 1)
    p_survival = 1.0
    for _ in range(1000):
        p_miss = 1 - threshold * p_survival
        p_survival = 1 - p_miss**num_children * (1 - fraction + fraction * p_miss)
    return next(
        runs for runs in count(1) if (1 - threshold * p_survival) ** runs <= 1 - recall
    )


def _split_buckets(members: DataFrame, positions_sql: str) -> DataFrame:
    """Assign each set to one child bucket per token position in ``positions_sql``."""
    paths = f"transform({positions_sql}, (place, child) -> xxhash64(path, child, tokens[place]))"
    return members.selectExpr(f"explode({paths}) AS path", "id", "tokens", "sketch")


def _sample_token_positions(threshold: float) -> str:
    """Return SQL that samples token positions for a bucket, seeded by its path."""
    num_draws = f"int({_BRANCHING_FACTOR / threshold}D + pmod(path, 1024) / 1024)"
    return f"transform(sequence(1, {num_draws}), draw -> int(pmod(xxhash64(draw, path), {TOKENS})))"


def _mean_similarity() -> str:
    """Return SQL that estimates a bucket's mean similarity from a few random sketch pairs."""
    hamming_sum = " + ".join(
        "bit_count(min_by({0}, {1}) ^ max_by({0}, {1}))".format(
            f"sketch[{pair % SKETCH_WORDS}]", f"xxhash64({pair}, path, id)"
        )
        for pair in range(_SAMPLED_PAIRS)
    )
    return f"1 - ({hamming_sum}) / {32 * _SAMPLED_PAIRS}"


def _brute_force(members: DataFrame, max_hamming_distance: int) -> DataFrame:
    """Compare all sketch pairs in each small bucket, emitting at most one edge per member."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch["sets"].flatten()
            ids = sets.field("id").to_numpy()
            words = sets.field("sketch").flatten().to_numpy().view(np.uint64)
            words = np.ascontiguousarray(words.reshape(-1, SKETCH_WORDS).T)
            roots = ids.copy()
            for start, end in pairwise(
                lengths_to_offsets(batch["sets"].value_lengths().to_numpy())
            ):
                distances = np.zeros((end - start, end - start), np.uint16)
                for word in words[:, start:end]:
                    distances += np.bitwise_count(word[:, None] ^ word)
                similar_pairs = np.nonzero(distances <= max_hamming_distance)
                roots[start:end] = ids[
                    start + label_components(end - start, *similar_pairs)
                ]
            yield pa.record_batch({"id": ids[ids != roots], "hub": roots[ids != roots]})

    # Small buckets do not benefit from map-side aggregation before the shuffle.
    grouped = members.select("path", "id", "sketch").repartition("path").groupBy("path")
    buckets = grouped.agg(
        F.expr("sort_array(collect_list(struct(id, sketch))) AS sets")
    )
    return buckets.filter("size(sets) > 1").mapInArrow(
        compare_sketches, "id bigint, hub bigint"
    )


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Group embedded ``sets`` so that a similar pair shares a group with probability ``recall``.

    Returns ``id`` and ``group``, excluding singletons. Buckets of up to ``leaf_size`` sets are
    compared by brute force. All runs are processed together, one recursion level per Spark job.
    """
    recall = (
        1 + recall
    ) / 2  # split the false negative budget evenly between paths and sketches
    runs = runs_for_recall(threshold, recall)
    if runs > TOKENS:
        raise ValueError(f"A threshold of {threshold} is too low for such a recall")
    max_hamming_distance = (
        _binomial_pmf(_SKETCH_BITS, (1 - threshold) / 2).cumsum().searchsorted(recall)
    )
    # At or above this similarity, child buckets contain nearly as many pairs as their parent.
    split_cutoff = 0.9 * threshold / _BRANCHING_FACTOR

    members = _split_buckets(
        sets.withColumn("path", F.lit(0)), f"sequence(0, {runs - 1})"
    )
    leaves, edges = [], []
    while True:
        large_buckets = measured(
            members.groupBy("path").count().filter(F.col("count") > leaf_size)
        )
        if not large_buckets.count:
            leaves.append(members)
            break
        with_counts = lookup(members, large_buckets, "path")
        leaves.append(with_counts.filter("count IS NULL").drop("count"))
        num_partitions = ceil(
            large_buckets.rows.agg(F.sum("count")).first()[0] / _ROWS_PER_TASK
        )
        oversized = lookup(members, large_buckets, "path", required=True).drop("count")
        oversized = materialize(oversized.repartition(num_partitions))
        bucket_roots = oversized.groupBy("path").agg(
            F.expr(f"if({_mean_similarity()} >= {split_cutoff}, min(id), NULL) AS hub")
        )
        oversized = lookup(
            oversized, measured(bucket_roots.filter("hub IS NOT NULL")), "path"
        )
        edges.append(oversized.select("id", "hub"))
        members = materialize(
            _split_buckets(
                oversized.filter("hub IS NULL"), _sample_token_positions(threshold)
            )
        )

    edges.append(
        _brute_force(reduce(DataFrame.unionByName, leaves), int(max_hamming_distance))
    )
    components = connected_components(reduce(DataFrame.unionByName, edges), "id", "hub")
    roots = components.selectExpr("root AS node", "root").distinct()
    return components.unionByName(roots).selectExpr("node AS id", "root AS group")
