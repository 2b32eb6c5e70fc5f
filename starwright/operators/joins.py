"""Skew-resistant many-to-one joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import materialize

# Maximum size of a broadcast table, in uncompressed bytes.
MAX_BROADCAST_BYTES = 32 * 2**20
# Maximum Bloom filter size, in 64-bit words, for the keys of a batch too large to broadcast.
FILTER_WORDS = 2**20


class MeasuredTable(NamedTuple):
    """A materialized table with its row count, broadcast eligibility and column min/max values."""

    rows: DataFrame
    count: int
    is_small: bool
    ranges: Mapping[str, Sequence[str]]


def _estimate_value_bytes(name: str, kind: str) -> str:
    """Return a SQL expression that estimates a column value's in-memory size in bytes."""
    if kind in ("string", "binary"):
        return f"16 + coalesce(octet_length({name}), 0)"
    return f"16 + coalesce(4 * length(string({name})), 0)" if "<" in kind else "16"


def _is_broadcast_enabled(table: DataFrame) -> bool:
    return table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] != "-"


def measured(table: DataFrame, ranged: Sequence[str] = ()) -> MeasuredTable:
    """Materialize a lookup table and estimate its size to decide whether to broadcast it.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the other
    side. A shuffle join is used if the table is too large or the session disables broadcasts.
    The min and max of each column in ``ranged`` are recorded for ``prefilter_by_keys``.
    """
    row_bytes_expr = " + ".join(
        _estimate_value_bytes(*column) for column in table.dtypes
    )
    materialized_df = materialize(table)
    bounds = (
        f"cast(array(min({name}), max({name})) AS array<string>)" for name in ranged
    )
    row_count, size_bytes, *bounds = materialized_df.selectExpr(
        "count(*)", f"sum({row_bytes_expr})", *bounds
    ).first()
    is_small = _is_broadcast_enabled(table) and (size_bytes or 0) <= MAX_BROADCAST_BYTES
    return MeasuredTable(
        materialized_df, row_count, is_small, dict(zip(ranged, bounds))
    )


def prefilter_by_keys(
    table: DataFrame, batch: MeasuredTable, on: Sequence[str]
) -> DataFrame:
    """Drop most rows whose join key is not in ``batch``, without shuffling the large ``table``.

    The batch's min/max filters are pushed down to the scan for file skipping. If broadcasts are
    enabled, its keys are then broadcast: directly for a small batch, and otherwise as a
    bounded-size Bloom filter, which allows false positives.
    """
    for name in batch.ranges.keys() & set(on):
        bounds = (
            F.lit(bound).cast(table.schema[name].dataType)
            for bound in batch.ranges[name]
        )
        table = table.filter(F.col(name).between(*bounds))
    if batch.is_small:
        return table.join(F.broadcast(batch.rows.select(*on)), list(on), "left_semi")
    if not _is_broadcast_enabled(table):
        return table
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash} >> 18, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_df = batch.rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = F.expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits")
    return table.join(F.broadcast(bloom_df), might_contain, "left_semi")


def lookup(
    rows: DataFrame,
    table: DataFrame | MeasuredTable,
    on: str | Sequence[str],
    where: str | None = None,
    required: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per join key.

    Unmatched rows get nulls, or are dropped if ``required`` is true. ``where`` is an additional
    SQL join condition.

    A small ``MeasuredTable`` is broadcast; otherwise AQE splits the skewed partitions of
    ``rows``. Two precautions ensure this. First, the join condition also includes the key's
    hash, because AQE cannot split a join that shares its shuffle with an adjacent aggregation.
    Second, the join is always a left outer join, because Spark underestimates the size of
    exploded ``rows`` and would broadcast them in an inner join.
    """
    is_small = isinstance(table, MeasuredTable) and table.is_small
    if isinstance(table, MeasuredTable):
        table = F.broadcast(table.rows) if is_small else table.rows
    join_keys = [on] if isinstance(on, str) else list(on)
    left_dtypes = dict(rows.dtypes)
    if any(
        key in join_keys and left_dtypes[key] != dtype for key, dtype in table.dtypes
    ):
        raise TypeError(
            f"Both sides of a lookup need the same types for {', '.join(join_keys)}"
        )

    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    keys_match = " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    hashes_match = f"xxhash64({', '.join(join_keys)}) = xxhash64({', '.join(key_aliases.values())})"
    condition = f"{'true' if is_small else hashes_match} AND {keys_match} AND ({where or 'true'})"
    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), "left"
    )
    if required:
        joined_df = joined_df.filter(f"coalesce({keys_match}, false)")
    return joined_df.drop(*key_aliases.values())


def lookup_as_of(rows: DataFrame, periods_df: DataFrame, on: str, at: str) -> DataFrame:
    """Point-in-time join each row to its key's validity period at the time in column ``at``.

    A period is the half-open interval ``[valid_from, valid_to)``; a null endpoint is unbounded.
    Periods for the same key must not overlap. Unmatched rows get nulls.
    """
    validity_condition = f"(valid_from IS NULL OR valid_from <= {at}) AND (valid_to IS NULL OR {at} < valid_to)"
    return lookup(rows, periods_df, on, where=validity_condition).drop(
        "valid_from", "valid_to"
    )
