"""Slowly changing dimensions of types 0, 1 and 2.

``records`` has at most one row per natural key and ``load_ts``, and may span many loads. Each
record is compared with the previous one, so all loads are merged with one join and one window,
whose partitions have at most one row per load.

The merges return *changes*: the rows written by each load, in their state immediately after that
load. ``load_ts`` identifies the load, and ``is_new`` distinguishes inserts from updates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.numbering import with_consecutive_keys


@dataclass(frozen=True)
class SCDConfig:
    """A dimension's key columns and the columns tracked for changes."""

    natural_key: str
    surrogate_key: str
    tracked: Sequence[str]

    @property
    def state(self) -> str:
        """SQL for the tracked values as one struct, which is itself never null."""
        return f"struct({', '.join(self.tracked)})"

    @property
    def over_loads(self) -> str:
        return f"OVER (PARTITION BY {self.natural_key} ORDER BY load_ts)"


def type0_inserts(
    dimension: DataFrame, candidates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ``candidates`` (one per key) not in ``dimension``. Stored rows never change."""
    return candidates.join(dimension, list(key_columns), "left_anti").select(
        *candidates.columns
    )


def _filter_changed_records(joined: DataFrame, config: SCDConfig) -> DataFrame:
    """Keep the records whose tracked values differ from the member's previous state."""
    stored_columns = ", ".join(f"_stored.{name} AS {name}" for name in config.tracked)
    previous_state = f"""coalesce(lag({config.state}) {config.over_loads},
                          if(_stored IS NULL, NULL, struct({stored_columns})))"""
    with_previous = joined.selectExpr("*", f"{previous_state} AS _before")
    return with_previous.filter(f"NOT ({config.state} <=> _before)").drop("_before")


def _assign_surrogate_keys(
    changes: DataFrame, key: str, order_by: Sequence[Column | str], last_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys to the small set of ``changes``.

    Rebalance first, or the sort would recompute the whole merge just to sample range bounds.
    """
    return with_consecutive_keys(changes.hint("rebalance"), key, order_by, last_key)


def type1_changes(
    dimension: DataFrame, records: DataFrame, config: SCDConfig, last_key: int
) -> DataFrame:
    """Return upserts for new members and those whose tracked values differ (null-safe).

    An updated member keeps its surrogate key and ``created_at``, and ``updated_at`` is set to
    the load timestamp. New keys continue from ``last_key`` in load order.
    """
    natural_key = config.natural_key
    surrogate_key = config.surrogate_key
    stored_columns = ", ".join([surrogate_key, "created_at", *config.tracked])
    stored = dimension.groupBy(natural_key).agg(
        F.expr(f"min(struct({stored_columns})) AS _stored")
    )
    upserts = _filter_changed_records(
        records.join(stored, natural_key, "left"), config
    ).selectExpr(
        "* EXCEPT (_stored)",
        f"_stored.{surrogate_key} AS _stored_key",
        f"coalesce(_stored.created_at, first(load_ts) {config.over_loads}) AS created_at",
        "load_ts AS updated_at",
        f"_stored IS NULL AND row_number() {config.over_loads} = 1 AS is_new",
    )
    numbered = _assign_surrogate_keys(
        upserts, "_drawn_key", [F.desc("is_new"), "load_ts", natural_key], last_key
    )
    return numbered.selectExpr(
        f"coalesce(_stored_key, first(_drawn_key) {config.over_loads}) AS {surrogate_key}",
        "* EXCEPT (_stored_key, _drawn_key)",
    )


def _filter_comparable_records(joined: DataFrame, config: SCDConfig) -> DataFrame:
    """Drop the records that can never count as a change under three-valued logic.

    These are records with a null tracked value, and all records of a member whose current
    version has one. A new member's first record needs no comparison and is kept.
    """
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in config.tracked)
    stored_not_null = " AND ".join(
        f"_stored.{name} IS NOT NULL" for name in config.tracked
    )
    is_first = f"_stored IS NULL AND row_number() {config.over_loads} = 1"
    can_change = (
        f"if(_stored IS NULL, first({not_null}) {config.over_loads}, {stored_not_null})"
    )
    flagged = joined.selectExpr(
        "*", f"({is_first}) OR ({not_null} AND {can_change}) AS _counts"
    )
    return flagged.filter("_counts").drop("_counts")


def type2_changes(
    dimension: DataFrame,
    records: DataFrame,
    config: SCDConfig,
    last_key: int,
    null_safe: bool = True,
) -> DataFrame:
    """Add a version for each new or changed member, expiring its current one at the same time.

    ``dimension`` has the surrogate key, the columns of ``records`` other than ``load_ts``, and
    ``start_date``, ``end_date`` and ``is_current``. If a member has several current rows, the one
    with the highest key is used. Without ``null_safe``, a null tracked value on either side is
    treated as unchanged. New keys continue from ``last_key`` in load order.
    """
    natural_key = config.natural_key
    surrogate_key = config.surrogate_key
    immutable_columns = [
        name for name in dimension.columns if name not in ("end_date", "is_current")
    ]
    current = (
        dimension.filter("is_current")
        .groupBy(natural_key)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(immutable_columns)}), {surrogate_key}) AS _stored"
            )
        )
    )
    joined = records.join(current, natural_key, "left")
    if not null_safe:
        joined = _filter_comparable_records(joined, config)
    new_versions = _filter_changed_records(joined, config).selectExpr(
        "* EXCEPT (load_ts, _stored)",
        "load_ts AS start_date",
        f"lead(load_ts) {config.over_loads} AS _closed_at",
        f"if(row_number() {config.over_loads} = 1, _stored, NULL) AS _replaced",
    )
    keyed_versions = _assign_surrogate_keys(
        new_versions, surrogate_key, ["start_date", natural_key], last_key
    )
    version_struct = f"struct({', '.join(immutable_columns)})"
    changes = keyed_versions.selectExpr(
        f"""inline(array(
                named_struct('load_ts', start_date, 'version', _replaced, 'is_new', false),
                named_struct('load_ts', start_date, 'version', {version_struct}, 'is_new', true),
                named_struct('load_ts', _closed_at, 'version', {version_struct}, 'is_new', false)))"""
    )
    return changes.filter("load_ts IS NOT NULL AND version IS NOT NULL").selectExpr(
        "version.*",
        "if(is_new, NULL, load_ts) AS end_date",
        "is_new AS is_current",
        "load_ts",
        "is_new",
    )


def type2_history(
    records: DataFrame, natural_key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the full type 2 history from scratch: one row per version, without surrogate keys.

    Adds ``version_no``, ``start_date``, ``end_date`` and ``is_current``. Comparisons are
    null-safe, and a member missing from a load is not expired.
    """
    state = f"struct({', '.join(tracked_columns)})"
    load_window = f"OVER (PARTITION BY {natural_key} ORDER BY load_ts)"
    flagged = records.selectExpr(
        "*", f"{state} <=> lag({state}) {load_window} AS _unchanged"
    )
    return flagged.filter("NOT _unchanged").selectExpr(
        "* EXCEPT (load_ts, _unchanged)",
        f"row_number() {load_window} AS version_no",
        "load_ts AS start_date",
        f"lead(load_ts) {load_window} AS end_date",
        f"lead(load_ts) {load_window} IS NULL AS is_current",
    )
