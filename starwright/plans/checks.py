"""Constraint checks that a load's rows must pass before they are published.

Only written rows are validated, so existing violations in the warehouse never block a load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.integrity import find_orphans
from starwright.operators.unions import union_all
from starwright.schema import Table


def _count_key_occurrences(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Count rows per key, attributing duplicates to the latest load that contains the key."""
    return df.groupBy(*key_columns).agg(
        F.expr("count(*) AS occurrences"), F.expr("max(load_ts) AS load_ts")
    )


def find_constraint_violations(
    table: Table,
    changes: DataFrame,
    stored: DataFrame,
    parents: Mapping[Table, DataFrame],
    last_key: int,
) -> DataFrame:
    """Return one row per violation, with the ``rule`` and the ``load_ts`` that caused it.

    ``parents`` are the parent tables including their new rows. New keys must be greater than
    ``last_key``, which rules out collisions with stored keys without reading them.
    """
    surrogate_key = table.surrogate
    inserted = changes.filter("is_new")
    violations = {
        "primary key": _count_key_occurrences(inserted, table.key).filter(
            f"occurrences > 1 OR {surrogate_key} IS NULL OR {surrogate_key} <= {last_key}"
        )
    }
    if table.unique:
        all_keys = stored.select(*table.unique).unionByName(
            inserted.select(*table.unique, "load_ts"), allowMissingColumns=True
        )
        key_counts = _count_key_occurrences(
            all_keys.dropna(subset=table.unique), table.unique
        )
        violations["unique key"] = key_counts.filter(
            "occurrences > 1 AND load_ts IS NOT NULL"
        )
    for parent, parent_df in parents.items():
        violations[f"foreign key {parent.surrogate}"] = find_orphans(
            changes, parent_df, parent.surrogate
        )
    labelled = (
        df.selectExpr("load_ts", f"'{rule}' AS rule") for rule, df in violations.items()
    )
    return union_all(labelled)
