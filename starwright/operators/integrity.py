"""Key constraint checks that a database would enforce but file-based tables do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct key, with its ``occurrences`` and a ``has_null`` flag."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_columns)
    key_counts = df.groupBy(*key_columns).agg(F.expr("count(*) AS occurrences"))
    return key_counts.selectExpr("*", f"{has_null} AS has_null")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return child rows whose ``foreign_key`` is missing from ``parent_df``. Nulls are valid."""
    non_null_df = child_df.filter(f"{foreign_key} IS NOT NULL")
    return non_null_df.join(parent_df.select(foreign_key), foreign_key, "left_anti")
