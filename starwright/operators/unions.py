"""Union DataFrames by column name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union ``dfs`` by column name. Missing columns, if allowed, are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)
