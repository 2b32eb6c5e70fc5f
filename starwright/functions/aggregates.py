"""Aggregates with map-side partial aggregation, so skewed keys are reduced before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(expression: str) -> Column:
    """Sum the non-null values of a SQL expression, returning 0 if there are none."""
    return F.expr(f"coalesce(sum({expression}), 0)")


def min_struct(*columns: str) -> Column:
    """Return the group's minimum row by ``columns``, nulls last, as a struct with those fields."""
    fields = ", ".join(f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
    return F.expr(f"min(struct({fields}))")
