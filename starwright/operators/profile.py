"""Exact column statistics from one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starwright.operators.flatten import iter_leaf_fields


def profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile every leaf field of ``df`` within each non-empty ``by`` group.

    Returns ``field`` (the dotted path), ``row_count``, ``null_count``, ``distinct_count`` and,
    for strings only, ``blank_count`` and ``max_length``. Values are counted first in their
    original type, so the shuffle is partitioned by value and no lossy cast is needed.
    """
    fields = [leaf for leaf in iter_leaf_fields(df.schema) if leaf.path[0] not in by]
    dtypes = list(dict.fromkeys([StringType(), *(leaf.kind for leaf in fields)]))
    value_columns = ["text", *(f"value_{index}" for index in range(1, len(dtypes)))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(leaf.sql if leaf.kind == dtype else "NULL" for dtype in dtypes),
            ]
        )
        for index, leaf in enumerate(fields)
    )
    value_counts = (
        df.selectExpr(
            *by,
            f"stack({len(fields)}, {stack_args}) AS (field_no, {', '.join(value_columns)})",
        )
        .withColumn("text", F.expr("string(text)"))
        .groupBy(*by, "field_no", *value_columns)
        .agg(F.expr("count(*) AS cells"))
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    field_stats = value_counts.groupBy(*by, "field_no").agg(
        F.expr("sum(cells) AS row_count"),
        F.expr(f"sum(if({is_null}, cells, 0)) AS null_count"),
        F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        F.expr("sum(if(trim(text) = '', cells, 0)) AS blank_count"),
        F.expr("max(length(text)) AS max_length"),
    )
    field_no = F.col("field_no")
    is_string = F.lit([leaf.kind == StringType() for leaf in fields])[field_no]
    return field_stats.select(
        *by,
        F.lit([".".join(leaf.path) for leaf in fields])[field_no].alias("field"),
        "row_count",
        "null_count",
        "distinct_count",
        F.when(is_string, F.col("blank_count")).alias("blank_count"),
        "max_length",
    )
