"""Row numbers and running totals over a global order, without a single-partition window.

Rows are range-partitioned into sorted blocks, and each block is offset by the total of the
preceding blocks. Only one number per block is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import materialize

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33
_BLOCK_ID_SQL = f"int(shiftright(_place, {_POSITION_BITS}))"
_POSITION_SQL = f"(_place & {2**_POSITION_BITS - 1})"


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` and encode each row's block and position in ``_place``.

    The input partition ID breaks ties, so a skewed sort key is spread over many blocks. The
    result is materialized because range bounds are resampled on every evaluation.
    """
    sorted_df = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *order_by, "_origin"
    )
    indexed_df = sorted_df.selectExpr(
        "* EXCEPT (_origin)", "monotonically_increasing_id() AS _place"
    )
    return materialize(indexed_df)


def _block_offsets(blocks: DataFrame, value_sql: str) -> str:
    """Return SQL for an array of the sum of ``value_sql`` before each block, then the total."""
    per_block = blocks.groupBy(F.expr(_BLOCK_ID_SQL)).agg(
        F.expr(f"sum({value_sql}) AS total")
    )
    block_sums = dict(per_block.collect())
    increments = (
        block_sums.get(block) or 0 for block in range(max(block_sums, default=0) + 1)
    )
    offsets_csv = ",".join(map(str, accumulate(increments, initial=0)))
    return (
        f"cast(split('{offsets_csv}', ',') AS array<{dict(per_block.dtypes)['total']}>)"
    )


def with_consecutive_keys(
    df: DataFrame, key: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend a ``key`` column that numbers the rows in order, starting at ``after + 1``.

    Keys have no gaps and do not depend on the input's order or partitioning, except that ties
    in ``order_by`` are broken arbitrarily.
    """
    blocks = _sort_into_blocks(df, order_by)
    offsets = _block_offsets(blocks, "1")
    return blocks.selectExpr(
        f"{after + 1}L + {offsets}[{_BLOCK_ID_SQL}] + {_POSITION_SQL} AS {key}",
        "* EXCEPT (_place)",
    )


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 for an empty table."""
    return table.agg(F.max(key)).first()[0] or 0


def with_running_total(
    df: DataFrame, value_sql: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``running_total``, the sum of ``value_sql`` up to and including each row, and
    ``grand_total``, its sum over all rows. Nulls count as 0.
    """
    blocks = _sort_into_blocks(df, order_by)
    offsets = _block_offsets(blocks, value_sql)
    running_window = (
        Window.partitionBy(F.expr(_BLOCK_ID_SQL))
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_running_total = F.expr(f"sum(coalesce({value_sql}, 0))").over(running_window)
    return blocks.withColumns(
        {
            "running_total": F.expr(f"{offsets}[{_BLOCK_ID_SQL}]")
            + block_running_total,
            "grand_total": F.expr(f"element_at({offsets}, -1)"),
        }
    ).drop("_place")


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], grades: int
) -> DataFrame:
    """Add a quantile score from 1 to ``grades`` for each of ``metrics`` (non-null numeric SQL).

    With N rows, of which W have a strictly lower value, the score is 1 + ``grades`` * W // N.
    All metrics are ranked in one sort of their distinct values. Only the lower threshold of each
    score is collected, so the input rows are neither sorted nor joined.
    """
    metrics_sql = ", ".join(metrics.values())
    values = df.selectExpr(f"posexplode(array({metrics_sql})) AS (merit, value)")
    value_counts = values.groupBy("merit", "value").agg(F.expr("count(*) AS ties"))
    row_count = f"(grand_total DIV {len(metrics)})"
    lower_count = f"(running_total - ties - merit * {row_count})"
    thresholds = (
        with_running_total(value_counts, "ties", ["merit", "value"])
        .groupBy(
            "merit", F.expr(f"int(1 + ({grades} * {lower_count}) DIV {row_count})")
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = {}
    for metric_index, (name, expression) in enumerate(metrics.items()):
        scores[name] = F.lit(1)
        for _, score, threshold in sorted(
            row for row in thresholds if row.merit == metric_index
        ):
            scores[name] = F.when(F.expr(expression) >= threshold, score).otherwise(
                scores[name]
            )
    return df.withColumns(scores)
