"""Count the key paths in JSON objects at any nesting depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.json_values import json_type
from starwright.operators.unions import union_all
from starwright.session import materialize

# Nesting levels expanded per pass. Later passes process only the more deeply nested values.
LEVELS_PER_PASS = 4
_OBJECT_TYPE = "map<string, variant>"


def _expand_object_keys(
    nodes: DataFrame, by: Sequence[str], keep_parents: bool
) -> DataFrame:
    """Expand each node into one row per child key. Retained parent rows get a null value."""
    objects = f"""CASE WHEN value IS NULL THEN array(NULL)
                       WHEN kind = 'object' THEN array(NULL, try_cast(value AS {_OBJECT_TYPE}))
                       WHEN kind = 'array' THEN array(NULL) || try_cast(value AS array<{_OBJECT_TYPE}>)
                       ELSE array(NULL) END"""
    prefix = "coalesce(path || if(kind = 'array', '[].', '.'), '')"
    return (
        nodes.selectExpr(
            *by, "path", "kind", f"posexplode({objects}) AS (place, object)"
        )
        .selectExpr(
            *by, "path", "kind", "place", "explode_outer(object) AS (key, value)"
        )
        .filter(f"key IS NOT NULL OR (place = 0 AND {keep_parents})")
        .selectExpr(
            *by,
            f"if(place = 0, path, {prefix} || key) AS path",
            f"if(place = 0, kind, {json_type('value')}) AS kind",
            "value",
        )
    )


def count_json_paths(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each ``path`` and JSON type (``kind``) per ``by`` group.

    ``column`` holds variants, of which only objects are counted. Paths are dot-separated keys,
    with ``[]`` marking objects nested in an array.
    """
    nodes = df.selectExpr(
        *by, "string(NULL) AS path", "'object' AS kind", f"{column} AS value"
    )
    is_expandable = "value IS NOT NULL AND kind IN ('object', 'array')"
    pass_counts = []
    while True:
        for level in range(LEVELS_PER_PASS):
            nodes = _expand_object_keys(nodes, by, keep_parents=level > 0)
        path_counts = nodes.groupBy(*by, "path", "kind").agg(
            F.expr("count(*) AS occurrences"),
            F.expr(f"bool_or({is_expandable}) AS goes_deeper"),
        )
        pass_counts.append(materialize(path_counts))
        if pass_counts[-1].filter("goes_deeper").isEmpty():
            break
        nodes = materialize(nodes.filter(is_expandable))
    grouped = union_all(pass_counts).groupBy(*by, "path", "kind")
    return grouped.agg(F.expr("sum(occurrences) AS occurrences"))
