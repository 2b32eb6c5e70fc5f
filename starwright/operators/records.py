"""Deduplicate records and detect conflicting records that share an ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from starwright.operators.flatten import quoted


def _hash_input_sql(field: StructField) -> str:
    """Return SQL hash arguments for a field, with a null flag because hashing skips nulls."""
    name = quoted(field.name)
    value = name if isinstance(field.dataType, AtomicType) else f"to_json({name})"
    return f"{name} IS NULL, {value}"


def deduplicate_records(
    records: DataFrame, key_columns: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate ``records`` on ``key_columns``, setting ``is_conflict`` if duplicates differ.

    A group has no conflict when the min and max 64-bit hashes of its records are equal. This allows
    map-side aggregation, so a key repeated billions of times shuffles one row per task. All
    columns are compared, but only those in ``keep`` (default: all) are shuffled and returned.
    """
    value_fields = [field for field in records.schema if field.name not in key_columns]
    output_sql = ", ".join(
        quoted(field.name)
        for field in value_fields
        if keep is None or field.name in keep
    )
    hashed = records.selectExpr(
        "*", f"xxhash64({', '.join(map(_hash_input_sql, value_fields))}) AS _hash"
    )
    groups = hashed.groupBy(*key_columns)
    is_conflict = F.expr("min(_hash) != max(_hash) is_conflict")
    if not output_sql:
        return groups.agg(is_conflict)
    deduplicated = groups.agg(
        F.expr(f"first(struct({output_sql})) AS _record"), is_conflict
    )
    return deduplicated.select(*key_columns, "_record.*", "is_conflict")


def filter_valid_records(deduplicated: DataFrame, id_column: str = "id") -> DataFrame:
    """Return the rows from ``deduplicate_records`` that have a non-null ID and no conflict."""
    return deduplicated.filter(f"{id_column} IS NOT NULL AND NOT is_conflict").drop(
        "is_conflict"
    )


def count_variants(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count the total ``records`` and distinct ``variants`` for each key."""
    duplicate_counts = records.groupBy(*records.columns).agg(
        F.expr("count(*) AS _copies")
    )
    return duplicate_counts.groupBy(*key_columns).agg(
        F.expr("sum(_copies) AS records"), F.expr("count(*) AS variants")
    )
