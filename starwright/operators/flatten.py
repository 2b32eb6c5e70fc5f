"""Flatten nested struct columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


class LeafField(NamedTuple):
    """A non-struct field and its path from the schema root."""

    path: tuple[str, ...]
    kind: DataType

    @property
    def sql(self) -> str:
        return ".".join(map(quoted, self.path))


def iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[LeafField]:
    """Yield the leaf fields of ``schema`` in order. Arrays and maps are treated as leaves."""
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, path)
        else:
            yield LeafField(path, field.dataType)


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten each leaf, at any depth, into a column named after its path. Arrays are not exploded.

    Raises ``ValueError`` if two paths produce the same name. The check is case-insensitive, like
    Spark's column resolution.
    """
    columns = [
        (separator.join(leaf.path), leaf) for leaf in iter_leaf_fields(df.schema)
    ]
    name_counts = Counter(name.lower() for name, _ in columns)
    collisions = [
        ".".join(leaf.path) for name, leaf in columns if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise ValueError(
            f"These paths flatten to the same column name: {', '.join(collisions)}"
        )
    return df.selectExpr(*(f"{leaf.sql} AS {quoted(name)}" for name, leaf in columns))
