"""String normalization and concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to Unicode lowercase. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))


def concat_null_as_empty(separator: str, *columns: Column | str) -> Column:
    """Concatenate string columns, treating null as empty so that every separator is preserved."""
    return F.array_join(F.array(*columns), separator, "")
