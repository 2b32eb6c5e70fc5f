"""Exact decimal prices. Decimal sums are deterministic regardless of partition order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.schema import PRICE_TYPE


def to_price(column: str) -> Column:
    """Cast to a four-decimal price, rounding half up. NaN, infinity and overflow become null."""
    return F.col(column).try_cast(PRICE_TYPE)


def format_price(price: Column) -> Column:
    """Format a four-decimal price without trailing zeros, e.g. ``900`` or ``2.5``."""
    return F.regexp_replace(price.cast("string"), r"\.?0+$", "")
