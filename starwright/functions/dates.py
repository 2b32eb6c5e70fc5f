"""``TIMESTAMP_NTZ`` helpers whose results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.schema import TIMESTAMP_TYPE

# An ISO 8601 date, or date and time with an optional UTC offset. Group 1 excludes the offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp without time zone.

    Any UTC offset is dropped without conversion. Dates parse as midnight and invalid input as null.
    """
    return F.nullif(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), F.lit("")
    ).try_cast(TIMESTAMP_TYPE)


def timestamp_ntz_literal(timestamp: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def is_in_timestamps(column: str, timestamps: Iterable[datetime]) -> Column:
    """Check whether ``column`` is in ``timestamps``, in a form that allows predicate pushdown."""
    return F.col(column).isin([timestamp_ntz_literal(ts) for ts in timestamps])
