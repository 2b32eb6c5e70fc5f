"""Change detection hashes over a record's tracked fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType, TimestampType

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def change_hash(*fields: Column | str) -> Column:
    """Return the change hash stored in dimension tables: MD5 of the fields joined by ``|``.

    The hash is null if any field is null, and can collide when values contain the separator.
    ``fingerprint`` has neither limitation.
    """
    separator = F.lit("|")
    parts = [part for field in fields for part in (separator, field)]
    return F.md5(F.concat(*parts[1:]))


def fingerprint(schema: StructType, columns: Sequence[str]) -> Column:
    """Return a non-null SHA-256 row hash that matches exactly when all ``columns`` are equal."""
    fields = []
    for name in columns:
        value = F.col(name)
        data_type = schema[name].dataType
        if isinstance(data_type, (DoubleType, FloatType)):
            value = (
                value + 0.0
            )  # normalize -0.0, which equals 0.0 but serializes differently
        elif isinstance(data_type, TimestampType):
            value = F.unix_micros(value)
        fields.append(value.alias(name))
    return F.sha2(F.to_json(F.struct(*fields), _LOSSLESS_JSON_OPTIONS), 256)
