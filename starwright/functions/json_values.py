"""SQL builders for casting JSON values. An invalid value becomes null without affecting others."""

from __future__ import annotations

# Plain decimal notation. A cast alone would also accept "NaN", "Infinity", "1d" and hex floats.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def json_type(variant: str) -> str:
    """Return the JSON type of a ``variant``; a missing key is also reported as 'null'."""
    return f"""
        CASE WHEN try_cast({variant} AS array<variant>) IS NOT NULL THEN 'array'
             WHEN try_cast({variant} AS map<string, variant>) IS NOT NULL THEN 'object'
             WHEN {variant} IS NULL OR is_variant_null({variant}) THEN 'null'
             WHEN schema_of_variant({variant}) = 'STRING' THEN 'string'
             WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN 'boolean'
             ELSE 'number'
        END"""


def json_text(text: str, variant: str) -> str:
    """Return ``text``, or null for an array or object. ``variant`` is read only to disambiguate."""
    looks_nested = f"(startswith({text}, '{{') OR startswith({text}, '['))"
    return (
        f"if({looks_nested} AND schema_of_variant({variant}) != 'STRING', NULL, {text})"
    )


def json_number(text: str, sql_type: str) -> str:
    """Cast a value's ``text`` to a double or integer type, so quoted numbers are accepted too."""
    cast_expr = f"try_cast({text} AS {sql_type})"
    if sql_type != "double":
        return cast_expr
    is_finite = f"abs({cast_expr}) < double('Infinity')"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite}, {cast_expr}, NULL)"
