"""Map ``lat, long`` strings to one-degree grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COORDINATES_PATTERN = r"^ *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *\z"


def to_grid_cell(column: str) -> Column:
    """Return a struct of ``lat_cell`` and ``long_cell``, or null for invalid coordinates.

    Non-zero fractions are replaced with .5, since a cast could round a long one into the next cell.
    """
    valid_text = f"if({column} RLIKE r'{_COORDINATES_PATTERN}', {column}, NULL)"
    coordinates = rf"cast(split(regexp_replace({valid_text}, r'\.0*[1-9]\d*', '.5'), ',') AS array<double>)"
    return F.expr(f"""transform(array({coordinates}), at -> if(
                abs(at[0]) <= 90 AND abs(at[1]) <= 180,
                named_struct('lat_cell', int(floor(at[0])), 'long_cell', int(floor(at[1]))),
                NULL))[0]""")
