"""Lead/lag values and run IDs over each key's ordered rows, with support for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwright.operators.numbering import with_consecutive_keys, with_running_total

# Maximum number of rows per key to sort in a single task.
MAX_WINDOW_ROWS = 200_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and strictly ordered within each group.

    Small groups use a window function. If any group is oversized (``is_long``), all rows are
    range-sorted instead, which spreads that key over many tasks and gives the same result.
    """

    key: str
    order_by: Sequence[str]
    is_long: bool

    @classmethod
    def of(cls, rows: DataFrame, key: str, order_by: Sequence[str]) -> OrderedGroups:
        """Choose between a window and a range sort based on the group sizes in ``rows``."""
        oversized = rows.groupBy(key).count().filter(f"count > {MAX_WINDOW_ROWS}")
        return cls(key, order_by, not oversized.isEmpty())

    @property
    def _window(self) -> str:
        return f"OVER (PARTITION BY {self.key} ORDER BY {', '.join(self.order_by)})"

    def with_neighbour(
        self, rows: DataFrame, name: str, columns: Sequence[str], offset: int
    ) -> DataFrame:
        """Add struct ``name`` with ``columns`` from ``offset`` rows ahead, or null if none."""
        values = f"struct({', '.join(columns)})"
        if not self.is_long:
            return rows.selectExpr(
                "*", f"lead({values}, {offset}) {self._window} AS {name}"
            )
        numbered = with_consecutive_keys(rows, "_number", [self.key, *self.order_by])
        shifted = numbered.selectExpr(
            f"_number - ({offset}) AS _number", self.key, f"{values} AS {name}"
        )
        return numbered.join(shifted, ["_number", self.key], "left").select(
            *rows.columns, name
        )

    def with_run(self, rows: DataFrame, name: str, start_condition: str) -> DataFrame:
        """Add run ID ``name``, which increments within a key when ``start_condition`` is true."""
        start_flag = f"int({start_condition})"
        if not self.is_long:
            return rows.selectExpr("*", f"sum({start_flag}) {self._window} AS {name}")
        with_totals = with_running_total(rows, start_flag, [self.key, *self.order_by])
        return with_totals.drop("grand_total").withColumnRenamed("running_total", name)
