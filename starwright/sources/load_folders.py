"""Write multiple loads in a single pass, with one partition folder per load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starwright.schema import TIMESTAMP_TYPE, Table
from starwright.sources.files import Folder
from starwright.sources.store import Store, read_folders

# The partition column. It duplicates the load timestamp, so a partition can be read on its own.
LOAD_COLUMN = "load"


def write_by_load(
    store: Store,
    table: Table,
    df: DataFrame,
    timestamp_column: str = "load_ts",
    within: Sequence[str] = (),
) -> str:
    """Write ``df`` without committing, partitioned by the ``within`` columns and then by load."""
    output_df = df.selectExpr("*", f"{timestamp_column} AS {LOAD_COLUMN}")
    return store.write(
        table.extended(**{LOAD_COLUMN: TIMESTAMP_TYPE}),
        output_df,
        [*within, LOAD_COLUMN],
    )


@dataclass(frozen=True)
class LoadFolders:
    """Maps each load of ``table`` to its partition folder. Empty loads have no folder."""

    spark: SparkSession
    table: Table
    folders: Mapping[datetime, str]

    @classmethod
    def under(cls, spark: SparkSession, table: Table, base_path: str) -> LoadFolders:
        """Discover the load partitions directly under ``base_path``."""
        prefix = f"{LOAD_COLUMN}="
        folders = {
            datetime.fromisoformat(
                unquote(name.removeprefix(prefix))
            ): f"{base_path}/{name}"
            for name in Folder(spark, base_path).names()
            if name.startswith(prefix)
        }
        return cls(spark, table, folders)

    @classmethod
    def write(
        cls,
        store: Store,
        table: Table,
        df: DataFrame,
        timestamp_column: str = "load_ts",
    ) -> LoadFolders:
        """Write ``df`` to the store, partitioned by load, without committing."""
        return cls.under(
            store.spark, table, write_by_load(store, table, df, timestamp_column)
        )

    def of(self, loads: Iterable[datetime] | None = None) -> list[str]:
        """Return the partition folders for ``loads``, or for all loads by default."""
        selected_loads = self.folders if loads is None else loads
        return [
            self.folders[load_ts]
            for load_ts in selected_loads
            if load_ts in self.folders
        ]

    def read(self, loads: Iterable[datetime] | None = None) -> DataFrame:
        """Read the partitions for ``loads``, or for all loads by default."""
        return read_folders(self.spark, self.table, self.of(loads))
