"""Track which loads in a landing zone are ready to read.

History depends on load order, so a load that is still landing blocks all later loads.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.dates import is_in_timestamps, timestamp_ntz_literal
from starwright.schema import TIMESTAMP_TYPE, Table
from starwright.sources.files import Folder
from starwright.sources.store import Store, read_folders

# Status markers that a fetcher writes for a multi-part load: 'begun', 'complete' or 'abandoned'.
LANDING_MARKERS = Table("landing_marks", dict(load_ts=TIMESTAMP_TYPE, state="string"))


@dataclass(frozen=True)
class LandingStatus:
    """The loads that have landing markers, and which of them are complete or abandoned."""

    announced: frozenset[datetime] = frozenset()
    complete: frozenset[datetime] = frozenset()
    given_up: frozenset[datetime] = frozenset()

    @classmethod
    def of(
        cls, markers_df: DataFrame, processed_loads: Collection[datetime] = ()
    ) -> LandingStatus:
        """Build the status from landing markers. ``processed_loads`` never block later loads."""
        states = markers_df.select(*LANDING_MARKERS.columns).distinct().collect()
        complete = frozenset(
            load_ts for load_ts, state in states if state == "complete"
        )
        finalized = frozenset(
            load_ts
            for load_ts, state in states
            if state == "abandoned" or load_ts in processed_loads
        )
        return cls(
            frozenset(load_ts for load_ts, _ in states), complete, finalized - complete
        )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        processed_loads: Collection[datetime] = (),
    ) -> LandingStatus:
        """Read the status of the landing zone at ``data_dir``."""
        folders = Folder(spark, data_dir).existing(f"{LANDING_MARKERS.name}.parquet")
        return (
            cls.of(read_folders(spark, LANDING_MARKERS, folders), processed_loads)
            if folders
            else cls()
        )

    @property
    def first_unfinished(self) -> datetime:
        return min(self.announced - self.complete - self.given_up, default=datetime.max)

    def is_ready(self, load_ts: datetime) -> bool:
        return load_ts < self.first_unfinished and load_ts not in self.given_up

    def ready_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the loads that are ready."""
        if self.announced <= self.complete:
            return df
        is_before_cutoff = df["load_ts"] < timestamp_ntz_literal(self.first_unfinished)
        return df.filter(is_before_cutoff & ~is_in_timestamps("load_ts", self.given_up))


def get_processed_loads(store: Store) -> dict[datetime, str]:
    """Return the status, 'applied' or 'refused', of each load the warehouse has processed."""
    load_statuses = store.mark("loads", {})
    return {
        datetime.fromisoformat(load_ts): status
        for load_ts, status in load_statuses.items()
    }
