"""Times the steps of a load and builds their step log entries."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

log = logging.getLogger(__name__)

VALIDATE = "validate"
STEPS = (
    VALIDATE,
    "stg_products",
    "stg_users",
    "stg_carts",
    "stg_categories",
    "dim_category",
    "dim_customer",
    "dim_product",
    "fact_cart",
    "fact_cart_item",
)


class StepRowCounts(NamedTuple):
    """A step's input and output row counts for one load."""

    rows_in: int = 0
    rows_out: int = 0


class StepTracker:
    """Tracks step timings for one batch. All loads in the batch share the same timings.

    Steps run concurrently, so a step's duration includes waiting for upstream steps. ``failed``
    is the first step that raised; downstream steps only propagate its error.
    """

    def __init__(self) -> None:
        self.started_at = datetime.now(timezone.utc)
        self.failed: str | None = None
        self._times: dict[str, dict[str, datetime]] = {}

    @contextmanager
    def timed(self, step: str) -> Iterator[None]:
        """Time a block as ``step``. Repeated calls for the same step extend its duration."""
        if step not in self._times:
            log.info("Step %s started", step)
        timings = self._times.setdefault(
            step, dict(started_at=datetime.now(timezone.utc))
        )
        try:
            yield
        except Exception:
            self.failed = self.failed or step
            raise
        finally:
            timings["finished_at"] = datetime.now(timezone.utc)

    def _entry(
        self, load_ts: datetime, step: str, status: str, counts: StepRowCounts
    ) -> dict:
        timings = {} if status == "skipped" else self._times.get(step, {})
        id_fields = dict(load_ts=load_ts, step=step, step_no=STEPS.index(step) + 1)
        return dict(
            id_fields,
            status=status,
            run_at=self.started_at,
            **counts._asdict(),
            **timings,
        )

    def passed(
        self, load_ts: datetime, step_counts: Mapping[str, StepRowCounts]
    ) -> list[dict]:
        """Return log entries for an applied load, one for each step that ran."""
        executed = (step for step in STEPS if step in self._times)
        return [
            self._entry(load_ts, step, "ok", step_counts.get(step, StepRowCounts()))
            for step in executed
        ]

    def stopped(
        self,
        load_ts: datetime,
        step: str,
        error: str,
        counts: StepRowCounts = StepRowCounts(),
    ) -> list[dict]:
        """Return log entries for a load that failed at ``step``. No other step is committed."""
        skipped = [
            self._entry(load_ts, other, "skipped", StepRowCounts())
            for other in STEPS
            if other != step
        ]
        return [
            self._entry(load_ts, step, "failed", counts) | dict(error=error),
            *skipped,
        ]
