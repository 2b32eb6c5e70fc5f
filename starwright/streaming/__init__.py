"""Structured Streaming jobs that incrementally process landed files.

Each job processes the available data and returns. Rerunning it with the same ``root`` resumes from
the checkpoint there, so it can be scheduled at any frequency. No job uses a watermark:
late data is never dropped, and state is persisted in tables rather than held in memory.
"""

from starwright.streaming.carts import (
    stream_daily_demand,
    stream_new_carts,
    stream_stage_carts,
)
from starwright.streaming.products import stream_latest_products
from starwright.streaming.warehouse import (
    refresh_announced_loads,
    stream_scd2_customer,
    stream_warehouse_refresh,
)

__all__ = [
    "refresh_announced_loads",
    "stream_daily_demand",
    "stream_latest_products",
    "stream_new_carts",
    "stream_scd2_customer",
    "stream_stage_carts",
    "stream_warehouse_refresh",
]
