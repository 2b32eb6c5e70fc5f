"""Jobs that write tables.

Each job takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns its
result. ``root`` is the output store, which defaults to a new directory in shared scratch space.
Tables missing from the store are initialized from ``data_dir``, which is never modified.
"""

from starwright.jobs.archive import snapshot_archive
from starwright.jobs.calendar import (
    calendar_gap_fill,
    calendar_of_cart_days,
    date_dimension,
)
from starwright.jobs.exports import star_fact_export, star_schema_export
from starwright.jobs.history import (
    customer_history_backfill,
    customer_history_without_password,
    scd2_customer_null_safe,
    scd2_product_history,
)
from starwright.jobs.ingest import (
    customer_attributes,
    explode_cart_lines,
    flatten_nested,
    malformed_carts,
    row_fingerprint,
    stage_carts,
    stage_categories,
    stage_products,
    stage_users,
    staging_full_refresh,
)
from starwright.jobs.loads import (
    cart_totals,
    category_dimension,
    fact_cart_item_load,
    fact_cart_item_new_carts,
    fact_cart_load,
    load_step_log,
    scd1_product,
    scd1_product_all_columns,
    scd2_customer,
    surrogate_keys,
    warehouse_initial_load,
    warehouse_refresh,
)
from starwright.jobs.marts import sales_mart_refresh
from starwright.jobs.migration import warehouse_table_io
from starwright.jobs.paging import split_unpaged_responses
from starwright.jobs.recovery import refuse, warehouse_restart
from starwright.jobs.repairs import (
    duplicate_category_merge,
    fact_cart_restate,
    fact_item_dedup,
    late_customer_repair,
    scd2_interval_repair,
)
from starwright.jobs.scans import json_entity_scan, json_list_scan

__all__ = [
    "calendar_gap_fill",
    "calendar_of_cart_days",
    "cart_totals",
    "category_dimension",
    "customer_attributes",
    "customer_history_backfill",
    "customer_history_without_password",
    "date_dimension",
    "duplicate_category_merge",
    "explode_cart_lines",
    "fact_cart_item_load",
    "fact_cart_item_new_carts",
    "fact_cart_load",
    "fact_cart_restate",
    "fact_item_dedup",
    "flatten_nested",
    "json_entity_scan",
    "json_list_scan",
    "late_customer_repair",
    "load_step_log",
    "malformed_carts",
    "refuse",
    "row_fingerprint",
    "sales_mart_refresh",
    "scd1_product",
    "scd1_product_all_columns",
    "scd2_customer",
    "scd2_customer_null_safe",
    "scd2_interval_repair",
    "scd2_product_history",
    "snapshot_archive",
    "split_unpaged_responses",
    "stage_carts",
    "stage_categories",
    "stage_products",
    "stage_users",
    "staging_full_refresh",
    "star_fact_export",
    "star_schema_export",
    "surrogate_keys",
    "warehouse_initial_load",
    "warehouse_refresh",
    "warehouse_restart",
    "warehouse_table_io",
]
