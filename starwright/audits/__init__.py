"""Data quality audits of payloads, snapshots and the warehouse. Issues are reported, not raised."""

from starwright.audits.payloads import (
    payload_schema_drift,
    payload_validation,
    staging_cast_errors,
)
from starwright.audits.snapshots import (
    absent_members,
    cart_revisions,
    category_list_reconciliation,
    late_cart_report,
    product_snapshot_diff,
    snapshot_column_profile,
    snapshot_key_conflicts,
    snapshot_orphans,
)
from starwright.audits.source import (
    load_schedule_audit,
    source_warehouse_reconciliation,
)
from starwright.audits.warehouse import (
    foreign_key_violations,
    header_line_reconciliation,
    scd2_interval_audit,
    unique_key_violations,
)

__all__ = [
    "absent_members",
    "cart_revisions",
    "category_list_reconciliation",
    "foreign_key_violations",
    "header_line_reconciliation",
    "late_cart_report",
    "load_schedule_audit",
    "payload_schema_drift",
    "payload_validation",
    "product_snapshot_diff",
    "scd2_interval_audit",
    "snapshot_column_profile",
    "snapshot_key_conflicts",
    "snapshot_orphans",
    "source_warehouse_reconciliation",
    "staging_cast_errors",
    "unique_key_violations",
]
