"""Maintains an index of cart ids that have items, so loads can avoid scanning the item fact table."""

from __future__ import annotations

from starwright.schema import FACT_CART, ITEMS_WITH_LINEAGE, Table
from starwright.sources.store import WriteMode, Store

CARTS_WITH_ITEMS = Table("filled_carts", dict(cart_id="string"), sorted_by=("cart_id",))
_WATERMARK_KEY = "filled_carts_cover"


def refresh_carts_with_items(store: Store, last_item_key: int) -> None:
    """Append the cart ids of items published since the last refresh.

    Keys increase monotonically, so file statistics let the scan skip all older items. Only the
    warehouse's initial items lack a cart id, which is looked up from their header.
    """
    watermark = store.mark(_WATERMARK_KEY)
    items = store.read(ITEMS_WITH_LINEAGE)
    if watermark == last_item_key:
        return
    if watermark is None:
        headers = store.read(FACT_CART).selectExpr("cart_sk", "cart_id AS header_id")
        carts = (
            items.select("cart_sk", "cart_id")
            .distinct()
            .join(headers, "cart_sk", "left")
        )
        carts = carts.selectExpr("coalesce(cart_id, header_id) AS cart_id")
    else:
        carts = items.filter(f"cart_item_sk > {watermark}").select("cart_id").distinct()
    store.save(
        CARTS_WITH_ITEMS,
        WriteMode.APPEND,
        carts.dropna(),
        **{_WATERMARK_KEY: last_item_key},
    )
