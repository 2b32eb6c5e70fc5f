"""Per-warehouse configuration for how loads are applied."""

from __future__ import annotations

from dataclasses import dataclass

PRODUCT_ATTRIBUTES = (
    "title",
    "price",
    "description",
    "image_url",
    "rating_rate",
    "rating_count",
    "category_sk",
)
CUSTOMER_ATTRIBUTES = (
    "full_name",
    "username",
    "password",
    "email",
    "phone",
    "full_address",
    "geolocation",
)


@dataclass(frozen=True)
class LoadRules:
    """Settings for change detection and for appending cart items.

    Attributes:
        tracked_product_columns: A product is overwritten when one of these dimension columns
            differs. The default hash covers title, category and price; pass
            ``PRODUCT_ATTRIBUTES`` to track every attribute.
        null_safe_customers: Compare customer attributes instead of their hash. The hash is null
            when any attribute is null, and a null hash never counts as a change.
        new_carts_only: Append items only for carts that have none yet, instead of appending a
            cart's lines each time the source sends it.
        address_suffix: Appended to every customer's address, since the source has no region.
        keep_passwords: Whether passwords are staged, quarantined, stored and tracked.
    """

    tracked_product_columns: tuple[str, ...] = ("data_hash",)
    null_safe_customers: bool = False
    new_carts_only: bool = False
    address_suffix: str = "Atlanta, USA"
    keep_passwords: bool = True

    def lasting(self) -> dict[str, str | bool]:
        """Return the rules that stored customer versions depend on, set once per warehouse."""
        names = ("null_safe_customers", "address_suffix", "keep_passwords")
        return {name: getattr(self, name) for name in names}


DEFAULT_RULES = LoadRules()
