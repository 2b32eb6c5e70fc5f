"""Read-only reports. Each takes ``spark`` and ``data_dir`` (a store root or folder of tables)."""

from starwright.reports.customers import (
    cohort_retention,
    customer_identity_groups,
    customer_value,
)
from starwright.reports.estimates import (
    approx_cart_value_quantiles,
    approx_distinct_buyers,
    approx_hot_keys,
    approx_rolling_customers,
)
from starwright.reports.history import (
    cart_customer_as_of,
    customer_change_log,
    customers_as_of,
)
from starwright.reports.products import (
    price_variance,
    product_abc_classes,
    product_bundles,
    product_pairs,
    top_products_per_category,
)
from starwright.reports.sales import (
    category_revenue_rollup,
    daily_sales,
    sales_by_location,
    weekend_sales,
)
from starwright.reports.star import star_join

__all__ = [
    "approx_cart_value_quantiles",
    "approx_distinct_buyers",
    "approx_hot_keys",
    "approx_rolling_customers",
    "cart_customer_as_of",
    "category_revenue_rollup",
    "cohort_retention",
    "customer_change_log",
    "customer_identity_groups",
    "customer_value",
    "customers_as_of",
    "daily_sales",
    "price_variance",
    "product_abc_classes",
    "product_bundles",
    "product_pairs",
    "sales_by_location",
    "star_join",
    "top_products_per_category",
    "weekend_sales",
]
