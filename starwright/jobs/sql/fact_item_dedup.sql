FROM fact_cart_item
QUALIFY cart_sk IS NULL OR created_at = min(created_at) OVER (PARTITION BY cart_sk)
