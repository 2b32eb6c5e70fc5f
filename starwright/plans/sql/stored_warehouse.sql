-- Common table expressions: the stored tables as the state before the first load.
old_categories AS (FROM dim_category),
old_customers AS (FROM dim_customer),
old_products AS (FROM dim_product),
old_headers AS (FROM fact_cart),
old_items AS (FROM fact_cart_item)
