SELECT date_id, count(*) FILTER (cart_date = date_id) AS carts,
    coalesce(sum(total_items) FILTER (cart_date = date_id), 0)::BIGINT AS units,
    coalesce(sum(total_value) FILTER (cart_date = date_id), 0) AS revenue,
    coalesce(sum(total_value) FILTER (cart_date > date_id - 7), 0) AS revenue_7d,
    coalesce(sum(total_value) FILTER (year(cart_date) = year(date_id)), 0) AS revenue_ytd
FROM dim_date
LEFT JOIN fact_cart ON cart_date BETWEEN date_id - 366 AND date_id
GROUP BY date_id
