WITH arrivals AS (
    SELECT id, load_ts, load_ts::DATE - min({{written_time}})::DATE AS delay
    FROM cart_snapshots
    WHERE id IS NOT NULL AND NOT EXISTS (FROM fact_cart h WHERE h.cart_id = id::VARCHAR)
    GROUP BY id, load_ts
    QUALIFY load_ts = min(load_ts) OVER (PARTITION BY id)
)
SELECT load_ts,
    CASE WHEN delay < 0 THEN 'future' WHEN delay IN (0, 1) THEN 'on_time'
         WHEN delay BETWEEN 2 AND 7 THEN 'week' WHEN delay BETWEEN 8 AND 30 THEN 'month'
         WHEN delay > 30 THEN 'older' ELSE 'undated'
    END AS delay_band,
    count(*) AS carts, max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY ALL
