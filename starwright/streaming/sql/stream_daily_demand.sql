WITH counted AS (
    SELECT DISTINCT *, ({{written_time}})::DATE AS cart_date
    FROM cart_snapshots
    WHERE id IS NOT NULL AND len(products) > 0 AND cart_date IS NOT NULL
    QUALIFY load_ts = min(load_ts) OVER (PARTITION BY id)
)
SELECT cart_date, line.product_id, count(DISTINCT id) AS carts,
    coalesce(sum(line.quantity), 0)::BIGINT AS units
FROM (SELECT id, cart_date, unnest(products) AS line FROM counted)
WHERE line.product_id IS NOT NULL
GROUP BY ALL
