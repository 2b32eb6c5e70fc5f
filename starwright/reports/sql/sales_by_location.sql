WITH coordinates AS (
    SELECT *, try_cast(split_part(geolocation, ',', 1) AS DECIMAL(38, 30)) AS lat,
        try_cast(split_part(geolocation, ',', 2) AS DECIMAL(38, 30)) AS long,
        regexp_full_match(geolocation, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *')
            AND abs(lat) <= 90 AND abs(long) <= 180 AS is_usable,
        if(is_usable, [floor(lat)::INT, floor(long)::INT], [NULL, NULL]) AS cell_then
    FROM dim_customer
    WHERE customer_id IS NOT NULL
),
counted AS (
    SELECT total_value, unnest([cell_then, cell_now]) AS cell, unnest([true, false]) AS is_then
    FROM fact_cart
    JOIN (
        SELECT *, first(cell_then) OVER (PARTITION BY customer_id ORDER BY start_date DESC) AS cell_now
        FROM coordinates
    ) USING (customer_sk)
)
SELECT cell[1] AS lat_cell, cell[2] AS long_cell,
    count(*) FILTER (is_then) AS carts_then,
    coalesce(sum(total_value) FILTER (is_then), 0) AS revenue_then,
    count(*) FILTER (NOT is_then) AS carts_now,
    coalesce(sum(total_value) FILTER (NOT is_then), 0) AS revenue_now
FROM counted
GROUP BY ALL
