-- Every decoded load, all of which are accepted.
SELECT load_ts, true AS accepted FROM product_snapshots
UNION SELECT load_ts, true FROM user_snapshots
UNION SELECT load_ts, true FROM cart_snapshots
UNION SELECT load_ts, true FROM category_snapshots
