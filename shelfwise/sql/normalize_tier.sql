-- Latest tier spelling per customer and its standard form.
SELECT customer_id, loyalty_tier AS raw_tier,
       CASE WHEN loyalty_tier IS NULL THEN 'Unknown'
            WHEN lower(loyalty_tier) IN ('bronz', 'bronze') THEN 'Bronze'
            WHEN lower(loyalty_tier) IN ('silvr', 'silver') THEN 'Silver'
            WHEN lower(loyalty_tier) IN ('gol', 'gold') THEN 'Gold'
            WHEN lower(loyalty_tier) IN ('plat', 'platinum') THEN 'Platinum'
            ELSE loyalty_tier END AS loyalty_tier
FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
