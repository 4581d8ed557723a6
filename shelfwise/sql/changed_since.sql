-- Customer images changed strictly after the 2025-07-01 mark, repeats kept.
SELECT * FROM shop_customers WHERE updated_at > TIMESTAMP '2025-07-01 00:00:00'
