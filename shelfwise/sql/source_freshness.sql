-- Age in whole hours of each shop source's newest change at 2026-01-01 12:00, graded.
WITH n AS (
    SELECT 'shop_employees' AS table_name, max(updated_at) AS newest, 720 AS w, 1440 AS e FROM shop_employees
    UNION ALL SELECT 'shop_customers' AS table_name, max(updated_at) AS newest, 48 AS w, 72 AS e FROM shop_customers
    UNION ALL SELECT 'shop_products', max(updated_at), 48, 72 FROM shop_products
    UNION ALL SELECT 'order_extracts', max(updated_at), 12, 24 FROM order_extracts
    UNION ALL SELECT 'payment_extracts', max(updated_at), 12, 24 FROM payment_extracts
    UNION ALL SELECT 'shipment_extracts', max(updated_at), 24, 48 FROM shipment_extracts
    UNION ALL SELECT 'return_extracts', max(updated_at), 24, 48 FROM return_extracts
), a AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(newest)) / 3600000000.0) AS BIGINT) AS age_hours
    FROM n
)
SELECT table_name, newest, age_hours,
       CASE WHEN age_hours <= w THEN 'pass' WHEN age_hours <= e THEN 'warn' ELSE 'error' END AS status
FROM a
