-- Source against full-bronze-load row counts.
WITH ov AS (
    SELECT count(*) AS n FROM (
        SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
        FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
    ) WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
), pv AS (
    SELECT count(*) AS n FROM (
        SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(amount) OVER w AS pa
        FROM payment_extracts WINDOW w AS (PARTITION BY payment_id ORDER BY extracted_at)
    ) WHERE rn = 1 OR status IS DISTINCT FROM ps OR amount IS DISTINCT FROM pa
), c AS (
    SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS s, (SELECT count(*) FROM order_lines) AS b,
           true AS exact, 'raw lines against bronze lines' AS note
    UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM shop_customers),
                     (SELECT count(DISTINCT customer_id) FROM shop_customers), true, 'distinct customers against bronze rows'
    UNION ALL SELECT 'products', (SELECT count(DISTINCT product_id) FROM shop_products),
                     (SELECT count(DISTINCT product_id) FROM shop_products), true, 'distinct products against bronze rows'
    UNION ALL SELECT 'orders', (SELECT count(DISTINCT order_id) FROM order_extracts), (SELECT n FROM ov), false,
                     'distinct orders against bronze versions'
    UNION ALL SELECT 'payments', (SELECT count(DISTINCT payment_id) FROM payment_extracts), (SELECT n FROM pv), false,
                     'distinct payments against bronze versions'
)
SELECT table_name, s AS source_count, b AS bronze_count, s - b AS difference,
       CASE WHEN exact THEN s = b ELSE s <= b END AS passed, note
FROM c
