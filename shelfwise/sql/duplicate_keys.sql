-- Keys occurring more than once where one row per key is promised.
WITH cust AS (
    SELECT DISTINCT * FROM shop_customers QUALIFY updated_at = max(updated_at) OVER (PARTITION BY customer_id)
), ord AS (
    SELECT DISTINCT * FROM order_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
), k AS (
    SELECT 'shop_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_text FROM cust WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR) FROM shop_products WHERE product_id IS NOT NULL
    UNION ALL SELECT 'order_extracts', CAST(order_id AS VARCHAR) FROM ord WHERE order_id IS NOT NULL
    UNION ALL SELECT 'basket_orders', CAST(order_id AS VARCHAR) FROM basket_orders WHERE order_id IS NOT NULL
    UNION ALL SELECT 'basket_lines', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) FROM basket_lines
     WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT table_name, key_text, count(*) AS occurrences FROM k GROUP BY ALL HAVING count(*) > 1
