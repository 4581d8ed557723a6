-- Stored rows breaking each row rule; a NULL operand passes.
WITH r AS (
    SELECT 'shop_products' AS table_name, 'price >= 0' AS rule, count(*) FILTER (WHERE price < 0) AS n FROM shop_products
    UNION ALL SELECT 'order_extracts', 'total_amount >= 0', count(*) FILTER (WHERE total_amount < 0) FROM order_extracts
    UNION ALL SELECT 'order_lines', 'unit_price >= 0', count(*) FILTER (WHERE unit_price < 0) FROM order_lines
    UNION ALL SELECT 'order_lines', 'subtotal >= 0', count(*) FILTER (WHERE subtotal < 0) FROM order_lines
    UNION ALL SELECT 'payment_extracts', 'amount >= 0', count(*) FILTER (WHERE amount < 0) FROM payment_extracts
    UNION ALL SELECT 'basket_products', 'aisle_name != ''''', count(*) FILTER (WHERE aisle_name = '') FROM basket_products
    UNION ALL SELECT 'basket_products', 'department_name != ''''', count(*) FILTER (WHERE department_name = '') FROM basket_products
    UNION ALL SELECT 'order_extracts', 'updated_at <= extracted_at', count(*) FILTER (WHERE updated_at > extracted_at) FROM order_extracts
    UNION ALL SELECT 'payment_extracts', 'updated_at <= extracted_at', count(*) FILTER (WHERE updated_at > extracted_at) FROM payment_extracts
)
SELECT table_name, rule, n AS failing_rows FROM r WHERE n > 0
