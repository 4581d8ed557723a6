-- Load mark of each table after loading its rows changed before 2025-07-01.
SELECT 'shop_customers' AS table_name, max(updated_at) FILTER (WHERE updated_at < TIMESTAMP '2025-07-01') AS mark FROM shop_customers
UNION ALL SELECT 'shop_products', max(updated_at) FILTER (WHERE updated_at < TIMESTAMP '2025-07-01') FROM shop_products
UNION ALL SELECT 'order_lines', max(updated_at) FILTER (WHERE updated_at < TIMESTAMP '2025-07-01') FROM order_lines
UNION ALL SELECT 'shop_categories', max(updated_at) FILTER (WHERE updated_at < TIMESTAMP '2025-07-01') FROM shop_categories
UNION ALL SELECT 'shop_suppliers', max(updated_at) FILTER (WHERE updated_at < TIMESTAMP '2025-07-01') FROM shop_suppliers
