-- Products whose row, category or supplier changed after 2025-01-01.
SELECT p.product_id, max(greatest(p.updated_at, c.updated_at, s.updated_at)) AS changed_at
FROM shop_products p
LEFT JOIN shop_categories c ON c.category_id = p.category_id
LEFT JOIN shop_suppliers s ON s.supplier_id = p.supplier_id
WHERE greatest(p.updated_at, c.updated_at, s.updated_at) > TIMESTAMP '2025-01-01'
GROUP BY p.product_id
