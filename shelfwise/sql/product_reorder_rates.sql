-- Share of distinct basket lines that were reorders, per product.
WITH l AS (SELECT DISTINCT * FROM basket_lines WHERE reordered IN (0, 1))
SELECT l.product_id, p.department_name, count(*) AS lines, count(*) FILTER (WHERE reordered = 1) AS reorders,
       count(*) FILTER (WHERE reordered = 1) / count(*) AS reorder_rate
FROM l LEFT JOIN basket_products p ON p.product_id = l.product_id
GROUP BY l.product_id, p.department_name
