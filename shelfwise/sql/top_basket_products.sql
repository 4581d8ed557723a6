-- The twenty products in the most basket lines, ties to the smaller id.
WITH c AS (SELECT product_id, count(*) AS line_count FROM basket_lines GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY line_count DESC, product_id) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, r.line_count
FROM r LEFT JOIN basket_products p ON p.product_id = r.product_id
WHERE r.rank <= 20
