-- Pairs of products in at least a thousandth of all baskets, one row per direction.
WITH items AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
held AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS with_product_id, count(*) AS n
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT p.product_id, p.with_product_id, x.product_name, y.product_name AS with_product_name, p.n AS pair_baskets,
       p.n / baskets AS support, p.n / a.n AS confidence, CAST(p.n AS DOUBLE) * baskets / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p CROSS JOIN total
JOIN held a ON a.product_id = p.product_id
JOIN held b ON b.product_id = p.with_product_id
LEFT JOIN basket_products x ON x.product_id = p.product_id
LEFT JOIN basket_products y ON y.product_id = p.with_product_id
WHERE p.n * 1000 >= baskets
