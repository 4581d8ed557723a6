-- Current shop orders whose total misses the sum of their lines by more than 0.10.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), o AS (
    SELECT order_id, total_amount FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
        FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
    ) WHERE valid_to IS NULL
), l AS (
    SELECT order_id, sum(t) AS lt FROM (
        SELECT order_id, product_id, sum(subtotal) AS t FROM order_lines GROUP BY order_id, product_id
    ) GROUP BY order_id
), j AS (
    SELECT o.order_id, o.total_amount, CAST(coalesce(l.lt, 0) AS DECIMAL(28,2)) AS line_total
    FROM o LEFT JOIN l ON l.order_id = o.order_id
)
SELECT md5('shop|' || CAST(order_id AS VARCHAR)) AS order_sk, CAST(order_id AS VARCHAR) AS natural_order_id,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount, line_total,
       CAST(coalesce(total_amount, 0) - line_total AS DECIMAL(28,2)) AS difference
FROM j WHERE abs(coalesce(total_amount, 0) - line_total) > 0.10
