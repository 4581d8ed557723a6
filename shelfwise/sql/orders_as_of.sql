-- The order version valid at 2025-06-30 23:59:59.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), v AS (
    SELECT *, md5(CAST(order_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
    FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
)
SELECT order_id, status, CAST(total_amount AS DECIMAL(18,2)) AS total_amount, extracted_at AS valid_from
FROM v
WHERE extracted_at <= TIMESTAMP '2025-06-30 23:59:59'
  AND (valid_to IS NULL OR TIMESTAMP '2025-06-30 23:59:59' < valid_to)
