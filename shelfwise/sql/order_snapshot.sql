-- Order version history: a version opens on the first image of an order and
-- whenever status or total_amount differs from the previous image.
WITH img AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(status) OVER w AS prev_status,
           lag(total_amount) OVER w AS prev_total
    FROM order_extracts
    WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), opened AS (
    SELECT * FROM img
    WHERE rn = 1
       OR status IS DISTINCT FROM prev_status
       OR total_amount IS DISTINCT FROM prev_total
)
SELECT order_id, customer_id, order_date, status,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       md5(CAST(order_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
FROM opened
