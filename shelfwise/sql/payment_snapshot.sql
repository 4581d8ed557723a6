-- Payment version history: opens on a change of status or amount.
WITH img AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(status) OVER w AS prev_status,
           lag(amount) OVER w AS prev_amount
    FROM payment_extracts
    WINDOW w AS (PARTITION BY payment_id ORDER BY extracted_at)
), opened AS (
    SELECT * FROM img
    WHERE rn = 1 OR status IS DISTINCT FROM prev_status OR amount IS DISTINCT FROM prev_amount
)
SELECT payment_id, order_id, payment_method, CAST(amount AS DECIMAL(18,2)) AS amount, payment_date, status,
       md5(CAST(payment_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY payment_id ORDER BY extracted_at) AS valid_to
FROM opened
