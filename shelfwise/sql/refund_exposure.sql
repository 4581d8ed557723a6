-- Open payments ended refunded or failed, with their order's latest status and total.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(amount) OVER w AS pa
    FROM payment_extracts WINDOW w AS (PARTITION BY payment_id ORDER BY extracted_at)
), v AS (
    SELECT *, md5(CAST(payment_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           lead(extracted_at) OVER (PARTITION BY payment_id ORDER BY extracted_at) AS valid_to
    FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR amount IS DISTINCT FROM pa
)
, cur AS (
    SELECT DISTINCT order_id, status, total_amount FROM order_extracts
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
)
SELECT v.payment_id, v.order_id, trim(v.status, ' ') AS payment_status, CAST(v.amount AS DECIMAL(18,2)) AS amount,
       trim(cur.status, ' ') AS order_status, CAST(cur.total_amount AS DECIMAL(18,2)) AS order_total
FROM v LEFT JOIN cur ON cur.order_id = v.order_id
WHERE v.valid_to IS NULL AND trim(v.status, ' ') IN ('REFUNDED', 'FAILED')
