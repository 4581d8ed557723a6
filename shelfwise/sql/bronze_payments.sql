-- Payment versions with business column names, money cast and audit columns.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(amount) OVER w AS pa
    FROM payment_extracts WINDOW w AS (PARTITION BY payment_id ORDER BY extracted_at)
), v AS (
    SELECT * FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR amount IS DISTINCT FROM pa
)
SELECT payment_id, order_id, payment_method, CAST(amount AS DECIMAL(18,2)) AS payment_amount,
       payment_date AS payment_created_at, status AS payment_status,
       md5(CAST(payment_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY payment_id ORDER BY extracted_at) AS valid_to,
       'shop' AS _source_system, TIMESTAMP '2026-02-01 00:00:00' AS _bronze_loaded_at,
       DATE '2026-02-01' AS _bronze_load_date
FROM v
