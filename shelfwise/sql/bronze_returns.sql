-- Return versions with business column names and audit columns.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(reason) OVER w AS pr
    FROM return_extracts WINDOW w AS (PARTITION BY return_id ORDER BY extracted_at)
), v AS (
    SELECT * FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR reason IS DISTINCT FROM pr
)
SELECT return_id, order_id, customer_id, return_date, reason AS return_reason, status AS return_status,
       md5(CAST(return_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY return_id ORDER BY extracted_at) AS valid_to,
       'shop' AS _source_system, TIMESTAMP '2026-02-01 00:00:00' AS _bronze_loaded_at,
       DATE '2026-02-01' AS _bronze_load_date
FROM v
