-- Extract rows whose change time is not after the greatest change time of
-- strictly earlier runs of the same log.
WITH logs AS (
    SELECT 'order_extracts' AS table_name, order_id AS key_id, updated_at, extracted_at FROM order_extracts
    UNION ALL SELECT 'payment_extracts', payment_id, updated_at, extracted_at FROM payment_extracts
    UNION ALL SELECT 'shipment_extracts', shipment_id, updated_at, extracted_at FROM shipment_extracts
    UNION ALL SELECT 'return_extracts', return_id, updated_at, extracted_at FROM return_extracts
), runs AS (
    SELECT table_name, extracted_at, max(updated_at) AS run_max FROM logs GROUP BY ALL
), marks AS (
    SELECT table_name, extracted_at,
           max(run_max) OVER (PARTITION BY table_name ORDER BY extracted_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM runs
)
SELECT DISTINCT l.table_name, l.key_id, l.updated_at, l.extracted_at,
       CAST(floor((epoch_us(l.extracted_at) - epoch_us(l.updated_at)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM logs l JOIN marks m ON m.table_name = l.table_name AND m.extracted_at = l.extracted_at
WHERE l.updated_at <= m.prior_max
