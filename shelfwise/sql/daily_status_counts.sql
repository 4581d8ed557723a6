-- Orders per trimmed status at the midnight ending each day of 2023-2025.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), v AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
    FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
)
, days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT days.day, trim(v.status, ' ') AS status, count(*) AS order_count
FROM days JOIN v
  ON v.extracted_at <= CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY
 AND (v.valid_to IS NULL OR CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY < v.valid_to)
GROUP BY ALL
