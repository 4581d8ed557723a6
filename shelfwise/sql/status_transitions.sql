-- Transitions between consecutive order versions with the lower median of whole hours.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), v AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
    FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
)
, t AS (
    SELECT trim(lag(status) OVER w, ' ') AS from_status, trim(status, ' ') AS to_status,
           (epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER w)) // 3600000000 AS h
    FROM v WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT from_status, to_status, count(*) AS transitions,
       list_sort(list(h))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS median_hours
FROM t WHERE h IS NOT NULL
GROUP BY ALL
