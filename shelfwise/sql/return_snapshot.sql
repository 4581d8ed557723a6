-- Return version history: opens on a change of status or reason.
WITH img AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(status) OVER w AS prev_status,
           lag(reason) OVER w AS prev_reason
    FROM return_extracts
    WINDOW w AS (PARTITION BY return_id ORDER BY extracted_at)
), opened AS (
    SELECT * FROM img
    WHERE rn = 1 OR status IS DISTINCT FROM prev_status OR reason IS DISTINCT FROM prev_reason
)
SELECT return_id, order_id, customer_id, return_date, reason, status,
       md5(CAST(return_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY return_id ORDER BY extracted_at) AS valid_to
FROM opened
