-- Current returns per month of return date and trimmed reason, with the approved share.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(reason) OVER w AS pr
    FROM return_extracts WINDOW w AS (PARTITION BY return_id ORDER BY extracted_at)
), v AS (
    SELECT * FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY return_id ORDER BY extracted_at) AS valid_to
        FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR reason IS DISTINCT FROM pr
    ) WHERE valid_to IS NULL AND return_date IS NOT NULL
), a AS (
    SELECT year(return_date) AS year, month(return_date) AS month, trim(reason, ' ') AS return_reason,
           count(*) AS n, count(*) FILTER (WHERE trim(status, ' ') = 'APPROVED') AS ap
    FROM v GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, return_reason, n AS returns,
       ap AS approved_returns, ((2 * CAST(ap AS HUGEINT) * 10000 + n) // (2 * n)) / 10000.0 AS approved_share
FROM a
