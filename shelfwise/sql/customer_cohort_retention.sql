-- Shop customers by month of first current order, and how many order again k months later.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), o AS (
    SELECT customer_id, order_date FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
        FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
    ) WHERE valid_to IS NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM o),
f AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY customer_id),
per AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, act.m) AS INTEGER) AS months_since, count(*) AS n
    FROM act JOIN f ON f.customer_id = act.customer_id GROUP BY ALL
), sz AS (SELECT cohort_month, n AS cohort_size FROM per WHERE months_since = 0)
SELECT per.cohort_month, per.months_since, sz.cohort_size, per.n AS active_customers,
       ((2 * CAST(per.n AS HUGEINT) * 10000 + sz.cohort_size) // (2 * sz.cohort_size)) / 10000.0 AS retention_rate
FROM per JOIN sz ON sz.cohort_month = per.cohort_month
