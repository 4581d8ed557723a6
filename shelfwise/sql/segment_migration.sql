-- Month-end RFM segment of every shop customer and its movement to the next month end.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), o AS (
    SELECT customer_id, CAST(order_date AS DATE) AS d FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
        FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
    ) WHERE valid_to IS NULL AND order_date IS NOT NULL
      AND order_date >= TIMESTAMP '2020-01-01' AND order_date < TIMESTAMP '2030-01-01'
), ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS e
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
), c AS (SELECT DISTINCT customer_id FROM shop_customers),
seg AS (
    SELECT c.customer_id, ends.e,
           count(o.d) AS f, max(o.d) AS last_d
    FROM c CROSS JOIN ends LEFT JOIN o ON o.customer_id = c.customer_id AND o.d <= ends.e
    GROUP BY ALL
), s AS (
    SELECT customer_id, e,
           CASE WHEN date_diff('day', last_d, e + 1) <= 30 AND f >= 5 THEN 'VIP'
                WHEN date_diff('day', last_d, e + 1) > 90 AND f <= 1 THEN 'Churned'
                WHEN date_diff('day', last_d, e + 1) <= 30 AND f <= 2 THEN 'New'
                ELSE 'Regular' END AS segment
    FROM seg
), mv AS (
    SELECT e AS month_end, segment AS from_segment, lead(segment) OVER (PARTITION BY customer_id ORDER BY e) AS to_segment
    FROM s
)
SELECT month_end, from_segment, to_segment, count(*) AS customers
FROM mv WHERE to_segment IS NOT NULL AND month_end <= DATE '2025-11-30'
GROUP BY ALL
