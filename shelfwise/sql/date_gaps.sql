-- Breaks of more than one day between neighbouring distinct order dates.
WITH d AS (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM order_extracts WHERE order_date IS NOT NULL),
l AS (SELECT lag(date) OVER (ORDER BY date) AS prev_date, date FROM d)
SELECT prev_date, date, CAST(date_diff('day', prev_date, date) AS INTEGER) AS gap_days
FROM l WHERE date_diff('day', prev_date, date) > 1
