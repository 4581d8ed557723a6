-- Monthly delivery speed per warehouse of the current shipments.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), v AS (
    SELECT * FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
), m AS (
    SELECT order_id,
           min(extracted_at) FILTER (WHERE trim(status, ' ') = 'PENDING') AS pending_at,
           min(extracted_at) FILTER (WHERE trim(status, ' ') = 'SHIPPED') AS shipped_at,
           min(extracted_at) FILTER (WHERE trim(status, ' ') = 'DELIVERED') AS delivered_at
    FROM v GROUP BY order_id
), s_img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(carrier) OVER w AS pc, lag(warehouse_id) OVER w AS pw
    FROM shipment_extracts WINDOW w AS (PARTITION BY shipment_id ORDER BY extracted_at)
), s AS (
    SELECT order_id, warehouse_id FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS valid_to
        FROM s_img WHERE rn = 1 OR status IS DISTINCT FROM ps OR carrier IS DISTINCT FROM pc OR warehouse_id IS DISTINCT FROM pw
    ) WHERE valid_to IS NULL AND order_id IS NOT NULL
), f AS (
    SELECT m.order_id, CAST(s.warehouse_id AS VARCHAR) AS natural_warehouse_id, delivered_at,
           date_diff('hour', shipped_at, delivered_at) AS hd, date_diff('hour', pending_at, delivered_at) AS ht
    FROM m LEFT JOIN s ON s.order_id = m.order_id
    WHERE pending_at IS NOT NULL AND delivered_at IS NOT NULL
)
SELECT natural_warehouse_id, CAST(year(delivered_at) AS INTEGER) AS year, CAST(month(delivered_at) AS INTEGER) AS month,
       count(DISTINCT order_id) AS delivered_orders, avg(hd) AS avg_hours_to_deliver, avg(ht) AS avg_total_hours
FROM f GROUP BY ALL
