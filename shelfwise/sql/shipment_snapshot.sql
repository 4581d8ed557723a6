-- Shipment version history: opens on a change of status, carrier or warehouse.
WITH img AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(status) OVER w AS prev_status,
           lag(carrier) OVER w AS prev_carrier,
           lag(warehouse_id) OVER w AS prev_warehouse
    FROM shipment_extracts
    WINDOW w AS (PARTITION BY shipment_id ORDER BY extracted_at)
), opened AS (
    SELECT * FROM img
    WHERE rn = 1 OR status IS DISTINCT FROM prev_status OR carrier IS DISTINCT FROM prev_carrier
       OR warehouse_id IS DISTINCT FROM prev_warehouse
)
SELECT shipment_id, order_id, warehouse_id, shipment_date, carrier, status,
       md5(CAST(shipment_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS valid_to
FROM opened
