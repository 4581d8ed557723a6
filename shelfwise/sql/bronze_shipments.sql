-- Shipment versions with business column names and audit columns.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(carrier) OVER w AS pc, lag(warehouse_id) OVER w AS pw
    FROM shipment_extracts WINDOW w AS (PARTITION BY shipment_id ORDER BY extracted_at)
), v AS (
    SELECT * FROM img
    WHERE rn = 1 OR status IS DISTINCT FROM ps OR carrier IS DISTINCT FROM pc OR warehouse_id IS DISTINCT FROM pw
)
SELECT shipment_id, order_id, warehouse_id, shipment_date, carrier, status AS shipment_status,
       md5(CAST(shipment_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       extracted_at AS scd_updated_at, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS valid_to,
       'shop' AS _source_system, TIMESTAMP '2026-02-01 00:00:00' AS _bronze_loaded_at,
       DATE '2026-02-01' AS _bronze_load_date
FROM v
