-- Hour boundaries from a parcel's first IN_TRANSIT version to its first DELIVERED
-- version, per carrier of that delivered version and month of delivery.
WITH img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(carrier) OVER w AS pc, lag(warehouse_id) OVER w AS pw
    FROM shipment_extracts WINDOW w AS (PARTITION BY shipment_id ORDER BY extracted_at)
), v AS (
    SELECT shipment_id, trim(status, ' ') AS st, trim(carrier, ' ') AS carrier, extracted_at AS vf
    FROM img WHERE rn = 1 OR status IS DISTINCT FROM ps OR carrier IS DISTINCT FROM pc OR warehouse_id IS DISTINCT FROM pw
), p AS (
    SELECT shipment_id,
           min(vf) FILTER (WHERE st = 'IN_TRANSIT') AS t0,
           min(vf) FILTER (WHERE st = 'DELIVERED') AS t1,
           arg_min(carrier, vf) FILTER (WHERE st = 'DELIVERED') AS carrier
    FROM v GROUP BY shipment_id
), d AS (SELECT *, date_diff('hour', t0, t1) AS h FROM p WHERE t1 IS NOT NULL)
SELECT carrier, CAST(year(t1) AS INTEGER) AS year, CAST(month(t1) AS INTEGER) AS month,
       count(*) AS delivered_parcels, count(h) AS timed_parcels, avg(h) AS avg_transit_hours,
       max(h) AS max_transit_hours
FROM d GROUP BY ALL
