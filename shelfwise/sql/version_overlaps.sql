-- Empty, inverted or overlapping versions of each snapshot history.
WITH o AS (
    SELECT order_id AS id, extracted_at AS vf,
           coalesce(lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at), TIMESTAMP '9999-12-31 23:59:59') AS vt
    FROM (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
          FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at))
    WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
), chk AS (
    SELECT 'order_snapshot' AS history, id, vf, vt, lead(vf) OVER (PARTITION BY id ORDER BY vf, vt) AS nxt FROM o
)
SELECT history, id AS entity_id, vf AS valid_from, vt AS valid_to FROM chk
WHERE vf >= vt OR (nxt IS NOT NULL AND vt > nxt)
