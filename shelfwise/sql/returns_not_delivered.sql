-- Current returns whose current order is not DELIVERED (NULL counts as not delivered).
WITH r_img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(reason) OVER w AS pr
    FROM return_extracts WINDOW w AS (PARTITION BY return_id ORDER BY extracted_at)
), r AS (
    SELECT return_id, order_id FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY return_id ORDER BY extracted_at) AS valid_to
        FROM r_img WHERE rn = 1 OR status IS DISTINCT FROM ps OR reason IS DISTINCT FROM pr
    ) WHERE valid_to IS NULL
), o_img AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(total_amount) OVER w AS pt
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), o AS (
    SELECT order_id, trim(status, ' ') AS order_status FROM (
        SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
        FROM o_img WHERE rn = 1 OR status IS DISTINCT FROM ps OR total_amount IS DISTINCT FROM pt
    ) WHERE valid_to IS NULL
)
SELECT md5('shop|' || CAST(r.return_id AS VARCHAR)) AS return_sk, CAST(r.return_id AS VARCHAR) AS natural_return_id,
       CAST(o.order_id AS VARCHAR) AS natural_order_id, o.order_status
FROM r JOIN o ON o.order_id = r.order_id
WHERE o.order_status IS DISTINCT FROM 'DELIVERED'
