-- Orders and successful payments per customer in time order, with the running balance.
WITH o AS (SELECT DISTINCT * FROM order_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)),
p AS (SELECT DISTINCT * FROM payment_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY payment_id)),
e AS (
    SELECT customer_id, 'order' AS entry_type, order_id AS entry_id, order_date AS entry_at, coalesce(total_amount, 0) AS amount
    FROM o WHERE upper(trim(coalesce(status, ''), ' ')) NOT IN ('CANCELLED', 'CANCELED')
    UNION ALL
    SELECT o.customer_id, 'payment', payment_id, payment_date, -coalesce(p.amount, 0)
    FROM p LEFT JOIN o ON o.order_id = p.order_id WHERE upper(trim(p.status, ' ')) = 'SUCCESS'
)
SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_at NULLS FIRST, entry_type, entry_id
                            ROWS UNBOUNDED PRECEDING) AS balance
FROM e
