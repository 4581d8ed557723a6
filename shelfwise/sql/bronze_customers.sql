-- Latest image per customer, contact columns renamed, flag as text, audit columns.
SELECT customer_id, first_name, last_name, email AS customer_email, phone AS customer_phone,
       address AS customer_address, loyalty_tier, valid_from, valid_to,
       CAST(is_current AS VARCHAR) AS is_current,
       'shop' AS _source_system, TIMESTAMP '2026-02-01 00:00:00' AS _bronze_loaded_at,
       DATE '2026-02-01' AS _bronze_load_date
FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
