-- Latest row per product, price as decimal(18,2), flag as text, audit columns.
SELECT product_id, product_name, category_id, supplier_id, CAST(price AS DECIMAL(18,2)) AS price,
       valid_from, valid_to, CAST(is_current AS VARCHAR) AS is_current,
       'shop' AS _source_system, TIMESTAMP '2026-02-01 00:00:00' AS _bronze_loaded_at,
       DATE '2026-02-01' AS _bronze_load_date
FROM shop_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
