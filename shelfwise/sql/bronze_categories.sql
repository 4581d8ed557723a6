SELECT category_id, category_name, parent_category_id,
       'shop' AS _source_system, TIMESTAMP '2026-02-01 00:00:00' AS _bronze_loaded_at,
       DATE '2026-02-01' AS _bronze_load_date
FROM shop_categories
