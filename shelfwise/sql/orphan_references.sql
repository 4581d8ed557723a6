-- Non-NULL foreign keys without a parent; records of the extract logs count once per value.
WITH orders AS (SELECT DISTINCT order_id, customer_id FROM order_extracts),
pay AS (SELECT DISTINCT payment_id, order_id FROM payment_extracts),
ship AS (SELECT DISTINCT shipment_id, order_id FROM shipment_extracts),
ship_from AS (SELECT DISTINCT shipment_id, warehouse_id FROM shipment_extracts),
ret AS (SELECT DISTINCT return_id, order_id FROM return_extracts),
ret_by AS (SELECT DISTINCT return_id, customer_id FROM return_extracts),
o AS (SELECT DISTINCT order_id FROM order_extracts),
rel AS (
    SELECT 'shop_categories.parent_category_id' AS relation, parent_category_id AS v FROM shop_categories
     WHERE parent_category_id NOT IN (SELECT category_id FROM shop_categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'shop_products.category_id', category_id FROM shop_products
     WHERE category_id NOT IN (SELECT category_id FROM shop_categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'shop_products.supplier_id', supplier_id FROM shop_products
     WHERE supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers WHERE supplier_id IS NOT NULL)
    UNION ALL SELECT 'shop_employees.warehouse_id', warehouse_id FROM shop_employees
     WHERE warehouse_id NOT IN (SELECT warehouse_id FROM shop_warehouses)
    UNION ALL SELECT 'shipment_extracts.warehouse_id', warehouse_id FROM ship_from
     WHERE warehouse_id NOT IN (SELECT warehouse_id FROM shop_warehouses)
    UNION ALL SELECT 'order_extracts.customer_id', customer_id FROM orders
     WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'order_lines.order_id', order_id FROM order_lines
     WHERE order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'order_lines.product_id', product_id FROM order_lines
     WHERE product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'payment_extracts.order_id', order_id FROM pay
     WHERE order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'shipment_extracts.order_id', order_id FROM ship
     WHERE order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'return_extracts.order_id', order_id FROM ret
     WHERE order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'return_extracts.customer_id', customer_id FROM ret_by
     WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'basket_lines.order_id', order_id FROM basket_lines
     WHERE order_id NOT IN (SELECT order_id FROM basket_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'basket_lines.product_id', product_id FROM basket_lines
     WHERE product_id NOT IN (SELECT product_id FROM basket_products WHERE product_id IS NOT NULL)
)
SELECT relation, v AS orphan_id, count(*) AS child_rows FROM rel WHERE v IS NOT NULL GROUP BY ALL
