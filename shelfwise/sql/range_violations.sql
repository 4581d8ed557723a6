-- Stored rows with values outside inclusive bounds; NULL passes.
SELECT 'basket_orders' AS table_name, 'order_day_of_week' AS column_name, CAST(order_id AS VARCHAR) AS row_key,
       CAST(order_day_of_week AS DOUBLE) AS value FROM basket_orders WHERE order_day_of_week NOT BETWEEN 0 AND 6
UNION ALL SELECT 'basket_orders', 'order_hour_of_day', CAST(order_id AS VARCHAR), order_hour_of_day
  FROM basket_orders WHERE order_hour_of_day NOT BETWEEN 0 AND 23
UNION ALL SELECT 'basket_orders', 'days_since_prior_order', CAST(order_id AS VARCHAR), days_since_prior_order
  FROM basket_orders WHERE days_since_prior_order NOT BETWEEN 0 AND 30
UNION ALL SELECT 'basket_orders', 'order_number', CAST(order_id AS VARCHAR), order_number
  FROM basket_orders WHERE order_number < 1
UNION ALL SELECT 'basket_lines', 'add_to_cart_order', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
  add_to_cart_order FROM basket_lines WHERE add_to_cart_order < 1
UNION ALL SELECT 'order_lines', 'quantity', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR), quantity
  FROM order_lines WHERE quantity < 1
