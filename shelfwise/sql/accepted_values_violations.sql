-- Values outside each declared domain, compared exactly; NULL passes.
WITH v AS (
    SELECT 'shop_customers' AS table_name, 'loyalty_tier' AS column_name, loyalty_tier AS bad_value FROM shop_customers
     WHERE loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')
    UNION ALL SELECT 'order_extracts', 'status', status FROM order_extracts
     WHERE status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 'payment_extracts', 'payment_method', payment_method FROM payment_extracts
     WHERE payment_method NOT IN ('CREDIT_CARD', 'PAYPAL', 'BANK_TRANSFER', 'COD')
    UNION ALL SELECT 'payment_extracts', 'status', status FROM payment_extracts
     WHERE status NOT IN ('SUCCESS', 'FAILED', 'REFUNDED')
    UNION ALL SELECT 'shipment_extracts', 'carrier', carrier FROM shipment_extracts
     WHERE carrier NOT IN ('FedEx', 'UPS', 'DHL', 'USPS')
    UNION ALL SELECT 'shipment_extracts', 'status', status FROM shipment_extracts
     WHERE status NOT IN ('IN_TRANSIT', 'DELIVERED')
    UNION ALL SELECT 'return_extracts', 'reason', reason FROM return_extracts
     WHERE reason NOT IN ('DEFECTIVE', 'WRONG_ITEM', 'NOT_AS_EXPECTED', 'CHANGED_MIND')
    UNION ALL SELECT 'return_extracts', 'status', status FROM return_extracts
     WHERE status NOT IN ('PENDING', 'APPROVED', 'REJECTED')
    UNION ALL SELECT 'basket_orders', 'eval_set', eval_set FROM basket_orders
     WHERE eval_set NOT IN ('prior', 'train', 'test')
    UNION ALL SELECT 'basket_lines', 'reordered', CAST(reordered AS VARCHAR) FROM basket_lines
     WHERE reordered NOT IN (0, 1)
)
SELECT table_name, column_name, bad_value, count(*) AS rows FROM v GROUP BY ALL
