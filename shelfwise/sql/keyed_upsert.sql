-- The merge of later images into the earlier table is the latest image per customer.
SELECT DISTINCT * FROM shop_customers
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY customer_id)
