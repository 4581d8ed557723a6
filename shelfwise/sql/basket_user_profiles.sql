-- Ordering rhythm and mean basket size of every basket user.
WITH sizes AS (SELECT order_id, count(*) AS size FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY order_id),
b AS (
    SELECT o.user_id, sum(s.size) AS lines, count(*) AS with_lines
    FROM sizes s JOIN basket_orders o ON o.order_id = s.order_id GROUP BY o.user_id
), u AS (
    SELECT user_id, count(*) AS orders, max(order_number) AS last_order_number,
           avg(days_since_prior_order) AS mean_days_between
    FROM basket_orders GROUP BY user_id
)
SELECT u.user_id, u.orders, u.last_order_number, u.mean_days_between, b.lines / b.with_lines AS mean_basket_size
FROM u LEFT JOIN b ON b.user_id = u.user_id
