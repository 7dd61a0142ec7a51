-- Sum of completed payments per order, in cents.
SELECT o.id AS order_id, CAST(coalesce(p.s, 0) AS DOUBLE) AS total_paid
FROM shop_orders o LEFT JOIN (
  SELECT order_id, sum(CAST(amount AS DECIMAL(18, 2))) AS s FROM shop_order_payments
  WHERE status = 'COMPLETED' GROUP BY order_id) p ON p.order_id = o.id
