-- Orders that weren't fully paid within 72 hours.
WITH latest AS (
  SELECT greatest((SELECT max(event_time) FROM shop_orders), (SELECT max(event_time) FROM shop_order_payments)) AS t
),
due AS (
  SELECT id AS order_id, shop_id, total_amount, ordered_time + INTERVAL 72 HOUR AS due_time FROM shop_orders WHERE status <> 'CANCELLED'
),
paid AS (
  SELECT d.order_id, sum(CAST(p.amount AS DECIMAL(18, 2))) AS paid FROM due d JOIN shop_order_payments p ON p.order_id = d.order_id
  WHERE p.status = 'COMPLETED' AND p.completed_time <= d.due_time GROUP BY d.order_id
)
SELECT d.order_id, d.shop_id, d.due_time, CAST(coalesce(p.paid, 0) AS DOUBLE) AS paid,
       CAST(CAST(d.total_amount AS DECIMAL(18, 2)) - coalesce(p.paid, 0) AS DOUBLE) AS missing
FROM due d LEFT JOIN paid p ON p.order_id = d.order_id
WHERE d.due_time <= (SELECT t FROM latest) AND coalesce(p.paid, 0) < CAST(d.total_amount AS DECIMAL(18, 2))
