-- Pairs of products in the same live order, with their lift.
WITH baskets AS (
  SELECT DISTINCT i.order_id, i.product_id FROM shop_order_items i
  WHERE NOT i.is_cancelled AND i.order_id IN (SELECT id FROM shop_orders WHERE status <> 'CANCELLED')
),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
         / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
