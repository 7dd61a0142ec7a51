-- Products that users had in their carts on 2025-04-01 00:00 UTC.
WITH latest AS (
  SELECT user_id, product_id, kind, event_time,
         row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, id DESC) AS n
  FROM interactions
  WHERE kind IN ('CART_ADDED', 'CART_REMOVED') AND user_id IS NOT NULL AND event_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT l.user_id, l.product_id, l.event_time AS added_time, p.shop_id, coalesce(p.sale_price, p.price) AS price
FROM latest l LEFT JOIN shop_products p ON p.id = l.product_id
WHERE l.n = 1 AND l.kind = 'CART_ADDED' AND NOT EXISTS (
  SELECT 1 FROM shop_orders o JOIN shop_order_items i ON i.order_id = o.id
  WHERE o.user_id = l.user_id AND i.product_id = l.product_id AND o.ordered_time >= l.event_time
    AND o.ordered_time < TIMESTAMPTZ '2025-04-01 00:00:00+00')
