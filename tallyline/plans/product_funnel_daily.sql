-- Per product and UTC day, views, cart changes, viewers and those who ordered within 24 hours of a view.
WITH seen AS (
  SELECT i.*, CAST(event_time AS DATE) AS day FROM interactions i
  WHERE product_id IN (SELECT id FROM shop_products)
),
buyers AS (
  SELECT s.product_id, s.day, count(DISTINCT s.user_id) AS buyers
  FROM seen s JOIN shop_orders o ON o.user_id = s.user_id AND o.status <> 'CANCELLED'
    AND o.ordered_time >= s.event_time AND o.ordered_time < s.event_time + INTERVAL 24 HOUR
  JOIN shop_order_items i ON i.order_id = o.id AND i.product_id = s.product_id AND NOT i.is_cancelled
  WHERE s.kind = 'PAGE_VIEW' GROUP BY s.product_id, s.day
),
days AS (
  SELECT product_id, day, count(*) FILTER (WHERE kind = 'PAGE_VIEW') AS page_views,
         count(*) FILTER (WHERE kind = 'CART_ADDED') AS cart_additions_count,
         count(*) FILTER (WHERE kind = 'CART_REMOVED') AS cart_removals_count,
         count(DISTINCT user_id) FILTER (WHERE kind = 'PAGE_VIEW') AS viewers
  FROM seen GROUP BY product_id, day
)
SELECT d.*, coalesce(b.buyers, 0) AS buyers, CASE WHEN viewers > 0 THEN coalesce(b.buyers, 0) / viewers END AS conversion
FROM days d LEFT JOIN buyers b ON b.product_id = d.product_id AND b.day = d.day
