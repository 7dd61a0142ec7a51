-- Running stock per product in (time, id) order; a row where its level changes kind.
WITH run AS (
  SELECT l.id, l.product_id, p.shop_id, l.event_time, l.quantity_change AS delta, p.low_stock_threshold AS low,
         p.stock_quantity + sum(l.quantity_change) OVER (PARTITION BY l.product_id ORDER BY l.event_time, l.id) AS stock
  FROM shop_inventory_logs l JOIN shop_products p ON p.id = l.product_id
),
levels AS (
  SELECT *, CASE WHEN stock <= 0 THEN 'INVENTORY_OUT' WHEN stock <= low THEN 'INVENTORY_LOW'
                 ELSE 'INVENTORY_RESTOCKED' END AS event_type,
         CASE WHEN stock - delta <= 0 THEN 'INVENTORY_OUT' WHEN stock - delta <= low THEN 'INVENTORY_LOW'
              ELSE 'INVENTORY_RESTOCKED' END AS before
  FROM run
)
SELECT id, product_id, shop_id, event_time, event_type, CAST(stock AS BIGINT) AS stock
FROM levels WHERE event_type <> before
