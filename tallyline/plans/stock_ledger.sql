-- Stock before and after every movement of every product, and the status it leaves.
WITH ledger AS (
  SELECT l.id, l.product_id, p.status AS start_status,
         p.stock_quantity + sum(l.quantity_change) OVER w - l.quantity_change AS stock_before,
         p.stock_quantity + sum(l.quantity_change) OVER w AS stock_after,
         l.quantity_before, l.quantity_after
  FROM shop_inventory_logs l JOIN shop_products p ON p.id = l.product_id
  WINDOW w AS (PARTITION BY l.product_id ORDER BY l.event_time, l.id ROWS UNBOUNDED PRECEDING)
),
seq AS (
  SELECT l.*, min(stock_after) OVER (PARTITION BY l.product_id ORDER BY i.event_time, l.id ROWS UNBOUNDED PRECEDING) AS low
  FROM ledger l JOIN shop_inventory_logs i ON i.id = l.id
)
SELECT id, product_id, stock_before::BIGINT AS stock_before, stock_after::BIGINT AS stock_after,
       CASE WHEN stock_after <= 0 THEN 'OUT_OF_STOCK'
            WHEN start_status = 'OUT_OF_STOCK' OR low <= 0 THEN 'ACTIVE'
            ELSE start_status END AS status
FROM seq
